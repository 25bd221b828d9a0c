"""Report plans: multi-slice reports and the jobs run over a folder of tables."""
