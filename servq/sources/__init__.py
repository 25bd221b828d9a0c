"""Readers and writers of the survey tables (Parquet or CSV)."""
