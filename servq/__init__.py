"""servq: service-feedback survey analytics on Spark.

Intake of survey forms, catalog matching, satisfaction scores, rating bands,
response rates, sample sizes, demographic cross-tabs and report tables, all as
DataFrame operators over Spark's own functions.
"""
