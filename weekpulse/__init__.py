"""weekpulse: product event-log analytics on Apache Spark.

Parse a JSON-lines event log into typed registration and app-load tables, then
measure how registered users come back: the next-week rate, cohorts, activity,
data quality and streaming variants. Everything is a composable DataFrame
transform built from native Spark expressions.
"""
