"""Access to a folder of stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:
``log_lines`` (landed log lines), ``registrations`` and ``app_loads`` (the typed
event history) and ``status_flags`` (per-user flags). Readers are lazy; Spark
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
REGISTRATIONS = "registrations"
APP_LOADS = "app_loads"
STATUS_FLAGS = "status_flags"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG_LINES)


def registrations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REGISTRATIONS)


def app_loads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, APP_LOADS)


def status_flags(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STATUS_FLAGS)
