"""Incremental ingest of landed log files, each file exactly once.

A run takes the files whose ``landed_at`` lies in a window ``(since, until]``,
drops those the ledger already lists, parses the lines of the rest and appends
the rows to the ``registered`` and ``app_loaded`` tables. Files are taken whole,
so late lines count in the window where their file landed.

Exactly once across stops and restarts: each run writes its rows into its own
``batch=<id>`` sub-folder of each table, named after the window, with
overwrite, and only then appends the run's files to the ledger. A run that
stops before the ledger append left no committed trace; running the window
again rewrites the same sub-folders instead of adding copies. Readers go
through ``read_committed``, which only sees batches the ledger lists.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse import catalog
from weekpulse.plans.jobs import read_parsed_tables, write_parsed_tables
from weekpulse.schema import PARSED_SCHEMA
from weekpulse.sources import eventlog as L
from weekpulse.workspace import new_work_dir, path_exists

LEDGER_SCHEMA = "file_name STRING, batch STRING"


def new_batch_id(since: datetime, until: datetime) -> str:
    """A batch name no other run has, so a run never replaces the rows of an earlier one."""
    return f"{since:%Y%m%dT%H%M%S%f}-{until:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def ingested_files(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger: one row per ingested file with the batch that took it."""
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.parquet(ledger_path)


def _batch_path(table_path: str, batch: str) -> str:
    return f"{table_path.rstrip('/')}/batch={batch}"


def ingest_window(
    spark: SparkSession,
    lines: DataFrame,
    since: datetime,
    until: datetime,
    registered_path: str,
    app_loaded_path: str,
    ledger_path: str,
) -> DataFrame:
    """Append the parsed rows of files landed in ``(since, until]`` and not yet ingested.

    Returns the rows this run appended (none when every file of the window
    was already taken). Runs over consecutive windows add up to one run over
    their union. A file that lands late in a window is taken by the next run over
    that window. The rows of a run that stopped before its ledger entry do not
    count, and the run can be repeated.
    """
    window = lines.filter((F.col("landed_at") > F.lit(since)) & (F.col("landed_at") <= F.lit(until)))
    done = ingested_files(spark, ledger_path).select("file_name")
    new_files = window.select("file_name").distinct().join(done, "file_name", "left_anti")
    if new_files.isEmpty():
        return spark.createDataFrame([], PARSED_SCHEMA)
    batch = new_batch_id(since, until)
    new_lines = window.join(new_files, "file_name", "left_semi")
    reg_path, app_path = _batch_path(registered_path, batch), _batch_path(app_loaded_path, batch)
    write_parsed_tables(L.parse_events(new_lines), reg_path, app_path)
    new_files.select("file_name", F.lit(batch).alias("batch")).write.mode("append").parquet(ledger_path)
    return read_parsed_tables(spark, reg_path, app_path)


def read_committed(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    """Rows of an ingested table whose batch the ledger lists; the batch column is dropped."""
    batches = ingested_files(spark, ledger_path).select("batch").distinct()
    return spark.read.parquet(table_path).join(batches, "batch", "left_semi").drop("batch")


def ingest_log_in_windows(spark: SparkSession, root: str, windows: int = 3) -> DataFrame:
    """Ingest the folder's whole log in consecutive landing windows, then rerun the last one.

    The rerun finds every file in the ledger and appends nothing. The result
    is every row the runs appended, which equals one parse of the whole log.
    """
    lines = catalog.log_lines(spark, root)
    first, last = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    registered = new_work_dir(spark, "ingest-registered")
    app_loaded = new_work_dir(spark, "ingest-app_loaded")
    ledger = new_work_dir(spark, "ingest-ledger")
    if first is None:
        return spark.createDataFrame([], PARSED_SCHEMA)
    start = first - timedelta(seconds=1)
    step = (last - start) / windows
    bounds = [start + step * i for i in range(windows)] + [last]
    appended = None
    for since, until in zip(bounds, bounds[1:]):
        rows = ingest_window(spark, lines, since, until, registered, app_loaded, ledger)
        appended = rows if appended is None else appended.unionByName(rows)
    rerun = ingest_window(spark, lines, bounds[-2], bounds[-1], registered, app_loaded, ledger)
    return appended.unionByName(rerun)
