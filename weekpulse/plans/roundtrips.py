"""Storage round trips: event tables through Parquet, status flags through CSV.

Each function writes to a fresh folder under the session's checkpoint folder
and returns the rows read back, so the write and the read are both exercised.
The returned DataFrame reads that folder lazily; the folder is left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekpulse import catalog
from weekpulse.schema import REGISTERED_COLUMNS
from weekpulse.sources.event_tables import event_rows, read_event_table, write_event_table
from weekpulse.sources.status_csv import read_status_csv, write_status_csv
from weekpulse.workspace import new_work_dir

PARQUET_EVENT_SINK_SQL = """
SELECT channel, client, event, initiator_id, time FROM registrations
"""

PARQUET_EVENT_SCAN_SQL = """
SELECT 'registered' AS target, event, initiator_id, time FROM registrations
UNION ALL
SELECT 'app_loaded', event, initiator_id, time FROM app_loads
"""

CSV_STATUS_SCAN_SQL = """
SELECT event, time, app_loaded_status FROM status_flags
"""


def parquet_event_sink(spark: SparkSession, root: str, mode: str = "error", path: str | None = None) -> DataFrame:
    """Write the registrations as a Parquet folder and read them back unchanged."""
    target = path or new_work_dir(spark, "registered")
    write_event_table(catalog.registrations(spark, root).select(*REGISTERED_COLUMNS), target, mode)
    return read_event_table(spark, target)


def parquet_event_scan(spark: SparkSession, root: str) -> DataFrame:
    """Both stored event tables as one relation of (target, event, initiator_id, time)."""
    return event_rows(catalog.registrations(spark, root), catalog.app_loads(spark, root))


def csv_status_scan(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the status flags as CSV with a header and read them back with inferred types."""
    target = path or new_work_dir(spark, "status-csv")
    write_status_csv(catalog.status_flags(spark, root), target)
    return read_status_csv(spark, target)
