"""Upkeep of the stored events: erase users on request, and merge all sources into one clean history."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse import catalog
from weekpulse.plans.activity import parsed_log
from weekpulse.plans.jobs import read_parsed_tables, write_parsed_tables
from weekpulse.plans.logreports import PARSED_LOG_ROWS_SQL
from weekpulse.schema import APP_LOADED, PARSED_COLUMNS, REGISTERED
from weekpulse.workspace import new_work_dir

# The account that the uptime monitor logs in with.
MONITORING_ACCOUNT = 3458764513820540927


def _mentions(name: str, user_ids: Collection[int]) -> Column:
    """Whether a row of the table belongs to one of the users, or its log line names one anywhere."""
    if name == catalog.LOG_LINES:
        numbers = F.regexp_extract_all("line", F.lit("[0-9]+"), F.lit(0))
        found = F.arrays_overlap(numbers, F.array(*[F.lit(str(abs(i))) for i in sorted(user_ids)]))
    else:
        found = F.col("initiator_id").isin(*user_ids)
    return F.coalesce(found, F.lit(False))


def erase_users(spark: SparkSession, root: str, target: str, user_ids: Collection[int]) -> DataFrame:
    """Write the event tables and the log below ``target`` without any trace of the given users.

    Log lines go whenever they contain an id as a number of its own, so quoted
    ids, other events and malformed lines are covered. All other rows stay as
    they are. Returns one row per table: source, removed_rows and kept_rows.
    Fails if an id is left in what was written.
    """
    if not user_ids:
        raise ValueError("name at least one user to erase")
    report = None
    for name in (catalog.REGISTRATIONS, catalog.APP_LOADS, catalog.LOG_LINES):
        rows = catalog.read_table(spark, root, name)
        rows.filter(~_mentions(name, user_ids)).write.parquet(catalog.table_path(target, name))
        kept = catalog.read_table(spark, target, name)
        if not kept.filter(_mentions(name, user_ids)).isEmpty():
            raise RuntimeError(f"{name}: a user to erase is still in the written table")
        before, after = rows.count(), kept.count()
        counts = spark.range(1).select(
            F.lit(name).alias("source"),
            F.lit(before - after).cast("bigint").alias("removed_rows"),
            F.lit(after).cast("bigint").alias("kept_rows"),
        )
        report = counts if report is None else report.union(counts)
    return report


def erase_monitoring_account(spark: SparkSession, root: str) -> DataFrame:
    """Copy the tables of a folder to a work folder without the monitoring account's traces."""
    return erase_users(spark, root, new_work_dir(spark, "erased"), [MONITORING_ACCOUNT])


def merge_events(events: DataFrame, registered_path: str, app_loaded_path: str, set_aside_path: str) -> None:
    """Write parsed event rows as the two event tables, each distinct event once.

    Rows without an id or a time go to a table of their own. A client without
    any value is the same as no client.
    """
    client = F.when(F.col("client.app_version").isNotNull() | F.col("client.os").isNotNull(), F.col("client"))
    rows = events.withColumn("client", client)
    complete = F.col("initiator_id").isNotNull() & F.col("time").isNotNull()
    rows.filter(~complete).write.parquet(set_aside_path)
    write_parsed_tables(rows.filter(complete).distinct(), registered_path, app_loaded_path)


def merge_event_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored event tables with the parsed log; returns the rows of both written tables."""
    none = F.lit(None).cast("string")
    regs = catalog.registrations(spark, root).withColumns({"target": F.lit(REGISTERED), "device_type": none})
    loads = catalog.app_loads(spark, root).withColumns({"target": F.lit(APP_LOADED), "channel": none})
    events = regs.select(*PARSED_COLUMNS).union(loads.select(*PARSED_COLUMNS)).union(parsed_log(spark, root))
    registered, app_loaded, aside = (new_work_dir(spark, f"merged-{n}") for n in ("registered", "app_loaded", "set_aside"))
    merge_events(events, registered, app_loaded, aside)
    return read_parsed_tables(spark, registered, app_loaded)


ERASE_MONITORING_ACCOUNT_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS source, count(*) FILTER ({test})::BIGINT AS removed_rows, "
    f"count(*) FILTER (NOT {test})::BIGINT AS kept_rows FROM {name}"
    for name, test in {
        "registrations": f"coalesce(initiator_id = {MONITORING_ACCOUNT}, FALSE)",
        "app_loads": f"coalesce(initiator_id = {MONITORING_ACCOUNT}, FALSE)",
        "log_lines": f"regexp_matches(line, '(^|[^0-9]){MONITORING_ACCOUNT}([^0-9]|$)')",
    }.items()
)

MERGE_EVENT_HISTORY_SQL = f"""
WITH e AS (
    SELECT 'registered' AS target, channel, client, NULL AS device_type, event, initiator_id, time AT TIME ZONE 'UTC' AS time
    FROM registrations
    UNION ALL SELECT 'app_loaded', NULL, client, device_type, event, initiator_id, time AT TIME ZONE 'UTC' FROM app_loads
    UNION ALL SELECT * FROM ({PARSED_LOG_ROWS_SQL})
)
SELECT DISTINCT target, channel, CASE WHEN client.app_version IS NOT NULL OR client.os IS NOT NULL THEN client END AS client,
       device_type, event, initiator_id, time
FROM e WHERE initiator_id IS NOT NULL AND time IS NOT NULL
"""
