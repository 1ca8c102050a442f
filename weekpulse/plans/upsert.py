"""A persistent per-user table of first registration and first and last load.

Each merge folds a batch of event rows into the table: per id the earliest
registration, earliest load and latest load. ``min`` and ``max`` are
associative and idempotent, so the table does not depend on how events are
split into batches or in which order they come, and merging a batch twice or
merging repeated rows changes nothing. Ids seen for the first time are
inserted; known ids are updated.

Each merge appends its batch's rows to the table, which folds them from time
to time (``weekpulse.sources.change_table``). So a merge writes in proportion to
its batch, not to the number of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse import catalog
from weekpulse.operators.retention import usable
from weekpulse.plans.logreports import LOG_OBJECTS_SQL
from weekpulse.schema import APP_LOADED, REGISTERED
from weekpulse.sources import eventlog as L
from weekpulse.sources.change_table import last_merge, merge_changes, read_current
from weekpulse.workspace import new_work_dir

USER_FIRST_EVENTS_SQL = f"""
WITH {LOG_OBJECTS_SQL}, ev AS (
    SELECT 'registered' AS target, initiator_id, time FROM registrations
    UNION ALL SELECT 'app_loaded', initiator_id, time FROM app_loads
    UNION ALL SELECT target, initiator_id, time AT TIME ZONE 'UTC' FROM parsed
)
SELECT initiator_id,
       min(time) FILTER (WHERE target = 'registered') AS first_registered,
       min(time) FILTER (WHERE target = 'app_loaded') AS first_loaded,
       max(time) FILTER (WHERE target = 'app_loaded') AS last_loaded
FROM ev WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY initiator_id
"""

TABLE_SCHEMA = "initiator_id BIGINT, first_registered TIMESTAMP, first_loaded TIMESTAMP, last_loaded TIMESTAMP"


KEYS = ("initiator_id",)
FOLDS = {"first_registered": F.min, "first_loaded": F.min, "last_loaded": F.max}


def current_version(spark: SparkSession, table_path: str) -> int:
    """The number of the latest merge, from 0, or -1 for a table not yet written."""
    return last_merge(spark, table_path)


def read_user_firsts(spark: SparkSession, table_path: str, version: int | None = None) -> DataFrame:
    """The table, one row per user, as of a merge, by default the latest (empty before the first merge)."""
    if version is None:
        version = current_version(spark, table_path)
    if version < 0:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return read_current(spark, table_path, KEYS, FOLDS, as_of=version)


def batch_firsts(events: DataFrame) -> DataFrame:
    """Per id of a batch of (target, initiator_id, time) rows: its first and last times."""
    is_reg = F.col("target") == REGISTERED
    is_load = F.col("target") == APP_LOADED
    return (
        usable(events)
        .groupBy("initiator_id")
        .agg(
            F.min(F.when(is_reg, F.col("time"))).alias("first_registered"),
            F.min(F.when(is_load, F.col("time"))).alias("first_loaded"),
            F.max(F.when(is_load, F.col("time"))).alias("last_loaded"),
        )
        .filter(F.col("first_registered").isNotNull() | F.col("first_loaded").isNotNull())
    )


def merge_user_firsts(spark: SparkSession, table_path: str, events: DataFrame) -> int:
    """Fold a batch of event rows into the table; returns the new version number."""
    version = current_version(spark, table_path) + 1
    merge_changes(batch_firsts(events), table_path, version, KEYS, FOLDS)
    return version


def history_events(spark: SparkSession, root: str) -> DataFrame:
    regs = catalog.registrations(spark, root).select(F.lit(REGISTERED).alias("target"), "initiator_id", "time")
    loads = catalog.app_loads(spark, root).select(F.lit(APP_LOADED).alias("target"), "initiator_id", "time")
    return regs.unionByName(loads)


def upsert_history_then_log(spark: SparkSession, root: str, log_batches: int = 3) -> DataFrame:
    """Load the history tables once, then merge the parsed log in landing-time batches."""
    table = new_work_dir(spark, "user-firsts")
    merge_user_firsts(spark, table, history_events(spark, root))
    lines = catalog.log_lines(spark, root)
    first, last = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    if first is not None:
        step = (last - first) / log_batches
        for i in range(log_batches):
            lo, hi = first + step * i, (first + step * (i + 1) if i < log_batches - 1 else last)
            in_batch = F.col("landed_at") >= F.lit(lo) if i == 0 else F.col("landed_at") > F.lit(lo)
            batch_lines = lines.filter(in_batch & (F.col("landed_at") <= F.lit(hi)))
            parsed = L.parse_events(batch_lines).select("target", "initiator_id", "time")
            merge_user_firsts(spark, table, parsed)
    return read_user_firsts(spark, table)
