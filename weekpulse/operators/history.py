"""Data-quality checks over the stored event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.operators.retention import usable
from weekpulse.schema import APP_LOADED, REGISTERED


def loads_without_registration(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Ids that load the app but appear in no registration row (a registration with NULL time counts).

    Loads are reduced per id first (count, first and last time), which
    map-side aggregation keeps to one row per id and task, and only then
    anti-joined with the distinct registered ids.
    """
    registered_ids = registrations.filter(F.col("initiator_id").isNotNull()).select("initiator_id").distinct()
    per_id = (
        app_loads.filter(F.col("initiator_id").isNotNull())
        .groupBy("initiator_id")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min("time").alias("first_loaded"),
            F.max("time").alias("last_loaded"),
        )
    )
    return per_id.join(registered_ids, "initiator_id", "left_anti")


def repeat_registrations(registrations: DataFrame) -> DataFrame:
    """Ids registered at two or more distinct times, with the count and the first and last time."""
    distinct_times = usable(registrations).select("initiator_id", "time").distinct()
    per_id = distinct_times.groupBy("initiator_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min("time").alias("first_registered"),
        F.max("time").alias("last_registered"),
    )
    return per_id.filter(F.col("registrations") >= 2)


def duplicate_event_rows(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Rows stored more than once in the same table, NULLs equal to NULLs, with their copy count.

    ``tag`` is the channel of registrations and the device type of loads.
    ``event`` is part of the comparison but not of the output.
    """
    cols = ["client", "event", "initiator_id", "time"]
    rows = registrations.select(F.lit(REGISTERED).alias("target"), F.col("channel").alias("tag"), *cols).unionByName(
        app_loads.select(F.lit(APP_LOADED).alias("target"), F.col("device_type").alias("tag"), *cols)
    )
    grouped = rows.groupBy("target", "tag", *cols).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") >= 2).drop("event")
