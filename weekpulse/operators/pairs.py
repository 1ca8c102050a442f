"""Registration-load pairs of the same user.

A user with r distinct registration times and l distinct load times has r x l
pairs; that product is the output, so it is only built where a report needs
it. Both sides are first reduced to distinct ``(initiator_id, time)`` rows.

Skew: the load side is where a single very active account can hold a large
share of all rows. Matched pairs come from an *inner* join with the loads on
the left, which adaptive query execution may split when one partition is far
larger than the rest; the registration side (one or two rows per user) is
duplicated to each split. Registrations without any load come from a separate
anti join against the *distinct* load ids, which map-side aggregation shrinks
to one row per id and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.operators.retention import ADJACENT, next_week_status, usable
from weekpulse.workspace import written


def _distinct_times(events: DataFrame, name: str) -> DataFrame:
    return usable(events).select("initiator_id", F.col("time").alias(name)).distinct()


def _join_distinct(regs: DataFrame, loads: DataFrame) -> DataFrame:
    """Pairs of distinct registration times and distinct load times, NULL load for ids without one."""
    matched = loads.join(regs, "initiator_id", "inner").select("initiator_id", "time_registered", "time_app_loaded")
    load_ids = loads.select("initiator_id").distinct()
    unmatched = regs.join(load_ids, "initiator_id", "left_anti").select(
        "initiator_id", "time_registered", F.lit(None).cast("timestamp").alias("time_app_loaded")
    )
    return matched.unionByName(unmatched)


def matched_pairs(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Distinct (initiator_id, time_registered, time_app_loaded) of users with both events."""
    regs = _distinct_times(registrations, "time_registered")
    loads = _distinct_times(app_loads, "time_app_loaded")
    return loads.join(regs, "initiator_id", "inner").select("initiator_id", "time_registered", "time_app_loaded")


def registration_load_join(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Every registration time paired with every load time of the same id.

    A registration whose id has no load gives one row with NULL
    ``time_app_loaded``. Loads of ids without registration give nothing; there
    is no condition on the times.
    """
    return _join_distinct(
        _distinct_times(registrations, "time_registered"), _distinct_times(app_loads, "time_app_loaded")
    )


def next_week_flag(registrations: DataFrame, app_loads: DataFrame, rule: str = ADJACENT) -> DataFrame:
    """Every matched pair with ``app_loaded_status`` under the given week rule."""
    pairs = matched_pairs(registrations, app_loads)
    return pairs.withColumn(
        "app_loaded_status", next_week_status(F.col("time_registered"), F.col("time_app_loaded"), rule)
    )


def pairs_chronological(registrations: DataFrame, app_loads: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` pairs by registration time, then load time (NULL first), then id, ranked from 1.

    Only registrations up to the n-th earliest registration time can reach
    the first n pairs, since each registration gives at least one pair. A
    top-n (no global sort) finds that cut-off. The early registrations are
    written out, so Spark knows how few they are and drops the loads of all
    other users as it reads them, before any shuffle. The final top-n
    runs per partition and merges n rows from each, so even a user with a huge
    number of loads is never ordered in a single task.
    """
    regs = _distinct_times(registrations, "time_registered")
    cutoff = regs.orderBy("time_registered").limit(n).agg(F.max("time_registered")).scalar()
    early = written(regs.filter(F.col("time_registered") <= cutoff), "early")
    loads = _distinct_times(app_loads.join(early, "initiator_id", "left_semi"), "time_app_loaded")
    pairs = _join_distinct(early, loads)
    order = [
        F.col("time_registered").asc(),
        F.col("time_app_loaded").asc_nulls_first(),
        F.col("initiator_id").asc(),
    ]
    top = pairs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "initiator_id",
        "time_registered",
        "time_app_loaded",
    )
