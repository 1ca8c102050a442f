"""Product activity reports: daily and weekly counts, cohorts, sessions, adoption.

Inputs are event DataFrames with ``initiator_id`` and ``time`` (plus
``device_type`` or ``client`` where a report needs them). Distinct-user counts
use the two-level shape of ``counts_and_users``, so no group is funnelled
through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions.calendar import (
    SECONDS_PER_DAY,
    iso_weekday,
    month_start,
    utc_date,
    utc_hour,
    week_monday,
    weeks_between,
    whole_seconds_between,
)
from weekpulse.functions.labels import clean_label, truncated_pct
from weekpulse.operators.common import counts_and_users
from weekpulse.operators.retention import usable
from weekpulse.operators.sequence import first_at_or_after


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct users per UTC day and ``target``; rows with NULL time are ignored."""
    dated = events.filter(F.col("time").isNotNull()).select(
        utc_date("time").alias("day"), "target", "initiator_id"
    )
    return counts_and_users(dated, ["day", "target"], "events")


def weekly_active_users(app_loads: DataFrame) -> DataFrame:
    """Per UTC week (its Monday): distinct users with a load and the number of load rows."""
    weeks = usable(app_loads).select(week_monday("time").alias("week_start"), "initiator_id")
    return counts_and_users(weeks, ["week_start"], "loads", "active_users").select(
        "week_start", "active_users", "loads"
    )


def first_registration(registrations: DataFrame) -> DataFrame:
    """``initiator_id`` and ``first_registered`` of every usable registration."""
    return usable(registrations).groupBy("initiator_id").agg(F.min("time").alias("first_registered"))


def cohort_retention_matrix(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Per registration-week cohort and later week: cohort size and users active in that week.

    Loads are first reduced to distinct (user, week) rows, so a very active
    user adds one row per week to the join, not one per load.
    """
    cohorts = first_registration(registrations).select(
        "initiator_id", week_monday("first_registered").alias("cohort_week")
    )
    load_weeks = usable(app_loads).select("initiator_id", week_monday("time").alias("load_week")).distinct()
    active = (
        load_weeks.join(cohorts, "initiator_id")
        .select("cohort_week", weeks_between(F.col("load_week"), F.col("cohort_week")).alias("weeks_since"))
        .filter(F.col("weeks_since") >= 0)
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort_week").select("cohort_week", "weeks_since", "cohort_users", "active_users")


def first_load_after_registration(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Registered users with R (first registration) and F, the earliest load at or after R (NULL if none)."""
    users = first_registration(registrations)
    after = first_at_or_after(users.select("initiator_id", F.col("first_registered").alias("since")), app_loads)
    return users.join(after.withColumnRenamed("time", "first_load_after"), "initiator_id", "left")


def time_to_first_load_by_month(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Per registration month: users, users with a later load, and mean/min/max seconds to that load."""
    users = first_load_after_registration(registrations, app_loads)
    d = whole_seconds_between("first_load_after", "first_registered")
    return (
        users.select(month_start("first_registered").alias("cohort_month"), d.alias("d"))
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("registered_users"),
            F.count("d").alias("loaded_users"),
            F.avg("d").cast("double").alias("avg_seconds"),
            F.min("d").alias("min_seconds"),
            F.max("d").alias("max_seconds"),
        )
    )


def device_mix_by_week(app_loads: DataFrame) -> DataFrame:
    """Loads and distinct users per UTC week and cleaned device type (NULL its own group)."""
    rows = app_loads.filter(F.col("time").isNotNull()).select(
        week_monday("time").alias("week_start"), clean_label("device_type").alias("device"), "initiator_id"
    )
    return counts_and_users(rows, ["week_start", "device"], "loads")


def top_users_by_loads(app_loads: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` ids with the most load rows (ties by smaller id), ranked from 1.

    The per-id count combines map-side; the top-n runs per partition and then
    merges n rows per partition, with no global sort.
    """
    per_id = (
        app_loads.filter(F.col("initiator_id").isNotNull())
        .groupBy("initiator_id")
        .agg(F.count(F.lit(1)).alias("loads"))
    )
    order = [F.col("loads").desc(), F.col("initiator_id").asc()]
    top = per_id.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "initiator_id", "loads")


def first_registration_with_channel(registrations: DataFrame) -> DataFrame:
    """Per registered user: ``first_registered`` and the cleaned channel of the rows at that time.

    One ``min`` over (time, missing, channel) picks the earliest time, then a
    present channel over a missing one, then the smallest channel.
    """
    rows = usable(registrations).select("initiator_id", "time", clean_label("channel").alias("label"))
    pick = F.min(F.struct("time", F.col("label").isNull().alias("missing"), "label"))
    return (
        rows.groupBy("initiator_id")
        .agg(pick.alias("p"))
        .select("initiator_id", F.col("p.time").alias("first_registered"), F.col("p.label").alias("channel"))
    )


def registrations_by_channel_week(registrations: DataFrame) -> DataFrame:
    """New users per week of their first registration and that registration's channel."""
    users = first_registration_with_channel(registrations)
    return users.groupBy(week_monday("first_registered").alias("week_start"), "channel").agg(
        F.count(F.lit(1)).alias("users")
    )


def hourly_load_profile(app_loads: DataFrame) -> DataFrame:
    """Loads and distinct users per ISO weekday (1 = Monday) and UTC hour."""
    rows = app_loads.filter(F.col("time").isNotNull()).select(
        iso_weekday("time").alias("weekday"), utc_hour("time").alias("hour"), "initiator_id"
    )
    return counts_and_users(rows, ["weekday", "hour"], "loads")


def app_version_adoption(app_loads: DataFrame) -> DataFrame:
    """Per week and client app version: loads, distinct users, and their share of the week's users."""
    rows = app_loads.filter(
        F.col("time").isNotNull() & F.col("client").isNotNull() & F.col("client.app_version").isNotNull()
    ).select(week_monday("time").alias("week_start"), F.col("client.app_version").alias("app_version"), "initiator_id")
    per_user = rows.groupBy("week_start", "app_version", "initiator_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_version = per_user.groupBy("week_start", "app_version").agg(
        F.sum("_rows").cast("bigint").alias("loads"), F.count("initiator_id").alias("users")
    )
    week_users = (
        per_user.filter(F.col("initiator_id").isNotNull())
        .select("week_start", "initiator_id")
        .distinct()
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("_week_users"))
    )
    return (
        per_version.join(week_users, "week_start", "left")
        .withColumn("share", F.try_divide(F.col("users").cast("double"), F.col("_week_users").cast("double")))
        .select("week_start", "app_version", "loads", "users", "share")
    )


def load_sessions(app_loads: DataFrame, gap_seconds: int = 1800, split_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Each user's loads grouped into sessions: a gap of more than ``gap_seconds`` starts a new one.

    A session-by-gap is sequential per user, and a single account may hold a
    large share of all loads, so no step orders a user's whole timeline in one
    task. The timeline is cut at fixed ``split_seconds`` boundaries:

    1. Inside each (user, slice), runs of loads no more than the gap apart are
       found with a window, in parallel across slices.
    2. Only the first run of a slice can continue the previous slice's last
       run. One summary row per (user, slice) records that, and a window over
       a user's slices (one row per active slice, bounded by the calendar)
       gives every slice its session-number offset.
    3. Runs take offset plus index as their session number and are summed per
       (user, session).
    """
    gap = gap_seconds * 1_000_000
    loads = usable(app_loads).select(
        "initiator_id",
        "time",
        F.unix_micros("time").alias("_us"),
        F.floor(F.unix_seconds("time") / split_seconds).alias("_slice"),
    )
    in_slice = Window.partitionBy("initiator_id", "_slice").orderBy("_us")
    running = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("_us").over(in_slice)
    starts = F.when(prev.isNull() | (F.col("_us") - prev > gap), F.lit(1)).otherwise(F.lit(0))
    runs = (
        loads.withColumn("_start", starts)
        .withColumn("_run", F.sum("_start").over(running))
        .groupBy("initiator_id", "_slice", "_run")
        .agg(
            F.min("time").alias("run_start"),
            F.max("time").alias("run_end"),
            F.count(F.lit(1)).alias("run_loads"),
        )
    )
    slices = runs.groupBy("initiator_id", "_slice").agg(
        F.min("run_start").alias("_first"), F.max("run_end").alias("_last"), F.count(F.lit(1)).alias("_runs")
    )
    by_slice = Window.partitionBy("initiator_id").orderBy("_slice")
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(by_slice)
    continues = F.when(
        prev_last.isNotNull() & (F.unix_micros("_first") - F.unix_micros(prev_last) <= gap), F.lit(1)
    ).otherwise(F.lit(0))
    offsets = (
        slices.withColumn("_continues", continues)
        .withColumn("_new", F.col("_runs") - F.col("_continues"))
        .withColumn("_offset", F.coalesce(F.sum("_new").over(before), F.lit(0)))
        .select("initiator_id", "_slice", "_continues", "_offset")
    )
    numbered = runs.join(offsets, ["initiator_id", "_slice"]).withColumn(
        "_session", F.col("_offset") + F.col("_run") - F.col("_continues")
    )
    return (
        numbered.groupBy("initiator_id", "_session")
        .agg(
            F.min("run_start").alias("session_start"),
            F.max("run_end").alias("session_end"),
            F.sum("run_loads").cast("bigint").alias("loads"),
        )
        .drop("_session")
    )


def any_load_next_week_rate(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Week-one retention: share of registered users with any load in the week after their registration week."""
    users = first_registration(registrations).select(
        "initiator_id", F.date_add(week_monday("first_registered"), 7).alias("target_week")
    )
    load_weeks = (
        usable(app_loads)
        .select("initiator_id", week_monday("time").alias("target_week"))
        .distinct()
        .withColumn("_hit", F.lit(1))
    )
    marked = users.join(load_weeks, ["initiator_id", "target_week"], "left")
    counts = marked.agg(
        F.count(F.lit(1)).alias("registered_users"),
        F.count("_hit").alias("retained_users"),
    )
    return counts.withColumn("retained_pct", truncated_pct("retained_users", "registered_users"))
