"""Per-user first events and the next-week rate.

A registered user is an id with a registration. R is its earliest
registration time and L its earliest load time, whenever it is (even before R).
The user is a *next-week user* when L's Monday-to-Sunday UTC week starts exactly
seven days after R's week. The next-week rate is the truncated whole-number
percentage of registered users who are next-week users.

Plan shape: both event tables are projected to ``(initiator_id, time, kind)``,
unioned and reduced with ONE ``groupBy(initiator_id)`` of ``min``/``max``
aggregates. ``min`` and ``max`` combine map-side, so each task ships at most one
row per user however many events that user has; a very active account costs no
more in the shuffle than a quiet one. No join is needed, because a user's
smallest registration-load pair is made of the two separate minimums. The
final counts are a global aggregate with partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.functions.calendar import iso_week, utc_year, week_monday
from weekpulse.functions.labels import clean_label, truncated_pct

ADJACENT = "adjacent"
YEAR_WEEK = "year_week"
WEEK_RULES = (ADJACENT, YEAR_WEEK)


def usable(events: DataFrame) -> DataFrame:
    """Event rows with both an id and a time; the statistics ignore the rest."""
    return events.filter(F.col("initiator_id").isNotNull() & F.col("time").isNotNull())


def _side(events: DataFrame, is_registration: bool, label: str | None) -> DataFrame:
    cols = [F.col("initiator_id"), F.col("time"), F.lit(is_registration).alias("is_reg")]
    if label is not None:
        cols.append(clean_label(label).alias("label"))
    return usable(events).select(*cols)


def tagged_events(registrations: DataFrame, app_loads: DataFrame, with_labels: bool = False) -> DataFrame:
    """Both tables as one frame of ``(initiator_id, time, is_reg[, label])`` usable rows."""
    reg_label = "channel" if with_labels else None
    load_label = "device_type" if with_labels else None
    return _side(registrations, True, reg_label).unionByName(_side(app_loads, False, load_label))


def _first_label(is_reg: Column) -> Column:
    """Label of the earliest row of one side: the smallest non-NULL label among rows at that time."""
    pick = F.min(F.when(is_reg, F.struct(F.col("time"), F.col("label").isNull().alias("missing"), F.col("label"))))
    return pick.getField("label")


def firsts_of(events: DataFrame, with_labels: bool = False) -> DataFrame:
    """Per id of a tagged event frame: first registration, first and last load (and first labels)."""
    is_reg = F.col("is_reg")
    aggs = [
        F.min(F.when(is_reg, F.col("time"))).alias("first_registered"),
        F.min(F.when(~is_reg, F.col("time"))).alias("first_loaded"),
        F.max(F.when(~is_reg, F.col("time"))).alias("last_loaded"),
    ]
    if with_labels:
        aggs += [_first_label(is_reg).alias("first_channel"), _first_label(~is_reg).alias("first_device")]
    return usable(events).groupBy("initiator_id").agg(*aggs)


def first_events(
    registrations: DataFrame,
    app_loads: DataFrame,
    with_labels: bool = False,
) -> DataFrame:
    """One row per id with at least one usable registration or load.

    Columns: ``initiator_id``, ``first_registered`` (NULL without a
    registration), ``first_loaded`` and ``last_loaded`` (NULL without a load).
    With ``with_labels``, also ``first_channel`` (the cleaned channel of the
    registrations at ``first_registered``) and ``first_device`` (the cleaned
    device type of the loads at ``first_loaded``); when rows at that time
    disagree, the smallest non-NULL value wins.
    """
    return firsts_of(tagged_events(registrations, app_loads, with_labels), with_labels)


def first_pair_per_user(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Registered users with their earliest registration and earliest load (NULL if none)."""
    return (
        first_events(registrations, app_loads)
        .filter(F.col("first_registered").isNotNull())
        .select("initiator_id", "first_registered", "first_loaded")
    )


def next_week_status(first_registered: Column, first_loaded: Column, rule: str = ADJACENT) -> Column:
    """1 when the first load counts as a next-week return, else 0 (also 0 without a load).

    ``adjacent`` compares the Mondays of the two UTC weeks: the load's week must
    start exactly seven days after the registration's. ``year_week`` is the
    legacy comparison of calendar year and ISO week: with ``dy`` the year
    difference and ``dw`` the ISO-week difference it flags ``dy = 0 and dw = 1``,
    ``dy = 1 and dw = -52``, and ``dw = -51`` whatever the years. It errs around
    New Year and is kept for comparison with older reports.
    """
    if rule == ADJACENT:
        hit = F.datediff(week_monday(first_loaded), week_monday(first_registered)) == 7
    elif rule == YEAR_WEEK:
        dy = utc_year(first_loaded) - utc_year(first_registered)
        dw = iso_week(first_loaded) - iso_week(first_registered)
        hit = ((dy == 0) & (dw == 1)) | ((dy == 1) & (dw == -52)) | (dw == -51)
    else:
        raise ValueError(f"unknown week rule {rule!r}; expected one of {WEEK_RULES}")
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")


def user_next_week_status(
    registrations: DataFrame,
    app_loads: DataFrame,
    rule: str = ADJACENT,
    with_labels: bool = False,
) -> DataFrame:
    """Per registered user: first registration and load, their week Mondays, and ``app_loaded_status``."""
    return statuses_of(firsts_of(tagged_events(registrations, app_loads, with_labels), with_labels), rule, with_labels)


def statuses_of(firsts: DataFrame, rule: str = ADJACENT, with_labels: bool = False) -> DataFrame:
    """``user_next_week_status`` of per-id firsts, keeping only registered ids."""
    users = firsts.filter(F.col("first_registered").isNotNull())
    extra = ["first_channel", "first_device"] if with_labels else []
    return users.select(
        "initiator_id",
        "first_registered",
        "first_loaded",
        week_monday("first_registered").alias("registered_week"),
        week_monday("first_loaded").alias("first_load_week"),
        next_week_status(F.col("first_registered"), F.col("first_loaded"), rule).alias("app_loaded_status"),
        *extra,
    )


def rate_columns(status: Column | str = "app_loaded_status") -> list[Column]:
    """Aggregates of the rate: ``registered_users``, ``next_week_users`` (BIGINT)."""
    s = F.col(status) if isinstance(status, str) else status
    return [
        F.count(F.lit(1)).alias("registered_users"),
        F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias("next_week_users"),
    ]


def with_rate_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("next_week_pct", truncated_pct("next_week_users", "registered_users"))


def summarize_rate(statuses: DataFrame) -> DataFrame:
    """One row: ``registered_users``, ``next_week_users``, ``next_week_pct`` (NULL when no users)."""
    return with_rate_pct(statuses.agg(*rate_columns()))


def next_week_rate(registrations: DataFrame, app_loads: DataFrame, rule: str = ADJACENT) -> DataFrame:
    """The next-week rate of the two event tables, as one row."""
    return summarize_rate(user_next_week_status(registrations, app_loads, rule))


def next_week_rate_of(events: DataFrame, rule: str = ADJACENT) -> DataFrame:
    """The next-week rate of one tagged event frame (``initiator_id``, ``time``, ``is_reg``)."""
    return summarize_rate(statuses_of(firsts_of(events), rule))


def next_week_rate_by(statuses: DataFrame, key: Column, name: str) -> DataFrame:
    """The rate per group of users; NULL keys form their own group."""
    return with_rate_pct(statuses.groupBy(key.alias(name)).agg(*rate_columns()))


def metric_line(rate_row) -> str:
    """The report line of a computed rate, e.g. ``Metric: 37%``."""
    pct = rate_row["next_week_pct"]
    return "Metric: n/a (no registered users)" if pct is None else f"Metric: {pct}%"
