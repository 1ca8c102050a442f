"""Estimated reports and the next-week return model over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekpulse import catalog
from weekpulse.functions.calendar import month_start, whole_seconds_between
from weekpulse.operators import estimates as E
from weekpulse.operators.activity import first_load_after_registration
from weekpulse.operators.model import next_week_return_scores

QUANTILES = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def approx_weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return E.approx_weekly_active_users(catalog.app_loads(spark, root))


def approx_time_to_first_load_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per registration month, estimated median, p90 and p99 seconds from registration to first later load."""
    users = first_load_after_registration(catalog.registrations(spark, root), catalog.app_loads(spark, root))
    d = users.select(
        month_start("first_registered").alias("cohort_month"),
        whole_seconds_between("first_load_after", "first_registered").alias("d"),
    )
    return E.approx_quantiles_by_group(d, "cohort_month", "d", QUANTILES)


def approx_heavy_loaders(spark: SparkSession, root: str) -> DataFrame:
    return E.heavy_loaders(catalog.app_loads(spark, root))


def sampled_next_week_rate(spark: SparkSession, root: str) -> DataFrame:
    return E.sampled_next_week_rate(catalog.registrations(spark, root), catalog.app_loads(spark, root))


def next_week_return_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability of becoming a next-week user for the later cohorts, from a model of the earlier ones."""
    return next_week_return_scores(catalog.registrations(spark, root), catalog.app_loads(spark, root))


# Exact values the estimates are held to.
WEEKLY_ACTIVE_USERS_EXACT_SQL = """
SELECT CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(DISTINCT initiator_id)::DOUBLE AS active_users
FROM app_loads WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
"""

TIME_TO_FIRST_LOAD_QUANTILES_EXACT_SQL = """
WITH r AS (
    SELECT initiator_id, min(time) AS r FROM registrations
    WHERE initiator_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
), f AS (
    SELECT r.initiator_id, r.r, min(l.time) AS f FROM r JOIN app_loads l USING (initiator_id)
    WHERE l.time IS NOT NULL AND l.time >= r.r GROUP BY ALL
), d AS (
    SELECT CAST(date_trunc('month', r AT TIME ZONE 'UTC') AS DATE) AS cohort_month,
           (epoch(f) - epoch(r))::BIGINT AS d FROM f
)
SELECT cohort_month, count(*)::BIGINT AS users,
       quantile_disc(d, 0.5) AS p50, quantile_disc(d, 0.9) AS p90, quantile_disc(d, 0.99) AS p99
FROM d GROUP BY ALL
"""

LOADS_PER_ID_EXACT_SQL = """
SELECT initiator_id, count(*)::DOUBLE AS loads, sum(count(*)) OVER ()::DOUBLE AS total
FROM app_loads WHERE initiator_id IS NOT NULL GROUP BY ALL
"""

