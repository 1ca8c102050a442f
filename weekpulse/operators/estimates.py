"""Estimates with stated error bounds, for when exact answers cost too much.

* ``approx_weekly_active_users``: one mergeable sketch of ids per week, exact
  for small weeks.
* ``approx_quantiles_by_group``: a log-bucket histogram (the DDSketch idea).
  Every value in bucket ``i >= 1`` lies in ``(g^(i-2), g^(i-1)]``, so the bucket's
  representative is within relative error ``alpha`` of any of them, in
  particular of the exact quantile. Buckets per group are few (about
  ``log(max)/log(g)``), whatever the number of values.
* ``heavy_loaders``: Misra-Gries summaries of at most ``k`` counters per input
  partition, summed per id. Every estimate undercounts by at most ``N/(k+1)``.
  Only the summaries are shuffled, never one row per id.
* ``sampled_next_week_rate``: a per-user hash sample, applied before any
  shuffle so the work shrinks with the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions.calendar import week_monday
from weekpulse.operators.retention import rate_columns, usable, user_next_week_status

# A sketch keeps up to 2^16 ids as hashes. It is exact below that, and has a standard error of 0.4% above.
SKETCH_BITS = 16


def approx_weekly_active_users(app_loads: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct loading users per UTC week (``week_start``, ``active_users_estimate``).

    Each task keeps one sketch per week, and only sketches are shuffled. Weeks with
    fewer than ``2 ** bits`` users are counted exactly; above, an estimate is off by
    more than 2% only at five standard deviations.
    """
    weeks = usable(app_loads).select(week_monday("time").alias("week_start"), "initiator_id")
    users = F.theta_sketch_estimate(F.theta_sketch_agg("initiator_id", bits))
    return weeks.groupBy("week_start").agg(users.cast("double").alias("active_users_estimate"))


def log_bucket(value: Column, gamma: float) -> Column:
    """Bucket index of a non-negative value; 0 holds exactly the zeros."""
    return F.when(value <= 0, F.lit(0)).otherwise(F.ceil(F.log(value.cast("double")) / math.log(gamma)) + 1)


def bucket_value(bucket: Column, gamma: float) -> Column:
    """Representative of a bucket: within ``alpha`` of every value the bucket holds."""
    return F.when(bucket == 0, F.lit(0.0)).otherwise(2 * F.pow(F.lit(gamma), bucket - 1) / (gamma + 1))


def approx_quantiles_by_group(
    values: DataFrame,
    group: str,
    value: str,
    percents: dict[str, int],
    alpha: float = 0.005,
) -> DataFrame:
    """Per group: ``users`` (exact count) and, per name in ``percents``, a quantile estimate.

    ``percents`` maps output names to whole percentages. The exact q-quantile
    is the smallest value with at least a share q of the values at or below it,
    i.e. the ``ceil(q * n)``-th smallest. It falls in the first bucket whose
    running count reaches that rank; the bucket's representative is returned.
    """
    gamma = (1 + alpha) / (1 - alpha)
    counts = (
        values.filter(F.col(value).isNotNull())
        .groupBy(group, log_bucket(F.col(value), gamma).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_group = Window.partitionBy(group)
    running = per_group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("cum", F.sum("n").over(running)).withColumn("total", F.sum("n").over(per_group))
    aggs = [F.first("total").alias("users")]
    for name, pct in percents.items():
        # rank = ceil(pct * total / 100) in integer arithmetic
        reached = F.col("cum") * 100 >= F.col("total") * pct
        aggs.append(bucket_value(F.min(F.when(reached, F.col("bucket"))), gamma).alias(name))
    return cum.groupBy(group).agg(*aggs)


def _partition_summary(k: int):
    """Task-side Misra-Gries reducer; self-contained so it ships to Python workers by value."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def keep_k(counts: pd.Series) -> pd.Series:
            # Subtract the (k+1)-th largest count from all counters, drop the non-positive.
            if len(counts) <= k:
                return counts
            reduced = counts - counts.nlargest(k + 1).iloc[-1]
            return reduced[reduced > 0]

        counts = pd.Series(dtype="int64")
        for batch in batches:
            ids = batch["initiator_id"].dropna()
            counts = counts.add(ids.value_counts(), fill_value=0)
            if len(counts) > 4 * k:
                counts = keep_k(counts)
        counts = keep_k(counts)
        yield pd.DataFrame({"initiator_id": counts.index.astype("int64"), "count": counts.to_numpy(dtype="int64")})

    return summarize


def heavy_loaders(app_loads: DataFrame, share: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Ids with more than ``share`` of all loads, with estimates off by at most ``error`` of them.

    Rows with NULL id are ignored; N counts the rest, repeats included. Each
    task reduces its rows to a Misra-Gries summary of ``k`` counters, with
    ``k + 1`` at least twice ``1/error``, so summed estimates undercount by at
    most ``error * N / 2``. Reporting every id whose estimate reaches
    ``share - error / 2`` (never below ``error``) then returns every id above
    ``share`` and no id below ``error``.
    """
    k = math.ceil(2 / error)
    loads = app_loads.select("initiator_id").filter(F.col("initiator_id").isNotNull())
    total = loads.agg(F.count(F.lit(1))).scalar()
    summaries = loads.mapInPandas(_partition_summary(k), schema="initiator_id BIGINT, count BIGINT")
    estimates = summaries.groupBy("initiator_id").agg(F.sum("count").cast("double").alias("loads_estimate"))
    threshold = max(share - error / 2, error)
    return estimates.filter(F.col("loads_estimate") >= total * F.lit(threshold))


def sample_users(events: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Rows of the users whose seeded 64-bit id hash falls in the lowest ``fraction`` of its range.

    Each user is in or out independently of all others and of the row order,
    and all of a user's rows follow the user.
    """
    unit = F.xxhash64(F.col("initiator_id"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / float(2**63)
    return events.filter(unit < fraction)


def sampled_next_week_rate(
    registrations: DataFrame, app_loads: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """The next-week rate estimated from a per-user sample of about ``fraction`` of the users."""
    statuses = user_next_week_status(
        sample_users(registrations, fraction, seed), sample_users(app_loads, fraction, seed)
    )
    counts = statuses.agg(*rate_columns())
    return counts.select(
        F.col("registered_users").alias("sampled_users"),
        F.col("next_week_users").alias("sampled_next_week_users"),
        F.when(
            F.col("registered_users") > 0, F.col("next_week_users") * 100.0 / F.col("registered_users")
        ).alias("estimate_pct"),
    )
