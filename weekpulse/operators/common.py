"""Aggregation shapes shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counts_and_users(
    df: DataFrame,
    keys: Sequence[str],
    rows_name: str,
    users_name: str = "users",
    user: str = "initiator_id",
) -> DataFrame:
    """Per group: row count and distinct non-NULL users, as two aggregation levels.

    The first level groups by the keys *and* the user, so its shuffle spreads
    by user even when there are few groups, and one very active user collapses
    map-side to a row per task. The second level sums those rows per group;
    its partial aggregate leaves one row per group and task. A one-level
    ``count(DISTINCT user)`` would instead send every group to one task.
    """
    per_user = df.groupBy(*keys, user).agg(F.count(F.lit(1)).alias("_rows"))
    return per_user.groupBy(*keys).agg(
        F.sum("_rows").cast("bigint").alias(rows_name),
        F.count(user).alias(users_name),
    )
