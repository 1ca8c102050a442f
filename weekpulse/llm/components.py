"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.llm.stages import written


def component_labels(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For links (a, b), the smallest id reachable from each linked id, as (id, label).

    Every round gives each node the smallest label among its neighbours, then the
    label of its label, so even long chains need few rounds. Rounds are written
    out; only a count of changes reaches the driver.
    """
    both = written(spark, links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    labels = written(spark, both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("next"))
        target = labels.select(F.col("id").alias("next"), F.col("label").alias("beyond"))
        moved = lower.join(target, "next").select("id", F.col("label").alias("old"), F.least("next", "beyond").alias("label"))
        moved = written(spark, moved, "labels")
        labels = moved.select("id", "label")
        if moved.filter("label != old").isEmpty():
            return labels
