"""Bounded, repeatable training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.llm.stages import written

FOLDS = 5
MAX_TRAINING_ROWS = 8_000


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by a checksum of its id never trains a model."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def training_rows(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """place, text and label (0 or 1) of at most ``max_rows`` labelled documents that are not held out.

    The ones with the smallest hashes of their ids are taken, so reruns agree.
    Only their ids are small enough to be sent to every task. ``place`` is a hash to sort
    them by, for training that depends on the order.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & ~is_held_out())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(written(spark, chosen, "chosen")), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("place"), "text", "label"
    )
