"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, and each segment value points to the codes that have
it. If two codes differ in d bits, some segment differs in at most d / segments
bits. So a search looks up all values within a growing radius of every segment,
checks the full distance of what it finds, and stops for a query once its k-th
best distance is one that the radius must have covered.

Equal codes are one entry that remembers its k smallest ids, so a vector stored
many times costs as much as one stored once.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.catalog import read_table
from weekpulse.llm.stages import written

NEIGHBOURS = 10
CODE_BITS = 64
QUERY_EVERY = 20


def sign_codes(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """id and code: bit i is set if element i is positive.

    Elements past the 64th are left out; a missing one counts as zero, and so does
    NULL. Rows without an id or a vector have no code and are dropped.
    """
    masks = np.uint64(1) << np.arange(CODE_BITS, dtype=np.uint64)
    signs = [F.when(F.get(vector, F.lit(i)) > 0, F.lit(mask)).otherwise(F.lit(0)) for i, mask in enumerate(masks.view(np.int64).tolist())]
    bits = reduce(Column.bitwiseOR, signs)
    return vectors.filter(F.col(id_column).isNotNull() & F.col(vector).isNotNull()).select(F.col(id_column).alias("id"), bits.alias("code"))


def _segment_bits(codes: int) -> list[int]:
    """Segment lengths that leave about one code per segment value."""
    segments = max(2, round(CODE_BITS / max(8, math.log2(max(codes, 2)))))
    return [CODE_BITS // segments + (k < CODE_BITS % segments) for k in range(segments)]


def _segments(code: Column, lengths: list[int]) -> Column:
    """The code's segment values, as an array of (segment, value)."""
    parts, shift = [], 0
    for k, bits in enumerate(lengths):
        value = F.shiftrightunsigned(code, shift).bitwiseAND(F.lit((1 << bits) - 1))
        parts.append(F.struct(F.lit(k).alias("segment"), value.alias("value")))
        shift += bits
    return F.array(*parts)


def _differences(lengths: list[int]) -> Column:
    """Differing bits of ``query`` and ``code`` in each segment."""
    other = F.col("query").bitwiseXOR(F.col("code"))
    return F.transform(_segments(other, lengths), lambda part: F.bit_count(part["value"]))


def _first_rows(df: DataFrame, group: str, order: list[str], n: int) -> DataFrame:
    """The first n rows of each group; Spark drops most others before the shuffle."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("_place", place).filter(F.col("_place") <= n).drop("_place")


def nearest_codes(spark: SparkSession, queries: DataFrame, codes: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest other rows of each query, as (query_id, rank, neighbour_id, distance).

    Both inputs have ``id`` and ``code`` (64 bits). Distance is the number of
    differing bits; among equal distances smaller ids come first. A row is not its
    own neighbour. With fewer than k other rows, all are returned. Rows that repeat
    an id and code count once.
    """
    keep = k + 1
    first_ids = _first_rows(codes.select("id", "code").distinct(), "code", ["id"], keep)
    entries = written(spark, first_ids.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")), "codes")
    lengths = _segment_bits(entries.count())
    longest = max(lengths)
    index = written(
        spark,
        entries.select("code", F.element_at("ids", 1).alias("first_id"), F.size("ids").alias("n_ids"), F.inline(_segments(F.col("code"), lengths))),
        "index",
    )
    open_queries = written(spark, queries.select(F.col("code").alias("query")).distinct(), "queries")
    near = None
    finished = []
    for radius in range(longest + 1):
        flips = np.array([sum(1 << b for b in chosen) for chosen in combinations(range(longest), radius)], np.int64)
        lookups = (
            open_queries.repartition("query")
            .select("query", F.inline(_segments(F.col("query"), lengths)))
            .select("query", "segment", "value", F.explode(F.lit(flips)).alias("flip"))
            .filter(F.col("flip") < F.element_at(F.lit(np.array([1 << n for n in lengths], np.int64)), F.col("segment") + 1))
            .select("query", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        )
        differences = _differences(lengths)
        # Spark judges the lookups by the few queries they come from and would broadcast them, hence the hint.
        # A code turns up once per search: in the first of its closest segments.
        found = (
            lookups.hint("merge").join(index, ["segment", "value"])
            .filter(F.array_position(differences, F.array_min(differences)) == F.col("segment") + 1)
            .select("query", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance"), "first_id", "code", "n_ids")
        )
        nearest = _first_rows(found if near is None else near.union(found), "query", ["distance", "first_id"], keep)
        by_distance = Window.partitionBy("query").orderBy("distance", "first_id").rowsBetween(Window.unboundedPreceding, 0)
        covered = len(lengths) * (radius + 1) - 1
        enough = (F.col("distance") <= covered) & (F.sum("n_ids").over(by_distance) >= keep)
        done = F.max(enough).over(Window.partitionBy("query"))
        near = written(spark, nearest.withColumn("done", done), "near")
        finished.append(near.filter("done" if radius < longest else "true").drop("done"))
        near = near.filter("not done").drop("done")
        open_queries = written(spark, open_queries.join(finished[-1].select("query").distinct(), "query", "left_anti"), "queries")
        if open_queries.isEmpty():
            break

    results = finished[0]
    for more in finished[1:]:
        results = results.union(more)
    ranked = F.array_sort(F.collect_list(F.struct("distance", F.col("id").alias("neighbour_id"))))
    lists = (
        results.join(entries, "code")
        .select("query", "distance", F.explode("ids").alias("id"))
        .groupBy("query")
        .agg(F.slice(ranked, 1, keep).alias("near"))
    )
    others = F.slice(F.filter("near", lambda x: x["neighbour_id"] != F.col("id")), 1, k)
    return (
        queries.select("id", F.col("code").alias("query"))
        .distinct()
        .join(lists, "query")
        .select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "near"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "near.neighbour_id", "near.distance")
    )


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Search every twentieth vector of a table folder against all its vectors, by sign codes."""
    codes = written(spark, sign_codes(read_table(spark, root, "embeddings")), "signs")
    return nearest_codes(spark, codes.filter(F.col("id") % QUERY_EVERY == 0), codes)
