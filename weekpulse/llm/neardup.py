"""Near-duplicate documents: sketches find candidates, whole texts confirm them.

A document's set is its distinct runs of five words. Documents with equal sets
form one class from the start, so exact copies never meet each other. Classes
that agree in a band of sketch registers share a bucket. A bucket first compares
its members with its smallest id only, so a large group of linked copies costs
comparisons in proportion to its size.

Members that this leaves in different components may still be linked to each other.
Many texts can be edits of one text, each just below the wanted similarity to the
next, so they are not compared pair by pair. Buckets that share members form a family,
and each member is reduced to its differences from what most of the family has. Two
linked texts are both close to that centre or have most of their differences in common,
so one of the few that the fewest others have must be the same. Only texts that share
such a difference are compared. No link found by the bands is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.catalog import read_table
from weekpulse.llm.components import component_labels
from weekpulse.llm.setsketch import REGISTERS, similarity, sketch
from weekpulse.llm.stages import written
from weekpulse.llm.words import mix, row_slices, words

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BAND = 6
ERRORS_ALLOWED = 5.0

_PLACES = mix(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and where each text's begin.

    A text of fewer than five words has one shingle, the whole sequence; one
    without words has none.
    """
    found = words(texts)
    counts = np.diff(found.bounds)
    runs = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], runs)
    lengths = np.repeat(np.minimum(counts, SHINGLE_WORDS), runs)
    padded = np.concatenate([found.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = lengths.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        total += np.where(k < lengths, padded[starts + k] * _PLACES[k], np.uint64(0))
    shingles = mix(total)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    sizes = [len(s) for s in sets]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and registers; both NULL without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                hashes, bounds = shingle_sets(part.column("text"))
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                keys, sketches = np.full(part.num_rows, None), np.full(part.num_rows, None)
                if len(filled):
                    starts = bounds[:-1][filled]
                    sums = [np.add.reduceat(mix(hashes ^ np.uint64(salt)), starts) for salt in (1, 2)]
                    rows = sketch(hashes, np.append(starts, bounds[-1]))
                    keys[filled] = [k.tobytes() for k in np.stack(sums, axis=1)]
                    sketches[filled] = [r.tobytes() for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "registers"],
                )

    schema = "doc_id long, n_shingles long, set_key binary, registers binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Drop the pairs whose sketches rule out the wanted similarity by five standard errors."""
    for side in ("a", "b"):
        columns = [F.col(c).alias(f"{c}_{side}") for c in ("n_shingles", "registers")]
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), *columns), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (
                np.frombuffer(b"".join(batch.column(f"registers_{s}").to_pylist()), np.uint8).reshape(batch.num_rows, -1) for s in "ab"
            )
            sizes = [batch.column(f"n_shingles_{s}").to_numpy() for s in "ab"]
            best, error = similarity(left, right, *sizes)
            keep = pa.array(best + ERRORS_ALLOWED * error >= MIN_PERCENT / 100)
            yield batch.select(["a", "b"]).filter(keep)

    sized = f"100 * least(n_shingles_a, n_shingles_b) >= {MIN_PERCENT} * greatest(n_shingles_a, n_shingles_b)"
    return pairs.filter(sized).select("a", "b", "n_shingles_a", "n_shingles_b", "registers_a", "registers_b").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the pairs whose whole shingle sets are similar enough."""
    texts = docs.select("doc_id", "text")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text_a"):
                (left, from_left), (right, from_right) = (shingle_sets(part.column(f"text_{s}")) for s in "ab")
                keep = []
                for k in range(part.num_rows):
                    a, b = left[from_left[k] : from_left[k + 1]], right[from_right[k] : from_right[k + 1]]
                    union = len(np.union1d(a, b))
                    keep.append(100 * (len(a) + len(b) - union) >= MIN_PERCENT * union)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _families(spark: SparkSession, members: DataFrame) -> DataFrame:
    """doc_id, label and family of the members of buckets; those that share a bucket have one family, its smallest id.

    Each member first takes the smallest id that leads one of its buckets. Only those
    few ids are then connected through the buckets, not the members themselves.
    """
    lead = F.min("first_id").over(Window.partitionBy("doc_id")).alias("lead")
    led = written(spark, members.select("bucket", "doc_id", "label", lead), "led")
    seen = led.select("bucket", "lead").distinct()
    lowest = seen.groupBy("bucket").agg(F.min("lead").alias("a"), F.max("lead").alias("last")).filter("a != last").drop("last")
    joined = component_labels(spark, seen.join(lowest, "bucket").select("a", F.col("lead").alias("b")))
    found = led.select("doc_id", "label", "lead").distinct().join(joined.select(F.col("id").alias("lead"), F.col("label").alias("family")), "lead", "left")
    return found.select("doc_id", "label", F.coalesce("family", "lead").alias("family"))


def _usual_shingles(sets: DataFrame) -> DataFrame:
    """family and its ``usual`` shingles: those that at least an eighth of its members has, and more than one.

    Each comes with ``rarity``, the number of members on the smaller side, with or without
    it, and whether most have it. The list of a family is at most eight times as long as an average member.
    """
    counts = sets.select("family", F.explode("shingles").alias("shingle")).groupBy("family", "shingle").agg(F.count("*").alias("n"))
    sizes = sets.groupBy("family").agg(F.count("*").alias("members"))
    usual = counts.filter("n > 1").join(sizes, "family").filter("8 * n >= members")
    row = F.struct("shingle", F.least("n", F.col("members") - F.col("n")).alias("rarity"), F.expr("2 * n > members").alias("most"))
    return usual.groupBy("family").agg(F.collect_list(row).alias("usual"))


def _differences(spark: SparkSession, members: DataFrame, docs: DataFrame) -> DataFrame:
    """Each member's differences from its family's centre, the set of the shingles that most members have.

    Returns family, doc_id, label, n_shingles, n_differences and ``first``, the differences that
    the fewest members have; one third of a member's shingles and one more are enough for all comparisons.
    """

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                hashes, bounds = shingle_sets(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*part.select(kept).columns, lists], [*kept, "shingles"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, usual = batch.column("shingles"), batch.column("usual")
            own_at, usual_at = own.offsets.to_numpy(), usual.offsets.to_numpy()
            hashes = own.values.to_numpy()
            shingle, rarity, most = (usual.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            first, counts = [], np.zeros(batch.num_rows, np.int64)
            for k in range(batch.num_rows):
                mine, at = hashes[own_at[k] : own_at[k + 1]], slice(usual_at[k], usual_at[k + 1])
                other = np.isin(shingle[at], mine) != most[at]
                rare = np.setdiff1d(mine, shingle[at], True)
                found = np.concatenate([rare, shingle[at][other]])
                order = np.lexsort([found, np.concatenate([np.zeros(len(rare), np.int64), rarity[at][other]])])
                counts[k] = len(found)
                first.append(found[order[: len(mine) // 3 + 1]])
            columns = [pa.array(np.diff(own_at).astype(np.int64)), pa.array(counts), pa.array(first, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *columns], [*kept, "n_shingles", "n_differences", "first"])

    kept = ["family", "doc_id", "label"]
    schema = "family long, doc_id long, label long"
    texts = members.join(docs.select("doc_id", "text"), "doc_id").select(*kept, "text")
    sets = written(spark, texts.mapInArrow(shingled, f"{schema}, shingles array<long>"), "sets")
    known = sets.join(written(spark, _usual_shingles(sets), "usual"), "family", "left")
    none = F.array().cast("array<struct<shingle:long,rarity:long,most:boolean>>")
    rows = known.select(*kept, "shingles", F.coalesce("usual", none).alias("usual"))
    return written(spark, rows.mapInArrow(compared, f"{schema}, n_shingles long, n_differences long, first array<long>"), "differences")


def _family_pairs(spark: SparkSession, differences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links within families that need no check, and the other pairs (a, b) that may be linked.

    Two texts of m and n shingles are linked if they differ in at most (m + n) / 7. Call a text's
    differences from the centre less m / 7 its ``reach`` (held times 7). If two reaches add up to
    0 or less, the texts are linked, whatever they share. So a family's text of least reach is linked
    to both texts of every such pair, and these links stand for all of them.

    Any other linked texts share a difference. Before the first one they share, the text of less
    reach has at most m / 7 others and its partner at most n / 3.
    """
    reach = F.expr("7 * n_differences - n_shingles").alias("reach")
    near = differences.groupBy("family").agg(F.min(F.struct(reach, "doc_id")).alias("nearest"))
    placed = written(
        spark,
        differences.join(near, "family").withColumn("reach", reach).withColumn("linked", F.expr("reach + nearest.reach <= 0")),
        "placed",
    )
    sure = placed.filter("linked and doc_id != nearest.doc_id").select(F.col("nearest.doc_id").alias("a"), F.col("doc_id").alias("b"))

    columns = ["doc_id", "label", "n_shingles", "n_differences", "reach", "linked", "place", "before"]
    steps = "transform(first, (d, i) -> named_struct('place', i, 'difference', d, 'before', get(first, i - 1)))"
    exploded = placed.select("family", "doc_id", "label", "n_shingles", "n_differences", "reach", "linked", F.expr(f"inline({steps})"))
    few, many = (
        exploded.filter(f"place <= n_shingles div {share}").select("family", "difference", *[F.col(c).alias(f"{c}_{s}") for c in columns])
        for s, share in (("a", 7), ("b", 3))
    )
    less = "(reach_a < reach_b or (reach_a = reach_b and doc_id_a < doc_id_b))"
    # What comes before the first difference in common is not shared, nor is the surplus of what one has after it.
    apart = "place_a + place_b + abs((n_differences_a - place_a) - (n_differences_b - place_b))"
    # Differences in a row that both have would give the same pair again.
    again = "coalesce(before_a = before_b, false)"
    possible = f"{less} and label_a != label_b and not (linked_a and linked_b) and not {again} and 7 * ({apart}) <= n_shingles_a + n_shingles_b"
    same = (few["family"] == many["family"]) & (few["difference"] == many["difference"]) & F.expr(possible)
    return sure, few.join(many, same).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if the similarity of their sets is at least 75%;
    component_id is the smallest doc_id that links reach. Documents without words
    (NULL text too) have no shingles and no links. The bands miss a pair of
    exactly 75% with a chance of 1 in 10,000, and fewer above. Other columns are
    not used; an empty table gives no rows.
    """
    sketches = written(spark, sketch_documents(docs), "sketches")
    classes = written(
        spark,
        sketches.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")),
        "classes",
    )
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda k: F.xxhash64(k, F.substring("registers", k * BAND + 1, F.lit(BAND))),
    )
    banded = classes.select("doc_id", F.explode(bands).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members")).filter("members > 1")
    members = written(spark, banded.join(written(spark, shared.drop("members"), "buckets"), "bucket"), "members")

    first_pairs = members.filter("doc_id != first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = written(spark, _confirmed(written(spark, _likely(first_pairs, classes), "pairs"), docs), "links")
    labels = component_labels(spark, links)

    label = F.coalesce("label", "doc_id").alias("label")
    placed = members.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("bucket", "doc_id", "first_id", label)
    split = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    open_members = written(spark, placed.join(split.select("bucket"), "bucket"), "open")
    members = _families(spark, open_members)
    sure, pairs = _family_pairs(spark, _differences(spark, members, docs))
    more = written(spark, _confirmed(written(spark, _likely(pairs, classes), "pairs"), docs).union(sure), "links")
    if not more.isEmpty():
        labels = component_labels(spark, links.union(more))

    named = classes.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("set_key", "n_shingles", label)
    return sketches.join(written(spark, named, "named"), ["set_key", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("label", "doc_id").alias("component_id"),
        (F.coalesce("label", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of near-duplicates.

    Rows are told apart by numbers of their own, so texts that share a doc_id are
    judged one by one. Which row of a group stays is not fixed. Documents without words all
    stay, and so do all columns, whatever their names.
    """
    rows = written(spark, docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "rows")
    found = near_duplicates(spark, rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")))
    dropped = found.filter("not kept").select(F.col("doc_id").alias("number"))
    return rows.join(dropped, "number", "left_anti").select("row.*")


def near_dedupe_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find the near-duplicates among all documents of a table folder."""
    return near_duplicates(spark, read_table(spark, root, "documents"))
