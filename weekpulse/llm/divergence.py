"""How much the sources of each language differ in their words, and by which words.

Terms travel as 64-bit digests. Slices of text are counted where they are read and
written with their terms in a column of their own. Only digests and counts are
shuffled, and the term column is read again just for digests that occur in enough
documents. The smallest and largest term of such a digest show whether two terms
share it; those are told apart by their text from then on. Reports get their terms by
a join at the very end.

All arithmetic is exact. A term's share of a group is counted in billionths, with
two more occurrences for every term, so that a term that a group lacks has a share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.catalog import read_table
from weekpulse.llm.stages import written
from weekpulse.llm.tokens import split_tokens
from weekpulse.llm.words import row_slices

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SLICE_BYTES = 8 << 20
FILTER_BITS = 1 << 26


def _letters_only() -> np.ndarray:
    """Each byte as it counts in a term: A-Z as a-z, other ASCII characters as spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = ord(" ")
    for k in range(26):
        table[ord("A") + k] = table[ord("a") + k] = ord("a") + k
    return table


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, times and documents of every term, in several rows that add up.

    ``first`` marks one row of each term in a language and slice, enough to find all terms.
    """
    table = _letters_only()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, max_bytes=SLICE_BYTES):
                terms, bounds = split_tokens(part.column("text"), table)
                named = terms.dictionary_encode()
                n = max(len(named.dictionary), 1)
                lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
                rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                in_docs, times = np.unique(rows * n + named.indices.to_numpy(), return_counts=True)
                in_groups, place = np.unique(group[in_docs // n] * n + in_docs % n, return_inverse=True)
                groups = in_groups // n
                first = np.zeros(len(in_groups), bool)
                first[np.unique(groups // max(len(source.dictionary), 1) * n + in_groups % n, return_index=True)[1]] = True
                columns = {
                    "lang": lang.dictionary.take(pa.array(groups // max(len(source.dictionary), 1))),
                    "source": source.dictionary.take(pa.array(groups % max(len(source.dictionary), 1))),
                    "term": named.dictionary.take(pa.array(in_groups % n)).cast(pa.string()),
                    "times": pa.array(np.bincount(place, times, len(in_groups)).astype(np.int64)),
                    "documents": pa.array(np.bincount(place, minlength=len(in_groups))),
                    "first": pa.array(first),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = "lang string, source string, term string, times long, documents long, first boolean"
    return docs.select("lang", "source", "text").mapInArrow(run, schema)


def _likely_in(counted: DataFrame, digests: DataFrame) -> DataFrame:
    """Drop most rows whose digest is not among the given ones, by a bit map of fixed size, small enough to broadcast."""
    word = (F.pmod("digest", F.lit(FILTER_BITS)) / 64).cast("int").alias("word")
    mask = F.expr(f"1L << cast(pmod(digest, {FILTER_BITS}) % 64 as int)")
    marks = digests.groupBy(word).agg(F.bit_or(mask).alias("bits"))
    return counted.withColumn("word", word).join(F.broadcast(marks), "word").filter(F.col("bits").bitwiseAND(mask) != 0).drop("word", "bits")


def _frequent(counted: DataFrame, min_documents: int) -> DataFrame:
    """Add up the rows of each term, here known by its digest and twin, and keep those in enough documents."""
    by_source = counted.groupBy("lang", "digest", "twin", "source").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    terms = by_source.groupBy("lang", "digest", "twin").agg(
        F.sum("times").alias("times"), F.collect_list(F.struct("source", "times")).alias("by_source"), F.sum("documents").alias("documents")
    )
    return terms.filter(F.col("documents") >= min_documents).drop("documents")


def frequent_terms(
    spark: SparkSession, docs: DataFrame, min_documents: int = MIN_DOCUMENTS, digest: Callable[[str], Column] = F.xxhash64
) -> tuple[DataFrame, DataFrame]:
    """The terms that enough documents of a language have, and the texts of their digests.

    The first table has lang, digest, twin, times and by_source, an array of source and times; twin is the
    term itself if another one shares its digest, else ''. The second has lang, digest and term.
    """
    counted = written(spark, count_terms(docs).withColumn("digest", digest("term")), "terms")
    kept = written(spark, _frequent(counted.withColumn("twin", F.lit("")), min_documents), "kept")
    digests = kept.select("lang", "digest")
    ends = _likely_in(counted.filter("first"), digests).groupBy("lang", "digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))
    names = written(spark, ends.join(digests, ["lang", "digest"], "left_semi"), "names")
    shared = names.filter("term != last").select("lang", "digest")
    if not shared.isEmpty():
        apart = _likely_in(counted, shared).join(shared, ["lang", "digest"], "left_semi").withColumn("twin", F.col("term"))
        kept = written(spark, kept.join(shared, ["lang", "digest"], "left_anti").unionByName(_frequent(apart, min_documents)), "kept")
    return kept, names


def exact_shares(times: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (times + 2) / size)`` by long division in three steps, which 64 bits hold."""
    quotient, rest = np.zeros_like(times), times + 2
    for _ in range(3):
        rest = rest * 1000
        quotient, rest = quotient * 1000 + rest // size, rest % size
    return quotient + 1


def _distances(rows: DataFrame) -> DataFrame:
    """lang, source, item and value for all pairs of sources, in several rows that add up.

    ``rows`` has one frequent term each, with the sources of its language and their
    sizes. A row without a term stands for a language, which may have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            for k, name in enumerate(lang.dictionary.to_pylist()):
                part = batch.filter(pc.equal(lang.indices, k))
                group = part.column("groups")[0].values
                sources, sizes = group.field("source"), np.maximum(group.field("size").to_numpy(), 1)
                terms = part.filter(pc.is_valid(part.column("by_source"))).column("by_source")
                times = np.zeros((len(terms), len(sizes)), np.int64)
                found = terms.flatten()
                place = pc.index_in(found.field("source"), value_set=sources).to_numpy()
                times[np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy()), place] = found.field("times").to_numpy()
                shares = exact_shares(times, sizes)
                for s in range(len(sizes)):
                    one = shares[:, s : s + 1]
                    value = ((one - shares) ** 2 // (one + shares)).sum(axis=0)
                    same = [pa.array([x] * len(sizes), pa.string()) for x in (name, sources[s].as_py())]
                    yield pa.RecordBatch.from_arrays([*same, sources, pa.array(value)], ["lang", "source", "item", "value"])

    return rows.mapInArrow(run, "lang string, source string, item string, value long")


def compare_sources(
    spark: SparkSession,
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top: int = TOP_TERMS,
    digest: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """Per language and source: its distance to each other source, and the terms it prefers most.

    Columns are lang, source, part, item, value and rank. In part ``pair``, item is another source of the
    language, and value sums (p - q)^2 / (p + q) over all frequent terms, where p and q are the two shares; all
    pairs are there. In part ``term``, item is one of the ``top`` terms that the source uses more than its language
    does, by the same measure for that term. Ranks start at 1, highest value first, equal values by item.

    NULL texts, languages and sources count as ''. Each row is a document, repeated ones too. Sources without
    frequent terms take part, and languages without any have distances of 0. An empty table gives no rows; columns
    other than text, lang and source are not used.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept, names = frequent_terms(spark, docs, min_documents, digest)
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("times").alias("all_times"))
    found = kept.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("times").alias("times"))
    sizes = docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(languages, "lang", "left")
    padding = 2 * F.coalesce("terms", F.lit(0))
    sizes = sizes.select(
        "lang", "source", (F.coalesce("times", F.lit(0)) + padding).alias("size"), (F.coalesce("all_times", F.lit(0)) + padding).alias("lang_size")
    )
    sizes = written(spark, sizes, "sizes")

    groups = written(spark, sizes.groupBy("lang").agg(F.collect_list(F.struct("source", "size")).alias("groups")), "groups")
    empty = F.lit(None).cast(kept.schema["by_source"].dataType).alias("by_source")
    rows = kept.join(groups, "lang").select("lang", "groups", "by_source").union(groups.select("lang", "groups", empty))
    pairs = _distances(rows).filter("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    share = "1 + (1000000000BD * ({} + 2)) div {}"
    uses = kept.select("lang", "digest", "twin", F.col("times").alias("lang_times"), F.inline("by_source")).join(sizes, ["lang", "source"])
    uses = uses.withColumns({"p": F.expr(share.format("times", "size")), "q": F.expr(share.format("lang_times", "lang_size"))}).filter("p > q")
    uses = uses.select("lang", "source", "digest", "twin", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    group = Window.partitionBy("lang", "source")
    best = uses.withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).filter(F.col("place") <= top)
    item = F.when(F.col("twin") != "", F.col("twin")).otherwise(F.col("term")).alias("item")
    preferred = best.join(names, ["lang", "digest"]).select("lang", "source", item, "value")

    order = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumns({"part": F.lit("pair"), "rank": order}).select(*columns)
        .union(preferred.withColumns({"part": F.lit("term"), "rank": order}).filter(F.col("rank") <= top).select(*columns))
    )


def compare_documents(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of all documents of a table folder."""
    return compare_sources(spark, read_table(spark, root, "documents"))
