"""Mix the sources of a corpus to target weights, with native Spark expressions only.

Each source is one long stream of words, cut into blocks of equal length. A slot
takes one block. Per source there are as many slots as its target needs; every
slot draws its output shard at random, so the number of slots that a source has
in a shard is a multinomial draw. Slots go through a pseudorandom permutation of
the source's block numbers, pass after pass, and meet the blocks in a join by
source and block number. The last slot takes only the words still missing, so
each source gives exactly its target, rounded to whole words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.catalog import read_table
from weekpulse.llm.stages import written

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
MAX_REPEATS = 3
ROWS_PER_GROUP = 10_000
SLOTS_PER_ROW = 50_000

PERMUTATION_ROUNDS = 24


def document_sizes(docs: DataFrame) -> DataFrame:
    """row, doc_id, source and the number of words; a NULL text has none.

    ``row`` tells rows with the same doc_id apart. It is only valid within one
    evaluation, so write the result before using it more than once.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size"))


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: its size and the number of words that the mix takes from it.

    Sources in code-point order, NULL last, weigh 1, 2, 3 and so on again. They
    share the size of the whole corpus by weight. No target exceeds
    ``max_repeats`` times the source's size; what is above goes to the others by
    weight. With sources sorted by how soon they reach that limit, this is the
    one water level at which the targets add up. The windows below run over one
    row per source, never over documents.
    """
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_level", "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
        .withColumn("total", F.sum("source_size").over(everyone).cast("double"))
        .withColumn("limit_level", limit / F.col("weight"))
        # The level if all earlier sources are at their limit and this one and later ones are not.
        # That level rises with every source at its limit and falls after the last of them.
        .withColumn("level", (F.col("total") - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    )
    return ranked.withColumn("water", F.max("level").over(everyone)).select(
        "source", "source_no", "source_size", F.least(limit, F.col("weight") * F.col("water")).alias("target")
    )


def document_spans(sizes: DataFrame, sources: DataFrame, groups: int) -> DataFrame:
    """Where each document lies in the word stream of its source; those without words are left out.

    The running sum has two levels, so that no task orders a whole source: within
    groups of documents, and over one row per group.
    """
    numbers = sources.select(F.col("source").alias("_source"), "source_no")
    grouped = (
        sizes.filter("size > 0")
        .join(numbers, F.col("source").eqNullSafe(F.col("_source")))
        .select("row", "doc_id", "size", "source_no", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"))
    )
    totals = grouped.groupBy("source_no", "group").agg(F.sum("size").alias("group_size"))
    earlier = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("source_no", "group", F.coalesce(F.sum("group_size").over(earlier), F.lit(0)).alias("group_start"))
    within = Window.partitionBy("source_no", "group").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grouped.withColumn("end", F.sum("size").over(within))
        .join(starts, ["source_no", "group"])
        .select("row", "doc_id", "source_no", (F.col("group_start") + F.col("end") - F.col("size")).alias("start"), "size")
    )


def document_blocks(spans: DataFrame, block_words: int) -> DataFrame:
    """Cut documents at block borders: source_no, block, row, doc_id, and the words from ``begin`` to ``end`` of the block."""
    block = F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")))
    offset = F.col("block") * block_words
    return spans.withColumn("block", block).select(
        "source_no",
        "block",
        "row",
        "doc_id",
        F.greatest(F.lit(0), F.col("start") - offset).alias("begin"),
        F.least(F.lit(block_words), F.col("start") + F.col("size") - offset).alias("end"),
        F.greatest(F.lit(0), offset - F.col("start")).alias("doc_word"),
    )


def permuted(place: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of the numbers below ``size`` puts ``place``, by the swap-or-not shuffle.

    Each round pairs all numbers, and a hash of the pair decides whether its two
    change places. So it is a permutation for every size and key.
    """

    def swapped(at: Column, no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, no), size) - at, size)
        return F.when(F.xxhash64(*key, no, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), place, swapped)


def draw_slots(sources: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """All slots of all sources: source_no, shard, slot, block, and ``take``, the words it takes from the block's start.

    A pass takes each block once, in an order that depends on seed, source and pass;
    the short last block comes last.
    """
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    plan = (
        sources.filter("source_size > 0 and round(target) > 0")
        .select("source_no", size.alias("size"), wanted.alias("wanted"), F.ceil(size / block_words).cast("long").alias("n"))
        .withColumn("slots", F.expr(f"(wanted div size) * n + (wanted % size + {block_words - 1}) div {block_words}"))
        .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_PER_ROW).cast("long"))))
        # A large source has many rows here; they go to many tasks before the slots are made.
        .repartition(tasks, "source_no", "first")
        .withColumn("slot", F.explode(F.sequence("first", F.least(F.col("slots"), F.col("first") + SLOTS_PER_ROW) - 1)))
        .withColumn("k", F.expr("slot % n"))
    )
    length = F.when(F.col("k") == F.col("n") - 1, F.col("size") - (F.col("n") - 1) * block_words).otherwise(F.lit(block_words))
    last = F.col("n") - 1
    block = F.when(F.col("k") == last, last).otherwise(permuted(F.col("k"), last, F.lit(seed), F.col("source_no"), F.expr("slot div n")))
    missing = F.expr(f"wanted % size - k * {block_words}")
    return plan.select(
        "source_no",
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.lit(shards)).alias("shard"),
        "slot",
        block.alias("block"),
        F.when(F.expr("slot div n < wanted div size"), length).otherwise(F.least(length, missing)).alias("take"),
    )


def mix(
    spark: SparkSession,
    docs: DataFrame,
    block_words: int = BLOCK_WORDS,
    shards: int = 64,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix documents by source; returns (mixture, sizes, sources).

    A row of ``mixture`` says that ``words`` words of ``doc_id``, from its word
    ``doc_word`` on, stand in an output ``shard`` at ``slot`` of ``source_no``.
    ``sizes`` has each document's source and words, ``sources`` each source's
    size and target. ``row`` links ``mixture`` to ``sizes`` where doc_ids repeat. Columns other than doc_id, source and text are not used.
    Documents without words take no part; without documents all three are empty.
    The same input and seed give the same mixture, apart from ``row``.
    """
    sizes = written(spark, document_sizes(docs), "sizes")
    sources = written(spark, source_targets(sizes).coalesce(1), "sources")
    groups = max(1, sizes.count() // ROWS_PER_GROUP)
    blocks = document_blocks(document_spans(sizes, sources, groups), block_words)
    taken = F.least("end", "take") - F.col("begin")
    # Slots grow with the corpus, though Spark expects few, since they are made from one row per source.
    slots = draw_slots(sources, block_words, shards, seed).hint("merge")
    mixture = (
        blocks.join(slots, ["source_no", "block"])
        .withColumn("words", taken)
        .filter("words > 0")
        .select("shard", "source_no", "slot", "begin", "row", "doc_id", "doc_word", "words")
    )
    return mixture, sizes, sources


def taken_words(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes, repeats counted."""
    return _taken(spark, docs).drop("source")


def _taken(spark: SparkSession, docs: DataFrame) -> DataFrame:
    mixture, sizes, sources = mix(spark, docs)
    taken = mixture.groupBy("row").agg(F.sum("words").alias("taken"))
    named = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        sizes.join(named, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, "row", "left")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def repeat_documents(spark: SparkSession, docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix in whole documents: each row as often as the mix takes its words, on average.

    A document of which 1.4 times its words are taken comes once or twice, the
    latter with a chance of 40% that depends on its id and the seed only. Those
    without words or not taken are left out. Rows of one doc_id and source share
    one rate, that of all their words together.
    """
    luck = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_003)) / 1_000_003.0
    times = F.floor(F.col("taken") / F.col("size") + luck).cast("int").alias("times")
    together = _taken(spark, docs).filter("size > 0").groupBy("doc_id", "source").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    chosen = together.select(F.col("doc_id").alias("id"), F.col("source").alias("name"), times).filter("times > 0")
    # As one column, the row cannot clash with the names used here.
    rows = docs.filter(F.col("text").rlike(WORD_PATTERN)).select(F.struct("*").alias("row"))
    same = (F.col("row.doc_id") == F.col("id")) & F.col("row.source").eqNullSafe(F.col("name"))
    return rows.join(chosen, same).select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents of a table folder."""
    return taken_words(spark, read_table(spark, root, "documents"))
