"""Exact duplicates by an exchange of compressed fingerprints.

1. Tasks hash whole texts. Blocks of documents send each owner of a fingerprint
   range their distinct short fingerprints, sorted and Golomb-coded.
2. Each owner answers every block with a bitmap: which of its fingerprints other
   blocks have as well.
3. Only documents marked there, or repeated within their block, are shuffled on.
   They are compared by the SHA-256 and length of all their bytes, so a shared
   short fingerprint alone never joins two texts. The texts themselves are read
   once and never shuffled.

A group of copies counts once per block from step 1 on. However many copies there
are, no task receives more of them than one block holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.catalog import read_table
from weekpulse.llm.stages import written

BLOCK_ROWS = 250_000
ROWS_PER_OWNER = 1_000_000
SPARE_BITS = 10

_SENT = (
    "block long, owner int, place int, repeated boolean, doc_id long, n_bytes long, digest binary,"
    " n int, shift int, quotients binary, remainders binary"
)


def golomb_encode(values: np.ndarray, shift: int) -> tuple[bytes, bytes]:
    """Code the gaps of sorted distinct values: quotients by 2^shift in unary, remainders in ``shift`` bits."""
    gaps = np.diff(values, prepend=np.int64(0))
    quotients = gaps >> shift
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    bits = (gaps[:, None] >> np.arange(shift - 1, -1, -1)) & 1
    return np.packbits(unary).tobytes(), np.packbits(bits.astype(np.uint8)).tobytes()


def golomb_decode(quotients: bytes, remainders: bytes, n: int, shift: int) -> np.ndarray:
    """The sorted values that ``golomb_encode`` was given."""
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    high = np.diff(stops, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * shift).reshape(n, shift)
    return np.cumsum((high << shift) + bits @ (1 << np.arange(shift - 1, -1, -1, dtype=np.int64)))


def _send_block(block: int, ids: list, sizes: list, digests: list, bits: int, owners: int) -> Iterator[pa.RecordBatch]:
    """A block's documents with the place of their fingerprint, and its codes for every owner."""
    schema = _arrow_schema()
    heads = np.frombuffer(b"".join(d[:8] for d in digests), ">u8").astype(np.uint64)
    prints = (heads >> np.uint64(64 - bits)).astype(np.int64)
    distinct, inverse, counts = np.unique(prints, return_inverse=True, return_counts=True)
    edges = (np.arange(owners + 1) * (1 << bits)) // owners
    bounds = np.searchsorted(distinct, edges)
    owner = np.repeat(np.arange(owners), np.diff(bounds))
    place = np.arange(len(distinct)) - bounds[owner]
    n = len(ids)
    columns = {
        "block": pa.array(np.full(n, block)),
        "owner": pa.array(owner[inverse].astype(np.int32)),
        "place": pa.array(place[inverse].astype(np.int32)),
        "repeated": pa.array(counts[inverse] > 1),
        "doc_id": pa.array(ids, pa.int64()),
        "n_bytes": pa.array(sizes, pa.int64()),
        "digest": pa.array(digests, pa.binary()),
    }
    yield pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)
    codes = []
    for k in np.unique(owner).tolist():
        values = distinct[bounds[k] : bounds[k + 1]] - edges[k]
        shift = max(1, int(np.log2(max(1, (edges[k + 1] - edges[k]) // len(values)))))
        quotients, remainders = golomb_encode(values, shift)
        codes.append(
            {"block": block, "owner": k, "n": len(values), "shift": shift, "quotients": quotients, "remainders": remainders}
        )
    yield pa.RecordBatch.from_pylist(codes, schema=schema)


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in _SENT.split(","))])


def send_fingerprints(docs: DataFrame, bits: int, owners: int) -> DataFrame:
    """Rows for documents (``doc_id`` and ``digest`` set) and for codes (``quotients`` set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 20
        ids, sizes, digests = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = text.as_buffer() if text.is_valid else b""
                ids.append(doc_id)
                sizes.append(len(data))
                digests.append(hashlib.sha256(data).digest())
            if len(ids) >= BLOCK_ROWS:
                yield from _send_block(block, ids, sizes, digests, bits, owners)
                block += 1
                ids, sizes, digests = [], [], []
        if ids:
            yield from _send_block(block, ids, sizes, digests, bits, owners)

    return docs.select("doc_id", "text").mapInArrow(run, _SENT)


def answer_blocks(codes: DataFrame) -> DataFrame:
    """Per block and owner, the bitmap of its fingerprints that other blocks have too, as 64-bit words."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        values = [golomb_decode(r["quotients"], r["remainders"], r["n"], r["shift"]) for r in rows]
        _, inverse, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        shared = np.split(counts[inverse] > 1, np.cumsum([len(v) for v in values])[:-1])
        bitmaps = []
        for flags in shared:
            packed = np.packbits(flags, bitorder="little")
            bitmaps.append(np.pad(packed, (0, -len(packed) % 8)).view("<i8").tolist())
        return pa.table(
            {
                "block": pa.array([r["block"] for r in rows], pa.int64()),
                "owner": pa.array([r["owner"] for r in rows], pa.int32()),
                "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
            }
        )

    return codes.groupBy("owner").applyInArrow(run, "block long, owner int, bitmap array<long>")


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if all their bytes are; NULL counts as an empty text. Of equal
    texts the largest doc_id stays. Other columns are not used; an empty table
    gives no rows.
    """
    rows = docs.count()
    bits = min(56, max(16, rows.bit_length() + SPARE_BITS))
    owners = max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_OWNER)
    sent = written(spark, send_fingerprints(docs, bits, owners), "fingerprints")
    hashed = sent.filter("digest is not null").select("block", "owner", "place", "repeated", "doc_id", "n_bytes", "digest")
    answers = answer_blocks(sent.filter("quotients is not null").drop("doc_id", "digest", "n_bytes", "place", "repeated"))
    seen_elsewhere = F.expr("getbit(bitmap[place div 64], place % 64) = 1")
    suspects = hashed.join(answers, ["block", "owner"]).filter(F.col("repeated") | seen_elsewhere)

    text = ["digest", "n_bytes"]
    per_block = written(
        spark, suspects.groupBy("block", *text).agg(F.max("doc_id").alias("last_id"), F.count("*").alias("copies")), "suspects"
    )
    groups = per_block.groupBy(*text).agg(F.max("last_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    verified = per_block.select("block", *text).join(groups.filter("group_size > 1"), text)
    return hashed.join(verified, ["block", *text], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts: that of the largest doc_id.

    If that row is itself repeated, one stays, by the smallest values of the other
    columns. Different texts of one doc_id count as different documents.
    """
    key = ["doc_id", "text_sha256"]
    found = exact_duplicates(spark, docs).filter("group_size > 1")
    copies = written(spark, found.groupBy(*key, "kept").agg(F.count("*").alias("copies")), "copies")
    # As one column, the row cannot clash with the names used here.
    hashed = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"), F.struct("*").alias("row"))
    out = hashed.join(copies.filter("not kept or copies > 1"), key, "left_anti").select("row.*")
    repeated = copies.filter("kept and copies > 1")
    if repeated.isEmpty():
        return out
    single = hashed.join(repeated, key, "left_semi").groupBy(*key).agg(F.min("row").alias("row"))
    return out.union(single.select("row.*"))


def dedupe_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find the exact duplicates among all documents of a table folder."""
    return exact_duplicates(spark, read_table(spark, root, "documents"))
