"""Text quality from supervised subword embeddings.

Every word and every run of three and of five bytes has a learned vector, found
by hash; words that repeat the one before share a vector. A document is the average of its vectors; a softmax layer turns that into
the probability of the good class. Training is stochastic gradient descent in
numpy over a bounded sample of labelled documents. For scoring, vectors and output
layer fold into one number per hash bucket, so a text costs one lookup per feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.catalog import read_table
from weekpulse.llm.labelled import MAX_TRAINING_ROWS, is_held_out, training_rows
from weekpulse.llm.stages import written
from weekpulse.llm.words import mix, row_slices, text_buffers, words

BUCKET_BITS = 17
DIMENSIONS = 8
RUNS = (3, 5)
EPOCHS = 6
KEEP_FROM = 0.3

_BYTES = (mix(np.arange(1001, 1257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_PLACES = (mix(np.arange(2001, 2001 + max(RUNS), dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_ALWAYS, _AGAIN = 0, 1


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of (bucket per feature, bounds per text), one for words and one per run length; case matters in runs."""
    found = words(texts)
    buckets = (found.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    again = np.flatnonzero(found.hashes[1:] == found.hashes[:-1]) + 1
    buckets[np.setdiff1d(again, found.bounds)] = _AGAIN
    yield buckets, found.bounds
    data, bounds = text_buffers(texts)
    codes = _BYTES[data]
    for n in RUNS:
        if len(codes) < n:
            continue
        total = codes[: len(codes) - n + 1] * _PLACES[0]
        for k in range(1, n):
            total += codes[k : len(codes) - n + 1 + k] * _PLACES[k]
        total ^= total >> np.uint32(15)
        total *= np.uint32(0x2C1B3C6D)
        buckets = (total >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
        # Runs that reach into the next text are left out.
        starts = np.minimum(bounds[:-1], len(buckets))
        ends = np.clip(bounds[1:] - n + 1, starts, len(buckets))
        inside = np.zeros(len(buckets) + 1, np.int32)
        np.add.at(inside, starts, 1)
        np.add.at(inside, ends, -1)
        yield buckets[np.cumsum(inside[:-1]) > 0], np.concatenate([[0], np.cumsum(ends - starts)])


def _sparse_texts(docs: DataFrame) -> DataFrame:
    """Per text its distinct buckets and their share of all features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                groups = list(features(part.column("text")))
                buckets, shares = [], []
                for k in range(part.num_rows):
                    every = np.concatenate([[_ALWAYS], *(b[at[k] : at[k + 1]] for b, at in groups)])
                    distinct, counts = np.unique(every, return_counts=True)
                    buckets.append(distinct.astype(np.int32))
                    shares.append((counts / len(every)).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("place"), part.column("label"), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                    ["place", "label", "buckets", "shares"],
                )

    return docs.mapInArrow(run, "place long, label int, buckets array<int>, shares array<float>")


def descend(texts: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = 2.0, seed: int = 1) -> np.ndarray:
    """Train vectors and output layer; returns each bucket's contribution to the log-odds of class 1."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.5, 0.5, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, 2), np.float32)
    steps = max(1, epochs * len(texts))
    done = 0
    for _ in range(epochs):
        for k in random.permutation(len(texts)):
            buckets, shares, label = texts[k]
            rows = vectors[buckets]
            hidden = shares @ rows
            scores = hidden @ output
            chance = np.exp(scores - scores.max())
            error = chance / chance.sum()
            error[label] -= 1.0
            step = np.float32(rate * (1.0 - done / steps))
            back = output @ error
            output -= step * np.outer(hidden, error)
            # A bucket's share is small, so its gradient is scaled up to keep pace with the output layer.
            vectors[buckets] = rows - step * np.minimum(shares * len(shares), 4.0)[:, None] * back * np.float32(0.2)
            done += 1
    return vectors @ (output[:, 1] - output[:, 0])


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Fit on at most ``max_rows`` labelled documents that are not held out.

    The sample has a fixed size, so one task trains, in an order that does not depend on
    how the documents are partitioned. Without labelled rows every
    document scores 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        for batch in batches:
            columns = [batch.column(c) for c in ("buckets", "shares", "label")]
            texts += [(b.values.to_numpy(), s.values.to_numpy(), y.as_py()) for b, s, y in zip(*columns)]
        weights = descend(texts).astype("<f4") if texts else np.zeros(1 << BUCKET_BITS, "<f4")
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    sample = written(spark, _sparse_texts(training_rows(spark, docs, labels, label, max_rows)), "features")
    models = sample.coalesce(1).sortWithinPartitions("place", "label").mapInArrow(run, "weights binary").collect()
    return np.frombuffer(bytes(models[0][0]), "<f4") if models else np.zeros(1 << BUCKET_BITS, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and the probability that the whole text is good; NULL counts as an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                total = np.full(part.num_rows, float(weights[_ALWAYS]))
                n = np.ones(part.num_rows)
                for buckets, bounds in features(part.column("text")):
                    sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
                    total += sums[bounds[1:]] - sums[bounds[:-1]]
                    n += np.diff(bounds)
                chance = 1.0 / (1.0 + np.exp(-np.clip(total / n, -50, 50)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labelled documents of a table folder and score all its documents."""
    docs = read_table(spark, root, "documents")
    weights = train(spark, docs, read_table(spark, root, "labels"))
    return score(docs, weights).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
