"""Toxic text by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and digits
used as letters read as the Latin letter, punctuation as a space. An Aho-Corasick
automaton then finds all word beginnings of the lexicon in one pass. Weights come
from labelled documents, on top of a short list of common insults. Exception
phrases take out the hits that they cover. The sum of weights, normalised by the
text's length, becomes a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.catalog import read_table
from weekpulse.llm.labelled import MAX_TRAINING_ROWS, is_held_out, training_rows
from weekpulse.llm.stages import written

TOXIC_FROM = 0.5
STEM_LENGTHS = range(4, 11)
MIN_EVIDENCE = 12.0
MAX_STEMS = 5_000

#: Insults that count before any label is seen.
COMMON_INSULTS = (
    "idiot", "moron", "imbecile", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting",
    "retard", "bastard", "bitch", "asshole", "dumbass", "vermin", "subhuman", "kill yourself",
)
COMMON_WEIGHT = 3.0

#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "trash collection", "clown fish", "clownfish", "pond scum", "soap scum",
    "stupid question", "worthless check", "vermin control",
)

#: Look-alikes of Latin letters: Cyrillic, Greek, then digits and signs used as letters.
LOOKALIKES = dict(zip("аеорсхуікмтвнјѕ", "aeopcxyikmtbhjs")) | dict(zip("αορντικυχ", "aopvtikux")) | dict(zip("013457@$", "oieast" + "as"))


def _folding() -> dict[int, str]:
    table = {ord(c): " " for c in map(chr, range(128)) if not c.isalnum()}
    table |= {ord(c): " " for c in " ‘’“”–—…«»¿¡"}
    table |= {c: "" for c in (0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}
    return table | {ord(a): b for a, b in LOOKALIKES.items()}


_FOLDING = _folding()


def fold(text: str | None) -> str:
    """The text as the automaton reads it, with a space at both ends and single spaces between words."""
    return f" {' '.join((text or '').lower().translate(_FOLDING).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with weights, exception phrases, and the line that turns a rate into log-odds."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 8.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(f" {stem}", (len(stem) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found


def weight_rate(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of the hits, the heaviest per word, over the square root of the number of words."""
    hits: dict[int, float] = {}
    covered: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            covered.append((start, end))
        else:
            hits[start] = max(weight, hits.get(start, 0.0))
    for start, end in covered:
        for at in [h for h in hits if start <= h < end]:
            del hits[at]
    return sum(hits.values()) / math.sqrt(folded.count(" ") + 10.0) if hits else 0.0


def _stem_counts(sample: DataFrame) -> DataFrame:
    """Per word beginning, the numbers of toxic and of other sample documents that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                distinct = set(fold(text).split())
                counts[label].update({w[:n] for w in distinct for n in STEM_LENGTHS if n <= len(w)})
        stems = list(counts[0] | counts[1])
        columns = [pa.array(stems, pa.string()), *(pa.array([counts[k][s] for s in stems], pa.int64()) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "other"])

    return sample.mapInArrow(run, "stem string, toxic long, other long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _calibrate(rates: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak pull to zero."""
    x = np.stack([np.minimum(rates, 2.0) ** 0.25, np.ones(len(rates))], axis=1)
    line = np.zeros(2)
    for _ in range(30):
        chance = 1.0 / (1.0 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (chance - labels) + 0.02 * line
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.02 * np.eye(2)
        line -= np.clip(np.linalg.solve(bend, slope), -5, 5)
    return float(line[0]), float(line[1])


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> Lexicon:
    """Learn weights on at most ``max_rows`` labelled documents that are not held out.

    A word beginning joins the lexicon if the share of toxic documents among those
    that have it is too far above the average to be chance. Without labels of both
    kinds, the common insults and a fixed curve remain.
    """
    sample = written(spark, training_rows(spark, docs, labels, label, max_rows), "sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    weights = dict.fromkeys(COMMON_INSULTS, COMMON_WEIGHT)
    if not toxic or not other:
        return Lexicon(weights)
    share = toxic / (toxic + other)
    n = F.col("toxic") + F.col("other")
    rest = F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (n * (1 - share)))).otherwise(0.0)
    evidence = F.col("toxic") * F.log(F.col("toxic") / (n * share)) + rest
    log_odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("other") + 0.5) / (other + 1.0))
    learned = (
        _stem_counts(sample)
        .filter(F.col("toxic") > 0)
        .select("stem", evidence.alias("evidence"), log_odds.alias("weight"))
        .filter((F.col("evidence") >= MIN_EVIDENCE) & (F.col("weight") >= 2.0))
        .orderBy(F.desc("evidence"), "stem")
        .limit(MAX_STEMS)
        .collect()
    )
    weights |= {r["stem"]: r["weight"] for r in learned}
    rated = rate_texts(sample, Lexicon(weights), "label").collect()
    slope, offset = _calibrate(np.array([r["rate"] for r in rated]), np.array([r["label"] for r in rated], float))
    return Lexicon(weights, EXCEPTIONS, slope, offset)


def rate_texts(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id") -> DataFrame:
    """``key`` and the length-normalised weight of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            rates = [weight_rate(fold(text.as_py()), automaton) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(rates, pa.float64())], [key, "rate"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(run, f"{key} {kind}, rate double")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose whole text is less likely toxic than not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            rates = (weight_rate(fold(t.as_py()), automaton) for t in batch.column(text))
            yield batch.filter(pa.array([lexicon.slope * min(r, 2.0) ** 0.25 + lexicon.offset < 0 for r in rates], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and the probability that the whole text is toxic; NULL counts as an empty text."""
    line = F.pow(F.least("rate", F.lit(2.0)), F.lit(0.25)) * lexicon.slope + lexicon.offset
    return rate_texts(docs, lexicon).select("doc_id", (1 / (1 + F.exp(-line))).alias("score"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labelled documents of a table folder and score all its documents."""
    docs = read_table(spark, root, "documents")
    lexicon = train(spark, docs, read_table(spark, root, "labels"))
    return score(docs, lexicon).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
