"""A hidden Markov language model over words, trained and scored on whole texts.

A text is its words, A-Z read as a-z, and an end token. Frequent words are classes
of their own; the others share classes by their last bytes. Hidden states emit
classes, and a word's chance within its class comes from its count in the whole
training corpus, with one count kept for unknown words. So the model covers every
word, while its hidden part keeps a fixed size.

Baum-Welch training runs as Spark passes over all training texts: each task adds
up expected counts, and their sums give the next parameters. Scoring uses the
forward recursion over each whole text, scaled at every step. Long texts are worked
on in pieces side by side, joined exactly, so results do not depend on how they are cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.catalog import read_table
from weekpulse.llm.stages import written
from weekpulse.llm.words import mix, row_slices, words

STATES = 8
OWN_CLASSES = 2_000
SHARED_CLASSES = 1_024
HEAD_WORDS = 60_000
ROUNDS = 4
PIECE = 512
END = np.uint64(0x0E9D)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in seven, by a checksum of its id, does not train the model."""
    return F.crc32(F.col(doc_id).cast("string")) % 7 == 2


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and shared classes of all texts, each text closed by the end token, and where texts begin."""
    found = words(texts, suffix=True)
    at = found.bounds[1:]
    shared = (found.suffixes % np.uint64(SHARED_CLASSES)).astype(np.int32)
    return np.insert(found.hashes, at, END), np.insert(shared, at, 0), found.bounds + np.arange(len(found.bounds))


def count_words(docs: DataFrame) -> DataFrame:
    """word (a 64-bit hash), its shared class and its count over all texts, the end token included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, max_bytes=16 << 20):
                tokens, shared, _ = _tokens(part.column("text"))
                distinct, first, counts = np.unique(tokens, return_index=True, return_counts=True)
                columns = [pa.array(distinct.view(np.int64)), pa.array(shared[first]), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "shared", "n"])

    return docs.select("text").mapInArrow(run, "word long, shared int, n long").groupBy("word", "shared").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Parameters of the hidden part, and the frequent words with their classes and counts."""

    head: np.ndarray
    head_class: np.ndarray
    head_count: np.ndarray
    head_shared: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place among the frequent words, and whether it is one."""
        at = np.minimum(np.searchsorted(self.head, tokens), len(self.head) - 1)
        return at, self.head[at] == tokens

    def classes(self, at: np.ndarray, known: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return np.where(known, self.head_class[at], OWN_CLASSES + shared)


@dataclass
class Pieces:
    """Texts cut into pieces that run side by side; ``text`` and ``nth`` say which piece of which text each is."""

    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray
    nth: np.ndarray

    def steps(self) -> Iterator[tuple[np.ndarray, int]]:
        """Step t of all pieces at once: token positions, and how many pieces still run. Pieces go from long to short."""
        running = np.searchsorted(-self.lengths, -np.arange(self.lengths[0] if len(self.lengths) else 0), "left")
        for t, n in enumerate(running.tolist()):
            yield self.starts[:n] + t, n

    def take(self, rows: np.ndarray | slice) -> Pieces:
        return Pieces(self.starts[rows], self.lengths[rows], self.text[rows], self.nth[rows])


def _pieces(bounds: np.ndarray, longest: int) -> Pieces:
    sizes = np.diff(bounds)
    counts = -(-sizes // longest)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = np.minimum(longest, sizes[text] - nth * longest)
    every = Pieces(bounds[:-1][text] + nth * longest, lengths, text, nth)
    return every.take(np.argsort(-lengths, kind="stable"))


def _borders(model: Model, classes: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """What the rest of its text tells each piece: the states before it, and the weights of the states at its end.

    States before the first piece of a text are 0. Each piece of a long text becomes one
    matrix from states before to states after it, so pieces are joined exactly.
    """
    before, after = np.zeros((len(pieces.text), STATES)), np.ones((len(pieces.text), STATES))
    parts = np.flatnonzero(np.isin(pieces.text, pieces.text[pieces.nth > 0]))
    if not len(parts):
        return before, after
    through = np.tile(np.eye(STATES), (len(parts), 1, 1))
    for t, (at, n) in enumerate(pieces.take(parts).steps()):
        moved = (through[:n].reshape(-1, STATES) @ model.moves).reshape(n, STATES, STATES) if t else through[:n]
        moved = moved * model.emits[classes[at]][:, None, :]
        through[:n] = moved / moved.sum(axis=(1, 2), keepdims=True)
    by_place = np.lexsort([pieces.text[parts], pieces.nth[parts]])
    rounds = np.split(by_place, np.flatnonzero(np.diff(pieces.nth[parts][by_place])) + 1)
    for here, following in zip(rounds, rounds[1:]):
        here = here[np.isin(pieces.text[parts[here]], pieces.text[parts[following]])]
        into = before[parts[here]] @ model.moves if pieces.nth[parts[here[0]]] else np.tile(model.start, (len(here), 1))
        left = np.einsum("ni,nij->nj", into, through[here])
        before[parts[following]] = left / left.sum(axis=1, keepdims=True)
    for here, following in zip(rounds[-2::-1], rounds[:0:-1]):
        here = here[np.isin(pieces.text[parts[here]], pieces.text[parts[following]])]
        seen = np.einsum("nij,nj->ni", through[following], after[parts[following]]) @ model.moves.T
        after[parts[here]] = seen / seen.sum(axis=1, keepdims=True)
    return before, after


def _entering(model: Model, pieces: Pieces, before: np.ndarray) -> np.ndarray:
    """Chances of the states at each piece's first token, before that token is seen."""
    return np.where(pieces.nth[:, None] > 0, before @ model.moves, model.start)


def forward_log10(model: Model, classes: np.ndarray, bounds: np.ndarray, longest: int = PIECE) -> np.ndarray:
    """log10 probability of each sequence of classes, by the scaled forward recursion."""
    pieces = _pieces(bounds, longest)
    state = _entering(model, pieces, _borders(model, classes, pieces)[0])
    total = np.zeros(len(state))
    for t, (at, n) in enumerate(pieces.steps()):
        state = (state[:n] @ model.moves if t else state[:n]) * model.emits[classes[at]]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state /= scale[:, None]
    return np.bincount(pieces.text, total, len(bounds) - 1)


def expected_counts(
    model: Model, classes: np.ndarray, bounds: np.ndarray, longest: int = PIECE, together: int = 2_000
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over whole sequences, by the forward and backward recursions.

    At most ``together`` pieces keep the states of all their tokens in memory at a time.
    """
    starts, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(model.emits)
    every = _pieces(bounds, longest)
    all_before, all_after = _borders(model, classes, every)
    for first in range(0, len(every.text), together):
        rows = slice(first, first + together)
        pieces, before, after = every.take(rows), all_before[rows], all_after[rows]
        steps = list(pieces.steps())
        ahead, scales = [], []
        state = _entering(model, pieces, before)
        for t, (at, n) in enumerate(steps):
            state = (state[:n] @ model.moves if t else state[:n]) * model.emits[classes[at]]
            scales.append(state.sum(axis=1)[:, None])
            state = state / scales[-1]
            ahead.append(state)
        back = np.ones((0, STATES))
        weights, places = [], []
        for t in range(len(steps) - 1, -1, -1):
            at, n = steps[t]
            ending = slice(len(back), n)
            last = after[ending] / (ahead[t][ending] * after[ending]).sum(axis=1, keepdims=True)
            back = np.concatenate([back, last])
            weights.append(ahead[t] * back)
            places.append(classes[at])
            seen = model.emits[classes[at]] * back / scales[t]
            moves += (ahead[t - 1][:n] if t else before).T @ seen
            back = seen @ model.moves.T
        starts += weights[-1][pieces.nth == 0].sum(axis=0)
        weight, place = np.concatenate(weights), np.concatenate(places)
        for k in range(STATES):
            emits[:, k] += np.bincount(place, weight[:, k], len(emits))
    return starts, moves * model.moves, emits


def _expect(docs: DataFrame, model: Model) -> np.ndarray:
    """One Baum-Welch pass: expected counts of all texts, summed by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES + STATES * STATES + model.emits.size)
        for batch in batches:
            for part in row_slices(batch, max_bytes=2 << 20):
                tokens, shared, bounds = _tokens(part.column("text"))
                counts = expected_counts(model, model.classes(*model.find(tokens), shared), bounds)
                total += np.concatenate([c.ravel() for c in counts])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "n"])

    sums = docs.select("text").mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(STATES + STATES * STATES + model.emits.size)
    out[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return out


def _updated(model: Model, counts: np.ndarray) -> Model:
    starts, moves, emits = np.split(counts, [STATES, STATES + STATES * STATES])
    moves, emits = moves.reshape(STATES, STATES) + 0.1, emits.reshape(-1, STATES) + 0.01
    model.start = (starts + 0.1) / (starts + 0.1).sum()
    model.moves = moves / moves.sum(axis=1, keepdims=True)
    model.emits = emits / emits.sum(axis=0)
    return model


def train(docs: DataFrame, counts: DataFrame, rounds: int = ROUNDS, seed: int = 1) -> Model:
    """Fit the hidden part on all texts, given their word counts.

    Only the most frequent words, of a fixed number, and the parameters pass
    through the driver.
    """
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).collect()
    by_hash = np.argsort(np.array([r["word"] for r in top], np.int64).view(np.uint64))
    rank = np.arange(len(top))
    own = np.where(rank < OWN_CLASSES, rank, OWN_CLASSES + np.array([r["shared"] for r in top], np.int64))
    random = np.random.default_rng(seed)
    emits = random.uniform(0.5, 1.5, (OWN_CLASSES + SHARED_CLASSES, STATES))
    moves = np.full((STATES, STATES), 0.3 / STATES) + 0.7 * np.eye(STATES)
    model = Model(
        np.array([r["word"] for r in top], np.int64).view(np.uint64)[by_hash],
        own[by_hash],
        np.array([r["n"] for r in top], np.int64)[by_hash],
        np.array([r["shared"] for r in top], np.int64)[by_hash],
        np.full(STATES, 1 / STATES),
        moves / moves.sum(axis=1, keepdims=True),
        emits / emits.sum(axis=0),
    )
    for _ in range(rounds):
        model = _updated(model, _expect(docs, model))
    return model


def score_texts(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """Train on the rows where ``training`` holds and score every whole text.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one unigram)
    and score, both log10 probabilities. NULL counts as an empty text, which is
    one end token. Without training rows every token is unknown. Other columns are
    not used; an empty table gives no rows.
    """
    taught = docs.filter(training)
    counts = written(spark, count_words(taught), "counts")
    size, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).head()
    if not size:
        empty = F.lit(0).cast("long")
        found = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long") + 1
        return docs.select("doc_id", found.alias("n_tokens"), empty.alias("n_known"), empty.alias("train_tokens"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    model = train(taught, counts)

    # A word's chance within its class: classes of one word need none.
    shared = counts.groupBy("shared").agg(F.sum("n").alias("n"), F.count("*").alias("v"))
    class_size = np.ones(OWN_CLASSES + SHARED_CLASSES)
    for row in shared.collect():
        class_size[OWN_CLASSES + row["shared"]] = row["n"] + row["v"] + 1
    own = model.head_class < OWN_CLASSES
    np.subtract.at(class_size, OWN_CLASSES + model.head_shared[own], model.head_count[own] + 1.0)
    log_classes = np.log10(class_size)
    log_head = np.where(own, 0.0, np.log10(model.head_count + 1.0))
    base_head = np.log10(model.head_count + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                tokens, suffix, bounds = _tokens(part.column("text"))
                at, known = model.find(tokens)
                classes = model.classes(at, known, suffix)
                word = np.where(known, log_head[at], 0.0) - log_classes[classes]
                rare = tokens[~known].view(np.int64)
                rare_bounds = np.concatenate([[0], np.cumsum(~known)])[bounds]
                columns = {
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array(np.diff(bounds)),
                    "n_head": pa.array(np.add.reduceat(known, bounds[:-1], dtype=np.int64)),
                    "base": pa.array(np.add.reduceat(np.where(known, base_head[at], 0.0), bounds[:-1])),
                    "model": pa.array(forward_log10(model, classes, bounds) + np.add.reduceat(word, bounds[:-1])),
                    "rare": pa.ListArray.from_arrays(pa.array(rare_bounds, pa.int32()), pa.array(rare)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kinds = "doc_id long, n_tokens long, n_head long, base double, model double, rare array<long>"
    scored = written(spark, docs.select("doc_id", "text").mapInArrow(run, kinds), "scored")
    # Rare words meet their counts in a join; frequent ones, which could pile up in one task, are done already.
    rare = scored.select("doc_id", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("doc_id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("log_rare"))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("log_rare", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(size + distinct + 1.0))).alias("base_score"),
        (F.col("model") + F.coalesce("log_rare", F.lit(0.0))).alias("score"),
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Train the language model on a table folder's documents and score all of them."""
    scored = score_texts(spark, read_table(spark, root, "documents"), ~is_held_out())
    first = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", is_held_out().alias("held_out"), *first)
