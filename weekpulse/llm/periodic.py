"""Runs of repeated words: every maximal stretch in which a phrase recurs right after itself.

A run of period q matches itself q words later. For each power of two, the text is
cut into blocks of that length, short enough that some block lies wholly in the
matching part of any run with periods of that scale. The distances at which a block
recurs within the following window are the zeros of its sum of squared differences,
which a number-theoretic transform gives for the whole window at once. Each distance
found is a seed, which plain comparisons confirm and extend to the full run.

All texts of a slice are searched together, as one sequence of numbers in which
different texts share none. The work grows as n log(n)^2 at most, also for a text
that repeats a single word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpulse.llm.tokens import split_tokens
from weekpulse.llm.words import row_slices

MIN_WORDS = 12
SLICE_BYTES = 4 << 20
MAX_CELLS = 1 << 20

# The transform works modulo this prime, which has roots of unity of every order up to 2^30.
PRIME = 3 * 2**30 + 1
_GENERATOR = 5
_P = np.uint64(PRIME)


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(_GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(half, np.uint64)
    done = 1
    while done < half:
        powers[done : 2 * done] = powers[:done] * np.uint64(pow(root, done, PRIME)) % _P
        done *= 2
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in scrambled order."""
    rows = rows.copy()
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        difference = (first + (_P - second)) % _P * _roots(half, False) % _P
        pairs[:, :, 0] = (first + second) % _P
        pairs[:, :, 1] = difference
        half //= 2
    return rows


def _transform_back(rows: np.ndarray) -> np.ndarray:
    rows = rows.copy()
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % _P
        difference = (first + (_P - second)) % _P
        pairs[:, :, 0] = (first + second) % _P
        pairs[:, :, 1] = difference
        half *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, PRIME)) % _P


def squared_differences(blocks: np.ndarray, windows: np.ndarray, places: int) -> np.ndarray:
    """For each row, the sum of squared differences of a block and its window from places 0, 1, ... on.

    Sums are exact modulo the prime: equal stretches always give 0, others almost never.
    """
    size = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, -np.arange(size)] = blocks
    products = _transform_back(_transform(turned) * _transform(windows) % _P)[:, :places]
    sums = np.zeros((len(windows), windows.shape[1] + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=sums[:, 1:])
    squares = (sums[:, size : size + places] - sums[:, :places] + (blocks * blocks % _P).sum(axis=1)[:, None]) % _P
    return (squares + (_P - products) * np.uint64(2)) % _P


def _seeds(codes: np.ndarray, blocks: np.ndarray, size: int, first: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each block recurs: pairs of block start and distance, the latter from ``first`` on."""
    starts, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = max(1, MAX_CELLS // (4 * size))
    for at in range(0, len(blocks), step):
        some = blocks[at : at + step]
        windows = np.zeros((len(some), 4 * size), np.uint64)
        reach = places + size - 1
        windows[:, :reach] = codes[some[:, None] + first + np.arange(reach)]
        found = squared_differences(codes[some[:, None] + np.arange(size)].astype(np.uint64), windows, places) == 0
        row, place = np.nonzero(found)
        starts.append(some[row])
        distances.append(place + first)
    return np.concatenate(starts), np.concatenate(distances)


def _recurring(codes: np.ndarray, starts: np.ndarray, distances: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the words at ``starts + offsets``, from the first on, occur again at the given distances."""
    counts = [np.zeros(0, np.int64)]
    step = max(1, MAX_CELLS // len(offsets))
    for k in range(0, len(starts), step):
        at = starts[k : k + step, None] + offsets
        same = codes[at] == codes[at + distances[k : k + step, None]]
        counts.append(np.where(same.all(axis=1), len(offsets), (~same).argmax(axis=1)))
    return np.concatenate(counts)


def _next_distance(codes: np.ndarray) -> np.ndarray:
    """How many words later each word occurs again; very far if it does not."""
    order = np.argsort(codes, kind="stable")
    again = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    distance = np.full(len(codes), np.iinfo(np.int64).max)
    distance[order[again]] = order[again + 1] - order[again]
    return distance


def _covering(runs: np.ndarray, size: int, blocks: int) -> np.ndarray:
    """For each block, the number of the run with a period of at most half a block that holds it all, or -1.

    There is at most one: two such runs that share a block would be the same run.
    """
    owner = np.full(blocks, -1)
    first, last = -(-runs[:, 0] // size), runs[:, 1] // size
    short = np.flatnonzero((2 * runs[:, 2] <= size) & (last > first))
    counts = (last - first)[short]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner[np.repeat(first[short], counts) + within] = np.repeat(short, counts)
    return owner


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of positive numbers, as rows of start, end and smallest period, in order.

    A run is at least twice its period and twelve words long. No run is longer than ``longest``.
    """
    n = len(codes)
    runs = np.zeros((0, 3), np.int64)
    size, near = 2, _next_distance(codes)[: n // 2 * 2].reshape(-1, 2).max(axis=1)
    padded = np.concatenate([codes, np.zeros(6 * max(longest, 2), codes.dtype)])
    while longest >= max(MIN_WORDS, 2 * (first := 1 if size == 2 else 2 * size - 1)):
        last = 4 * size - 2
        blocks = np.flatnonzero(near <= last)
        starts, distances = _seeds(padded, blocks * size, size, first, last - first + 1)
        # Within a known run, multiples of its period find nothing new.
        owner = _covering(runs, size, len(near))[starts // size]
        known = owner >= 0
        known[known] = (runs[owner[known], 1] >= (starts + distances)[known] + size) & (distances[known] % runs[owner[known], 2] == 0)
        starts, distances = starts[~known], distances[~known]
        sure = _recurring(padded, starts, distances, np.arange(size)) == size
        starts, distances = starts[sure], distances[sure]
        # Neighbouring blocks with one distance belong to one run, which ends less than a block beyond them.
        order = np.lexsort((starts, distances))
        starts, distances = starts[order], distances[order]
        opens, closes = np.ones(len(starts), bool), np.ones(len(starts), bool)
        opens[1:] = (distances[1:] != distances[:-1]) | (starts[1:] != starts[:-1] + size)
        closes[:-1] = opens[1:]
        begins, ends, periods = starts[opens], starts[closes] + size, distances[opens]
        left = _recurring(padded, begins, periods, -np.arange(1, size + 1))
        right = _recurring(padded, ends, periods, np.arange(size))
        runs = np.concatenate([runs, np.stack([begins - left, ends + right + periods, periods], axis=1)])
        lengths = runs[:, 1] - runs[:, 0]
        runs = runs[lengths >= np.maximum(MIN_WORDS, 2 * runs[:, 2])]
        # One stretch found with several periods has the smallest of them.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        fresh = np.ones(len(runs), bool)
        fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        runs = runs[fresh]
        size *= 2
        near = near[: len(near) // 2 * 2].reshape(-1, 2).max(axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def mark_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to each row: its runs, by start and period, and its text without repetitions.

    Words are stretches without white space, compared exactly. A run is a maximal
    stretch of at least twelve words that repeats its first ``period`` words at least
    once. ``collapsed`` leaves out every word that some run repeats and joins the others by
    single spaces. A NULL, empty or blank text has no runs and collapses to ''. Other
    columns, repeated rows and empty tables are kept; columns already called ``runs`` or
    ``collapsed`` are replaced.
    """
    rest = docs.drop("runs", "collapsed")
    schema = T.StructType([*rest.schema.fields, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, text, SLICE_BYTES):
                words, bounds = split_tokens(part.column(text))
                sizes = np.diff(bounds)
                named = words.dictionary_encode()
                rows = np.repeat(np.arange(part.num_rows), sizes)
                codes = rows * len(named.dictionary) + named.indices.to_numpy() + 1
                codes = np.unique(codes, return_inverse=True)[1] + 1 if len(codes) else codes
                found = find_runs(codes, int(sizes.max(initial=0)))
                row = np.searchsorted(bounds, found[:, 0], "right") - 1
                values = [found[:, 0] - bounds[row], found[:, 1] - found[:, 0], found[:, 2]]
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(v) for v in values], RUN.names))
                inside = np.zeros(len(codes) + 1, np.int64)
                np.add.at(inside, found[:, 0] + found[:, 2], 1)
                np.add.at(inside, found[:, 1], -1)
                kept = np.cumsum(inside)[:-1] == 0
                before = np.concatenate([[0], np.cumsum(kept)])[bounds]
                collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.filter(pa.array(kept))), pa.scalar(" ", words.type))
                yield pa.RecordBatch.from_arrays([*part.columns, runs, collapsed.cast(pa.string())], [*part.schema.names, "runs", "collapsed"])

    return rest.mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and the SHA-256 of all runs and of the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    marked = mark_runs(docs.select("doc_id", "text")).select("doc_id", "runs", "collapsed", longest.alias("longest"))
    return marked.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
