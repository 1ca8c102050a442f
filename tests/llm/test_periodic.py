"""The search for repeated phrases against direct comparison of all words at all distances."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from weekpulse.llm import periodic


def runs_of(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i + q < len(words) and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(12, 2 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up_words(rnd: random.Random) -> list[int]:
    n, kinds = rnd.choice([0, 1, 11, 12, 40, 150, 400]), rnd.choice([1, 2, 30])
    words = [rnd.randint(1, kinds) for _ in range(n)]
    for _ in range(rnd.randint(0, 3) if n > 12 else 0):
        a, p = rnd.randrange(n), rnd.randint(1, n // 2)
        for i in range(a, min(n, a + rnd.randint(2 * p, 4 * p + 12))):
            words[i] = words[a + (i - a) % p]
    return words


def test_runs_of_texts(spark):
    rnd = random.Random(4)
    texts = [" \n".join(f"w{w}" for w in made_up_words(rnd)) for _ in range(300)]
    texts += [None, "", " \t", "a " * 12, "A a " * 6, "a " * 11, "x y " * 12, "so " * 40_000, *texts[:3]]
    docs = spark.createDataFrame([(k, t, "old", None) for k, t in enumerate(texts)], "doc_id long, text string, runs string, note string").repartition(5)
    marked = periodic.mark_runs(docs).collect()
    assert len(marked) == len(texts)
    for row in marked:
        words = (texts[row.doc_id] or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        want = runs_of(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == want
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    report = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    for row in marked:
        best = min(row.runs, key=lambda r: (-r.length, r.start, r.period), default=None)
        r = report[row.doc_id]
        assert r.n_runs == len(row.runs) and (r.start, r.length, r.period) == (tuple(best) if best else (None,) * 3)
        assert r.exponent_milli == (1000 * best.length // best.period if best else None)
    listed = F.sha2(F.lit("0,12,1\n"), 256)
    assert periodic.run_report(docs.filter("doc_id = 303")).filter(F.col("runs_sha256") == listed).count() == 1
    assert periodic.mark_runs(docs.limit(0)).count() == 0


def test_squared_differences_of_windows():
    rnd = np.random.default_rng(1)
    blocks, windows = rnd.integers(0, 1 << 20, (6, 8)).astype(np.uint64), rnd.integers(0, 1 << 20, (6, 32)).astype(np.uint64)
    got = periodic.squared_differences(blocks, windows, 16)
    for row in range(6):
        for k in range(16):
            pairs = zip(blocks[row].tolist(), windows[row, k : k + 8].tolist())
            assert got[row, k] == sum((a - b) ** 2 for a, b in pairs) % periodic.PRIME


def test_long_fibonacci_word():
    # Has runs of every Fibonacci length, many of which overlap.
    a, b = "1", "12"
    while len(b) < 2_000:
        a, b = b, b + a
    found = periodic.find_runs(np.array([int(c) for c in b]), len(b))
    assert [(s, e - s, q) for s, e, q in found.tolist()] == runs_of(list(b))
