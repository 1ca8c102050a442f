"""The comparison of sources against a plain-Python version, with and without terms that share a digest."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from weekpulse.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    terms = {(lang, source): Counter() for lang, source, _ in rows}
    documents: dict[str, Counter] = defaultdict(Counter)
    for lang, source, text in rows:
        found = [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text)]
        terms[lang, source].update(found)
        documents[lang].update(set(found))
    out = set()
    for lang in {g[0] for g in terms}:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts):
            size = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // size for t in kept}

        sources = {s: c for (x, s), c in terms.items() if x == lang}
        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in sources if o != s]
            own = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", own, top)):
                ranked = sorted(found, key=lambda v: (v[0], v[1].encode()))[:limit]
                out |= {(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(ranked)}
    return out


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    # Made-up words of several scripts, ties among them; one source has no letters, one language no frequent word.
    words = ["The", "the", "THE", "a", "É", "é", "straße", "好", "x1y", "don't", "--", "12", *("w" + "abcdefgh"[k % 8] * (1 + k // 8) for k in range(30))]
    rows = [(rnd.choice(["en", "de", None]), rnd.choice(["s1", "s2", "S2", None]), " \x01".join(rnd.choices(words, k=rnd.randint(0, 60)))) for _ in range(150)]
    return rows + rows[:9] + [("en", "digits", "12 3"), ("en", "digits", None), ("fr", "s1", "un deux"), ("fr", "s2", ""), ("en", "s1", "long " * 30_000)]


@pytest.mark.parametrize("shared_digests", [False, True])
def test_sources_compared(spark, rows, shared_digests):
    docs = spark.createDataFrame([(*r, 1, "extra") for r in rows], "lang string, source string, text string, times long, term string").repartition(5)
    digest = (lambda term: F.pmod(F.xxhash64(term), F.lit(9))) if shared_digests else F.xxhash64
    got = divergence.compare_sources(spark, docs, 10, 5, digest).collect()
    want = expected([tuple(v or "" for v in r) for r in rows], 10, 5)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_no_documents(spark):
    assert divergence.compare_sources(spark, spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    import numpy as np

    times, sizes = np.array([0, 1, 10**12, 5 * 10**14, 3]), np.array([7, 5, 3 * 10**12 + 1, 5 * 10**14 + 9, 10**15])
    assert divergence.exact_shares(times, sizes).tolist() == [1 + 10**9 * (t + 2) // s for t, s in zip(times.tolist(), sizes.tolist())]
