"""Byte-level encoding against the tokenizer library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from weekpulse.llm import bytebpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library(ranks: bytebpe.Ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks.tokens, special_tokens={})


@pytest.fixture(scope="module")
def ranks(spark):
    return bytebpe.load_ranks(spark, bytebpe.ranks_path(os.environ["TOKENIZER_DIR"]))


def made_up_texts() -> list[str | None]:
    rnd = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "　", "\x85", "'", "''", "'s", "'ll", "'re", "'v", "'D", "don't", "a", "aa", "é", "好好", "🙂", "12", "½", "!", " the", "ß", "́", "الع"]
    texts: list[str | None] = ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(800)]
    long = ["a" * 5_000, "ab" * 4_000, " " * 3_000 + "x", "\n" * 999, "好" * 2_000, "_" * 7_777, "".join(rnd.choices("abcdefgh", k=20_000)), "one two " * 50_000]
    return texts + long + [None, "", " ", "<|endoftext|>", texts[0], texts[0]]


def test_ids_and_bytes_match_the_library(spark, ranks):
    texts, want = made_up_texts(), library(ranks)
    docs = spark.createDataFrame([(k, t, "old", None) for k, t in enumerate(texts)], "doc_id long, text string, token_ids string, decoded string").repartition(5)
    rows = bytebpe.decode(bytebpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    digests = {r.doc_id: r for r in bytebpe.token_digests(docs, ranks).collect()}
    for row in rows:
        ids = want.encode_ordinary(texts[row.doc_id] or "")
        assert row.token_ids == ids and bytes(row.decoded) == (texts[row.doc_id] or "").encode()
        digest = digests[row.doc_id]
        assert digest.n_tokens == len(ids) and digest.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(row.decoded).hexdigest()
    assert bytebpe.token_digests(docs.limit(0), ranks).count() == 0
    assert bytes(bytebpe.decode(spark.createDataFrame([(None,)], "token_ids array<int>"), ranks).first().decoded) == b""


def test_joins_with_few_tokens_that_shift_far():
    # Made-up ranks under which a border can change tokens far away, and one token that merges never reach.
    tokens = [bytes([b]) for b in range(256)] + [b"aa", b"ba", b"ab", b"aaaa", b"bab", b"aab", b"aaaaaaaa", b"abbb"]
    lines = [f"{base64.b64encode(t).decode()} {k}" for k, t in enumerate(tokens)]
    ranks = bytebpe.Ranks.from_lines(lines)
    want, encoder, rnd = library(ranks), bytebpe.PieceEncoder(ranks), random.Random(6)
    for _ in range(3_000):
        piece = "".join(rnd.choices("aaab", k=rnd.randint(1, 70)))
        assert encoder.encode(piece.encode()) == want.encode_ordinary(piece)
    with pytest.raises(ValueError):
        bytebpe.Ranks.from_lines(lines[1:])


def test_concatenation_of_rows():
    parts = pa.array([b"a", b"b", b"", b"c", b"d", b"e"])
    assert bytebpe.concatenate(parts, np.array([0, 0, 3, 4, 4, 6, 6])).to_pylist() == [b"", b"ab", b"c", b"", b"de", b""]
