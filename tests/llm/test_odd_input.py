"""Odd input that must neither stop a job nor change results: any partitioning, broken JSON, and unclosed tags."""

from __future__ import annotations

import json
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekpulse.llm import hmm, htmltext, quality, toolchat


def made_up_documents(spark, n: int = 60):
    rnd = random.Random(4)
    words = ["".join(rnd.choices("aeilnorst", k=rnd.randint(2, 7))) for _ in range(120)]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([3, 40, 700]))) for _ in range(n)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_language_model_does_not_depend_on_partitioning(spark):
    docs = made_up_documents(spark)
    scores = [
        {r.doc_id: r.score for r in hmm.score_texts(spark, dealt, F.col("doc_id") % 3 != 0).collect()}
        for dealt in (docs.coalesce(1), docs.repartition(5, F.col("doc_id") % 7))
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)


def test_pieces_of_long_texts_are_joined_exactly():
    random = np.random.default_rng(3)
    k = hmm.STATES
    moves = random.uniform(0.1, 1, (k, k))
    none = np.zeros(0)
    start = random.uniform(0.1, 1, k)
    emits = random.uniform(0.1, 1, (5, k))
    model = hmm.Model(none, none, none, none, start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    bounds = np.cumsum([0, 1, 9, 10, 11, 57, 3, 20])
    classes = random.integers(0, 5, bounds[-1])
    whole, cut = hmm.expected_counts(model, classes, bounds), hmm.expected_counts(model, classes, bounds, longest=5, together=4)
    for a, b in zip(whole, cut):
        np.testing.assert_allclose(a, b, rtol=1e-9)
    np.testing.assert_allclose([whole[0].sum(), whole[1].sum(), whole[2].sum()], [7, bounds[-1] - 7, bounds[-1]])
    np.testing.assert_allclose(hmm.forward_log10(model, classes, bounds), hmm.forward_log10(model, classes, bounds, longest=5))


def test_quality_does_not_depend_on_partitioning(spark):
    docs = made_up_documents(spark)
    labels = docs.select("doc_id", (F.length("text") > 100).cast("int").alias("quality"))
    one, other = (quality.train(spark, d, labels) for d in (docs.coalesce(1), docs.repartition(5, F.col("doc_id") % 7)))
    assert one.any() and (one == other).all()


def test_odd_tool_calls(spark):
    # Made-up calls whose arguments or schemas are odd JSON.
    cases = {
        "half": (r'{"a":"\ud800"}', "{}", "ok"),
        "deep": ("[" * 100_000 + "]" * 100_000, "{}", "bad_json"),
        "nested": ("[" * 900 + "]" * 900, "{}", None),
        "types": ('{"a":null}', '{"properties":{"a":{"type":["string","null"]}}}', "ok"),
        "wrong": ('{"a":1}', '{"properties":{"a":{"type":["string","null"]}}}', "invalid"),
        "unread": ("{}", "{oops", "bad_schema"),
        "list": ("{}", "[1]", "bad_schema"),
        "huge": ("1e999", "{}", "bad_json"),
        "nan": ("NaN", "{}", "bad_json"),
        "whole": ("2.0", '{"type":"integer"}', "ok"),
        "part": ("2.5", '{"type":"integer"}', "invalid"),
    }
    calls = [(1, 1, name, name, arguments) for name, (arguments, _, _) in cases.items()]
    tables = (
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"),
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame([(1, name, "done") for name in cases], "conv_id long, call_id string, result string"),
        spark.createDataFrame([(name, schema) for name, (_, schema, _) in cases.items()], "tool string, schema string"),
    )
    found = {r.call_id: r for r in toolchat.format_chats(spark, *tables).collect()}
    assert {k: found[k].status for k, (_, _, status) in cases.items() if status} == {k: s for k, (_, _, s) in cases.items() if s}
    assert found["nested"].status in ("ok", "bad_json")
    assert json.loads(found["half"].json)["tool_call"]["arguments"] == {"a": "\ud800"}
    assert '"arguments":2,' in found["whole"].json
    assert toolchat.format_chats(spark, *(t.limit(0) for t in tables)).isEmpty()


def test_unclosed_tags_take_linear_time():
    begun = time.perf_counter()
    for end in ("", "<!-- open", "<p>End"):
        blocks = htmltext.leaf_blocks("<p>Text</p>" + "<a href=x " * 30_000 + end)
        assert blocks[0].text == "Text"
    assert time.perf_counter() - begun < 5
    assert [b.text for b in htmltext.leaf_blocks("<p>Text</p>more <!-- <b>hidden</b> and on")] == ["Text", "more"]
    assert [b.text for b in htmltext.leaf_blocks("<p>Text</p>more <!-- hidden")] == ["Text", "more"]
