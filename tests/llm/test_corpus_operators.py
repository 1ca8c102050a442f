"""Corpus operators against plain-Python versions of the same results, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from weekpulse.llm import bpe, exactdup, hamming, hmm, htmltext, mixing, neardup, quality, toolchat, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_texts() -> list[str | None]:
    """Made-up texts: random words, exact and near copies, and empty, blank, short, long and mixed-script ones."""
    rnd = random.Random(7)
    vocabulary = ["".join(rnd.choices("abcdeilnorst", k=rnd.randint(2, 8))) for _ in range(300)]
    texts: list[str | None] = [" ".join(rnd.choices(vocabulary, k=rnd.randint(6, 120))) for _ in range(40)]
    texts += [texts[0]] * 12 + [texts[1]] * 3
    for k in range(10):
        words = texts[2].split()
        words[-1 - k % 3] = f"edit{k}"
        texts.append(" ".join(words))
    texts += [None, "", " \t\n", "one", "ONE", "two words", "Ünïcode ΑΣ İ 好 🙂 don't <|endoftext|> 12", "x" * 5000, " ".join(vocabulary * 40)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3, t, None, [None, "b", "a", "é"][k % 4], None, "extra") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts():
    return {k * 3: t for k, t in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_exact_duplicates(spark, docs, texts, no_docs):
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = exactdup.exact_duplicates(spark, docs).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)
    assert exactdup.exact_duplicates(spark, no_docs).count() == 0


def test_golomb_codes_round_trip():
    values = np.unique(np.random.default_rng(3).integers(0, 1 << 40, 2000))
    for shift in (1, 25, 30):
        few = values if shift > 20 else values[:50] >> 30
        few = np.unique(few)
        assert (exactdup.golomb_decode(*exactdup.golomb_encode(few, shift), len(few), shift) == few).all()


def test_near_duplicates(spark, docs, texts, no_docs):
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in sets):
            break
    got = {r[0]: tuple(r[1:]) for r in neardup.near_duplicates(spark, docs).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert neardup.near_duplicates(spark, no_docs).count() == 0


def test_encoding_matches_the_tokenizers_library(spark, docs, texts, no_docs):
    path = bpe.tokenizer_path(os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_file(path.removeprefix("file://"))
    ours = bpe.load_tokenizer(spark, path)
    for row in bpe.decode(bpe.encode(docs, ours), ours).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == want and row.label == "extra"
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.token_digests(no_docs, ours).count() == 0


def test_mixing_reaches_its_targets(spark, docs, texts, no_docs):
    rows = mixing.taken_words(spark, docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(words(t)) for i, t in texts.items()}
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target, size = Counter(), {}, {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], size[source[r.doc_id]] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 3 * size[s] + 1e-6 for s in target)
    assert math.isclose(sum(target.values()), sum(size.values()))
    # Sources weigh 1, 2, 3, 1 in order a, b, é, none; those below their limit share one level.
    levels = [target[s] / w for s, w in zip(("a", "b", "é", None), (1, 2, 3, 1)) if target[s] < 2.999 * size[s]]
    assert max(levels) - min(levels) < 1e-6 * max(levels)
    assert sorted(rows) == sorted(mixing.taken_words(spark, docs).collect())
    assert mixing.taken_words(spark, no_docs).count() == 0


def test_language_model(spark, docs, texts, no_docs):
    counts = Counter(w for i, t in texts.items() if i % 2 for w in [*words(t), ""])
    n, v = sum(counts.values()), len(counts)
    for r in hmm.score_texts(spark, docs, F.col("doc_id") % 2 == 1).collect():
        tokens = [*words(texts[r.doc_id]), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens), rel_tol=1e-9)
        assert r.score < 0
    assert hmm.score_texts(spark, no_docs, F.lit(True)).count() == 0
    assert hmm.score_texts(spark, docs, F.lit(False)).count() == len(texts)


def test_forward_recursion_sums_over_all_state_paths():
    rnd = np.random.default_rng(2)
    k = hmm.STATES
    moves, emits, start = rnd.dirichlet(np.ones(k), k), rnd.dirichlet(np.ones(6), k).T, rnd.dirichlet(np.ones(k))
    none = np.zeros(0)
    model = hmm.Model(none, none, none, none, start, moves, emits)
    classes, bounds = np.array([3, 1, 5, 0, 2]), np.array([0, 3, 4, 5])
    paths = sum(
        start[a] * emits[3, a] * moves[a, b] * emits[1, b] * moves[b, c] * emits[5, c] for a in range(k) for b in range(k) for c in range(k)
    )
    got = hmm.forward_log10(model, classes, bounds)
    assert np.allclose(got, np.log10([paths, start @ emits[0], start @ emits[2]]))


def test_nearest_codes(spark):
    rnd = random.Random(5)
    codes = [rnd.getrandbits(64) - (1 << 63) for _ in range(60)]
    rows = list(enumerate(codes + [codes[0]] * 15 + [codes[1] ^ 1, codes[1] ^ 3]))
    table = spark.createDataFrame(rows, "id long, code long")
    got: dict[int, list] = {}
    for r in hamming.nearest_codes(spark, table.filter("id % 10 = 0"), table, k=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    for i, code in rows[::10]:
        assert got[i] == sorted((((code ^ c) & ((1 << 64) - 1)).bit_count(), j) for j, c in rows if j != i)[:4]


def test_classifiers_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for module, label, least in ((quality, "quality", 0.97), (toxicity, "toxic", 0.97)):
        scored = module.score_documents(spark, root).join(labels, "doc_id").filter("held_out")
        assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_classifiers_without_labels(spark, docs, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score(docs, quality.train(spark, docs, labels)).filter("score = 0.5").count() == len(texts)
    assert toxicity.score(docs, toxicity.train(spark, docs, labels)).filter("score < 0.5").count() == len(texts)


def test_toxic_words_in_disguise_and_exceptions():
    automaton = toxicity.Lexicon({"idiot": 3.0, "trash": 3.0}).automaton()
    rate = [toxicity.weight_rate(toxicity.fold(t), automaton) for t in ("You 1d10t!", "such іdіоt", "the trash can", "trash, can it", "", None)]
    assert [r > 0 for r in rate] == [True, True, False, False, False, False]


def test_page_text(spark):
    # Made-up pages: an ordinary one, one without an article tag, broken markup, and empty ones.
    long = "This is a long enough sentence of the story, with several words in it. " * 2
    ordinary = f"<body><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>A&amp;B</h1><p>{long}<br>End <b>of</b>\n it.</article><footer>&copy; Us</footer>"
    plain = f"<div class='site-header'>Menu</div><div id=content><p>{long}<p>{long}</div><div class=comments><p>{long}</div><script>'<p>no</p>'</script>"
    rows = [(k, None, page) for k, page in enumerate([ordinary] * 30 + [plain, "<p", "", None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in htmltext.extract_text(pages, htmltext.train(spark, pages)).collect()}
    assert text[0] == f"A&B {long}End of it."
    assert text[30] == (long * 2).strip()
    assert text[31] == text[32] == text[33] == ""


def test_tool_calls(spark):
    # Made-up chat with a chain of two calls, a circle, bad arguments and a call without a result.
    calls = [
        (1, 1, "b", "add", '{"x": {"$result": "a"}, "y": 2.0}'), (1, 1, "a", "add", '{"y":1,"x":1}'), (1, 2, "c", "add", '{"x":"1"}'),
        (1, 3, "d", "add", '{"x":{"$result":"e"}}'), (1, 3, "e", "add", '{"x":{"$result":"d"}}'), (1, 4, "f", "add", "{"), (2, 1, "a", "none", "{}"), (2, 2, "g", "add", '{"x":1}'), (2, 3, None, "add", '{"x":1}'),
    ]
    schema = '{"type":"object","required":["x"],"properties":{"x":{"type":"integer"},"y":{"type":"number"}}}'
    out = toolchat.format_chats(
        spark,
        spark.createDataFrame([(1, 0, "user", "hi"), (1, None, None, None)], "conv_id long, turn long, role string, text string"),
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame([(1, c, "2") for c in "abcdef"], "conv_id long, call_id string, result string"),
        spark.createDataFrame([("add", schema)], "tool string, schema string"),
    ).collect()
    status = {(r.conv_id, r.call_id): (r.depth, r.status) for r in out if r.depth != -1}
    assert status == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "ok"), (1, "c"): (0, "invalid"), (1, "d"): (None, "circular"), (1, "e"): (None, "circular"),
        (1, "f"): (0, "bad_json"), (2, "a"): (0, "unknown_tool"), (2, "g"): (0, "no_result"), (2, None): (0, "no_result"),
    }
    b = next(r.json for r in out if r.call_id == "b")
    assert b == '{"result":"2","role":"assistant","tool_call":{"arguments":{"x":{"$result":"a"},"y":2},"id":"b","name":"add"}}'
    assert sorted(r.json for r in out if r.depth == -1) == ['{"content":"hi","role":"user"}', '{"content":null,"role":null}']


def test_tool_calls_that_use_an_identifier_again(spark):
    # Made-up chat that starts its identifiers anew in each turn; turn 3 has two calls of one identifier, turn 5 no result.
    calls = [(1, 1, "c0", "t", "1"), (1, 1, "c0", "t", "1"), (1, 3, "c0", "t", "2"), (1, 3, "c0", "t", "3"), (1, 5, "c0", "t", "4")]
    calls += [(1, 7, "c0", "t", '{"$result":"c0"}'), (1, 7, "c1", "t", '{"$result":"c0"}')]
    results = [(1, 2, "c0", "same"), (1, 2, "c0", "same"), (1, 4, "c0", "p"), (1, 4, "c0", "q"), (1, 4, "c0", "r"), (1, 8, "c0", "same")]
    tables = [
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"),
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, result string"),
        spark.createDataFrame([("t", "{}")], "tool string, schema string"),
    ]
    got = []
    for r in toolchat.format_chats(spark, *tables).collect():
        record = json.loads(r.json)
        got.append((r.turn, r.depth, r.call_id, r.status, str(record["tool_call"].get("arguments")), record["result"]))
    assert sorted(got, key=str) == [
        (1, 0, "c0", "ok", "1", "same"), (3, 0, "c0", "ok", "2", "p"), (3, 0, "c0", "ok", "3", "q"), (4, 0, "c0", "no_call", "None", "r"),
        (5, 0, "c0", "no_result", "4", None), (7, 1, "c0", "ok", "{'$result': 'c0'}", "same"), (7, 2, "c1", "no_result", "{'$result': 'c0'}", None),
    ]
    # Results without turns go to the calls in order.
    untimed = spark.createDataFrame([(1, "c0", x) for x in "abcde"], "conv_id long, call_id string, result string")
    out = toolchat.format_chats(spark, *tables[:2], untimed, tables[3]).filter("call_id = 'c0'").collect()
    assert [json.loads(r.json)["result"] for r in sorted(out, key=lambda r: (r.turn, r.json.split("arguments")[1]))] == list("abcde")


def test_pipeline_stages_with_repeated_rows(spark):
    # Made-up documents: 1 was delivered four times and has a second text, 2 and 3 are equal.
    rows = [(1, "a b c", "s")] * 4 + [(1, "other text", "s"), (2, "x y", "s"), (3, "x y", "s"), (4, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(kept.collect(), key=str) == [(1, "a b c", "s"), (1, "other text", "s"), (3, "x y", "s"), (4, None, "s")]
    # A single source gives exactly its own words, so each row comes as often as it is there.
    assert sorted(map(str, corpus_pipeline.mix_sources(spark, docs, "").collect())) == sorted(map(str, docs.filter("text is not null").collect()))
    assert all(r.taken == r["size"] for r in mixing.taken_words(spark, docs).collect())


def test_page_text_after_scripts():
    # Made-up pages with comparisons, strings and comment marks in scripts.
    loop = "<script>for(i=0;i<n;i++)a();</script>"
    for before in (loop, "<SCRIPT>x='<!--'</SCRIPT >", f"<svg>{loop}<text>no</text></svg>", "<style>a<b</style>", "<script>'</scripts>'</script>"):
        assert [b.text for b in htmltext.leaf_blocks(f"<h1>Top</h1>{before}<p>Text</p>{loop}<p>End")] == ["Top", "Text", "End"]
    assert [b.text for b in htmltext.leaf_blocks("<p>Text</p><script>i<n")] == ["Text"]


def test_page_text_with_formulas():
    # Made-up sentence with a formula, its source as an annotation, and a matrix row.
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding=x>a=2 again</annotation></semantics></math>"
    row = "<math><mtable><mtr><mtd><mn>1</mn></mtd><mtd><mn>2</mn></mtd></mtr></mtable></math>"
    assert [b.text for b in htmltext.leaf_blocks(f"<p>If {formula}, then {row} follows.</p>")] == ["If a=2, then 1 2 follows."]


def test_mixing_draws_other_blocks_by_seed_source_and_pass(spark):
    sizes = {1: 205, 2: 205, 3: 7, 4: 15}
    sources = spark.createDataFrame([(s, n, 2.5 * n) for s, n in sizes.items()], "source_no long, source_size long, target double")
    drawn = {}
    for seed in (1, 2):
        rows = sorted(mixing.draw_slots(sources, 10, 4, seed).collect(), key=lambda r: r.slot)
        for s, size in sizes.items():
            n, blocks = -(-size // 10), [r.block for r in rows if r.source_no == s]
            assert sum(r["take"] for r in rows if r.source_no == s) == round(2.5 * size + 1e-9)
            for k in (0, 1):
                drawn[seed, s, k] = blocks[k * n : (k + 1) * n]
                assert sorted(drawn[seed, s, k]) == list(range(n)) and drawn[seed, s, k][-1] == n - 1
    long = [tuple(blocks) for (_, s, _), blocks in drawn.items() if s < 3]
    assert len(set(long)) == len(long)


def test_edits_just_below_the_threshold(spark):
    # Made-up family: edits of one text that are mostly too far from it and from each other, with some closer pairs among them.
    rnd = random.Random(12)
    base = [f"w{k}" for k in range(300)]

    def edited(words: list[str], changes: int) -> list[str]:
        words = list(words)
        for at in rnd.sample(range(len(words)), changes):
            words[at] = f"e{rnd.randrange(10**6)}"
        return words

    family = [base, *(edited(base, rnd.choice([6, 12, 13, 14, 16])) for _ in range(120))]
    family += [edited(words, rnd.choice([3, 8, 10])) for words in rnd.sample(family, 40)]
    texts = {k: " ".join(words) for k, words in enumerate(rnd.sample(family, len(family)))}
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = neardup.near_duplicates(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in got} == label
    assert 5 < len(set(label.values())) < 150


def test_pipeline_stages_keep_all_columns_and_other_texts_of_an_id(spark):
    # Made-up documents with columns named like inner ones; id 1 has two texts, one of them nearly the text of id 2.
    base = [f"w{k}" for k in range(80)]
    rows = [(1, " ".join(base), "s"), (1, "quite another text of this id", "s"), (2, " ".join([*base[:-1], "end"]), "s"), (3, None, None), (3, None, None)]
    names = ["text_sha256", "_times", "times", "row", "number", "copies", "id", "kept"]
    docs = spark.createDataFrame([(*r, *range(8)) for r in rows], "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names)).repartition(3)
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert near.columns == docs.columns
    assert sorted((r.doc_id, len(r.text or "")) for r in near.collect())[-3:] in ([(2, len(rows[2][1])), (3, 0), (3, 0)], [(1, len(rows[0][1])), (3, 0), (3, 0)])
    assert near.filter("text like 'quite%'").count() == 1 and near.count() == 4
    for stage, left in ((corpus_pipeline.drop_exact_copies, 4), (corpus_pipeline.mix_sources, 3)):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() == left
        assert all(tuple(r)[3:] == tuple(range(8)) for r in kept.collect())


def test_slots_are_made_in_many_tasks_and_not_broadcast(spark, docs):
    mixture = mixing.mix(spark, docs)[0]
    plan = mixture._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [source_no" in plan and "REPARTITION_BY_NUM" in plan
