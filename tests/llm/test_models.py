"""Trained corpus jobs and chat windows; the texts and chat turns are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ridgeline.llm.chat_format import escape, format_windows, read_turns, unescape
from ridgeline.llm.html_text import content_model, extract_main_text
from ridgeline.llm.mixing import DomainModel, fit_domains, mixing_rates
from ridgeline.llm.quality import isotonic
from ridgeline.llm.toxicity import Network, drop_toxic, fit_toxicity, score_toxicity


def test_escaping_is_reversible():
    rng = random.Random(4)
    parts = ["<", "|", "\\", "[", "INST]", "/INST]", "</s>", "<|end|>", "<|turn|>", "a", "\n", "s>"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert read_turns(f"<|turn|>{escape(text)}<|text|>{escape(text)}<|end|>") == [(text, text)]


def test_windows_keep_the_system_turn_and_learn_each_answer_once(spark):
    turns = [(1, 0, "system", "be kind")] + [(1, i, "user" if i % 2 else "assistant", f"turn {i} " + "word " * 30) for i in range(1, 9)]
    turns += [(2, 0, None, None), (2, 1, "assistant", "long " * 500)]
    rows = format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 100, 40).collect()
    first = [r for r in rows if r.conv_id == 1]
    assert len(first) > 2 and all(read_turns(r.text)[0] == ("system", "be kind") and r.tokens <= 100 for r in first)
    assert [t for r in first for t in read_turns(r.text[r.fresh_from:])] == [(r, t) for _, _, r, t in turns[:9]]
    learned = [r.text[s.start:s.end] for r in first for s in r.loss]
    assert learned == [t for _, _, role, t in turns[:9] if role == "assistant"]
    assert any(len(read_turns(r.text[:r.fresh_from])) > 1 for r in first[1:])
    assert "".join(t for r in rows if r.conv_id == 2 for _, t in read_turns(r.text[r.fresh_from:])) == "long " * 500
    assert format_windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_only_a_single_long_turn_exceeds_the_budget(spark):
    rng = random.Random(9)
    turns = [(c, i, "system" if i == 0 else "user" if i % 2 else "assistant", "word " * rng.choice([5, 30, 60, 130]))
             for c in range(40) for i in range(9)]
    rows = format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 100, 40).collect()
    for row in rows:
        assert row.tokens == sum(len(t.split()) for _, t in read_turns(row.text))
        assert row.tokens <= 100 or len(read_turns(row.text)) == 1
    for c in range(40):
        new = [turn for r in rows if r.conv_id == c for turn in read_turns(r.text[r.fresh_from:])]
        assert new == [(role, text) for conv, _, role, text in turns if conv == c]


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    net, x = Network(3, 4, 1), rng.normal(size=(5, 6, 3)).astype(np.float32)
    net.weights = {k: w.astype(np.float64) for k, w in net.weights.items()}
    slope = rng.normal(size=6)
    kept: dict = {}
    net.forward(x, kept)
    for name, found in net.gradients(kept, slope).items():
        at = tuple(rng.integers(0, n) for n in net.weights[name].shape)
        value = net.weights[name][at]
        sides = []
        for step in (1e-2, -1e-2):
            net.weights[name][at] = value + step
            sides.append(float(net.forward(x) @ slope))
        net.weights[name][at] = value
        assert found[at] == pytest.approx((sides[0] - sides[1]) / 2e-2, rel=0.05, abs=2e-3)


def test_toxic_texts_are_found_and_clean_ones_stay(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        text = [f"w{rng.randrange(300)}" for _ in range(rng.randint(5, 80))]
        if i % 5 == 0:
            for _ in range(3):
                text[rng.randrange(len(text))] = rng.choice(["insult", "slur", "slurring"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in rows if i % 3 == 0]) > 0.95
    assert scores[900] < 0.5 and scores[901] < 0.5
    assert drop_toxic(docs, model).count() == sum(s < 0.5 for s in scores.values())
    assert 0 <= fit_toxicity(docs, labels.limit(0)).score(pa.array(["a b", None])).min() <= 1


def test_isotonic_pools_neighbours_out_of_order():
    assert isotonic(np.array([0.0, 0.6, 0.2, 1.0]), np.array([1, 1, 3, 1])).tolist() == pytest.approx([0, 0.3, 0.3, 1])


def test_rates_meet_the_targets(spark):
    docs = spark.createDataFrame([(i, ("le la les un " if i % 4 == 0 else "the of and to ") * (1 + i % 7)) for i in range(400)] + [(900, None), (901, "")],
                                 "doc_id long, text string")
    labelled = docs.selectExpr("doc_id", "if(doc_id % 4 = 0, 'fr', 'en') as domain").filter("doc_id < 200")
    targets = {"en": 0.5, "fr": 0.5}
    rows = mixing_rates(docs, fit_domains(docs, labelled, list(targets)), targets).collect()
    tokens = np.array([[r.tokens * r.rate * c for c in r.chances] for r in rows]).sum(0)
    assert len(rows) == 402 and min(r.rate for r in rows) >= 0
    assert tokens / sum(r.tokens for r in rows) == pytest.approx([0.5, 0.5], abs=0.01)


def test_small_chances_are_not_rounded_away():
    texts = pa.array(["le la les un " * 5, "the of and to " * 5] * 20)
    chances, _ = DomainModel(texts, np.arange(40) % 2, 2).chances(texts)
    assert 0 < chances.min() < 1 / 64 and chances.sum(1) == pytest.approx(np.ones(40))


PAGE = """<html><head><title>Title</title></head><body><header><h1>Site</h1><nav><a href=x>Home</a></nav></header>
<div class="cookie-banner">We use cookies on this site.</div><main><article><h1>News</h1><p>First <a href=y>link</a> &amp;  more
text to read.</p><div class="advertisement"><p>Buy now!</p></div><p>Second.</p><section class="comments"><h2>Comments</h2>
<article class="comment"><p>I liked it very much, thank you for writing.</p></article></section></article><aside><p>Related</p></aside></main>
<form><p>Sign up</p></form><script>var a = "<p>no</p>";</script><footer>(c) someone</footer></body></html>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>cut off <b")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    want = "News First link & more text to read. Second."
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("cut off", 7)}
    assert content_model() is content_model()


def test_targets_that_no_rate_can_meet_are_named(spark):
    docs = spark.createDataFrame([(i, "the of and to " * (1 + i % 7)) for i in range(50)], "doc_id long, text string")
    model = fit_domains(docs, docs.selectExpr("doc_id", "'en' as domain"), ["en", "fr"])
    with pytest.warns(UserWarning, match="target tokens missed by en: .*fr: -"):
        assert mixing_rates(docs, model, {"en": 0.5, "fr": 0.5}).count() == 50
