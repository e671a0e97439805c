import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridgeline.llm.source_audit import LEAST_DOCUMENTS, TOP_TERMS, scaled_share, source_divergence
from ridgeline.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows):
    """The same report with Python's unbounded integers, one source pair at a time."""
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= LEAST_DOCUMENTS]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p = shares(own)
        others = {s: shares(c) for (other, s), c in counts.items() if other == lang and s != source}
        pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), s.encode()) for s, q in others.items()]
        q = shares(sum((c for (other, _), c in counts.items() if other == lang), Counter()))
        terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if own[t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:TOP_TERMS])):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return out


def assert_equals_plain(docs):
    rows = [(r.lang, r.source, r.text) for r in docs.select("lang", "source", "text").collect()]
    got = [tuple(r) for r in source_divergence(docs).collect()]
    assert sorted(got) == sorted(plain_divergence(rows))
    return got


def test_real_texts(spark, sf0001):
    assert len(assert_equals_plain(read_table(spark, sf0001, "documents"))) > 1000


def test_odd_rows(spark):
    rows = [("en", "a", "The the THE É é naïve_x-ray\x00end \x7f ok"), ("en", "a", None), ("en", "b", "the É x x x"), ("en", "b", "the É x x x"), ("en", None, "x the"),
            ("en", "", ""), ("fr", "a", "seul"), (None, "a", "the"), (None, None, "1234 !?"), ("", "b", "the"), ("", "b", "the the"), ("en", "c", "é " * 5000)]
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "lang string, source string, text string, item string, n long, value long")
    got = assert_equals_plain(docs)
    assert ("en", "", "pair") in {r[:3] for r in got} and not any(r[0] == "fr" for r in got)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


@pytest.mark.parametrize("total", [1, 7, 10**9 + 7, 9 * 10**14])
def test_shares_are_exact_beyond_64_bit_products(total):
    counts = [n for n in (1, 2, total // 3, total - 1, total) if 0 < n <= total]
    assert scaled_share(np.array(counts), np.array([total])).tolist() == [1 + 10**9 * n // total for n in counts]
