"""Ranked search against scoring every document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from retainly.llm import ranking

TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def _terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, queries, top):
    counts = [(doc, Counter(_terms(text))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, k, doc, -s) for k, (s, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_search_equals_scoring_all_documents(spark, monkeypatch):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["Über", "über", "ÉTÉ", "naïve", "x-y", "C3PO", "猫", "--"]
    shares = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(pick.choices(words, shares, k=pick.choice([0, 1, 5, 40, 400])))) for i in range(700)]
    docs += [(1000 + i, "w3 w4 w5") for i in range(90)] + [(2000, None), (2001, "!?"), (1000, "w3 w4 w5")]
    queries = [(i, " ".join(pick.choices(words, k=pick.choice([1, 3, 30])))) for i in range(25)]
    queries += [(30, "W3, w4; w5"), (31, None), (32, "unknown"), (33, "unknown w7 w7")]
    monkeypatch.setattr(ranking, "BLOCK_QUERIES", 12)
    monkeypatch.setattr(ranking, "_FIRST_READ", 4)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    items = spark.createDataFrame(queries, "item_id long, text string")
    for top in (1, 20):
        found = sorted(map(tuple, ranking.search(frame, items, top).collect()))
        assert found == _expected(docs, queries, top)
    assert ranking.search(frame.limit(0), items).count() == 0
    assert ranking.search(frame, items.limit(0)).count() == 0
