"""Phrases against counting them one by one. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from retainly.llm.phrases import filter_entries, filter_rows, mine_phrases, permuted


def _expected(rows, least, top, percent=80):
    counts, totals = {}, Counter()
    for _, lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i:i + n])] += 1
    out = set()
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= percent * a
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, l, r = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]],
                                  found[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, k, p.decode(), -a, l, r, totals[lang], -s)
                for k, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}
    return out


def test_phrases_equal_a_plain_count(spark):
    pick = random.Random(3)
    vocabulary = ["The", "cat", "sat", "über", "Über", "ÉTÉ", "a\x00b", "猫", "on,", "mat.", "x\ny", "no\x1fbreak"]
    rows = [(i, pick.choice(["en", "de", None]),
             pick.choice([" ", "  ", "\t"]).join(pick.choices(vocabulary, [9, 9, 5, 4, 3, 2, 2, 2, 2, 2, 2, 1],
                                                              k=pick.randrange(80))))
            for i in range(200)]
    rows += [(i, "en", "in the middle of nowhere") for i in range(20)] + [(1, "en", None), (2, "fr", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(4)
    for least, top in ((5, 1000), (12, 7)):
        found = {tuple(r) for r in mine_phrases(docs, least, top).collect()}
        assert found == _expected(rows, least, top)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_a_filter_gives_back_its_phrases():
    random_ids = np.random.default_rng(1).integers(0, 1 << 64, (500, 3), np.uint64)
    ids = np.concatenate([random_ids, random_ids[:100], random_ids[:7]])
    assert (permuted(permuted(ids)) == ids).all()
    for ranges in (1, 64, 1 << 16):
        back = Counter()
        for row in filter_rows(ids, ranges).to_pylist():
            keys, counts = filter_entries(row["range"], ranges, row["runs"], row["remainders"], row["counts"])
            back.update({tuple(k): int(n) for k, n in zip(permuted(keys).tolist(), counts, strict=True)})
        assert back == Counter(map(tuple, ids.tolist()))
