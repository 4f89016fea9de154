"""Near-duplicate components against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

from retainly.llm.minhash import near_duplicate_sets


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows, percent):
    sets = {i: _shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


def _found(spark, rows, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return {tuple(r) for r in near_duplicate_sets(docs, percent=percent).collect()}


def _edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        place = pick.randrange(len(words))
        words[place:place + pick.choice([0, 1, 1, 3])] = [str(pick.random())] * pick.choice([0, 1, 1])
    return " ".join(words)


def test_components_equal_those_of_all_pairs(spark):
    pick = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \t"), (903, "one two"), (904, "One  two"), (905, "x"),
            (906, "é a b c d e"), (907, "É a b c d e")]
    for group in range(6):
        words = [str(pick.randrange(10**6)) for _ in range(pick.choice([30, 90, 200]))]
        rows += [(100 * group + i, _edited(pick, words, pick.randrange(9))) for i in range(40)]
    for percent in (80, 85):
        assert _found(spark, rows, percent) == _expected(rows, percent)


def test_links_between_members_that_the_hub_is_not_linked_with(spark):
    pick = random.Random(6)
    words = [str(i) for i in range(120)]
    rows = [(i, _edited(pick, words, 1)) for i in range(30)]
    for k in range(5):  # chains that lead away from the common text
        far = words
        for i in range(6):
            far = _edited(pick, far, 2).split()
            rows.append((100 + 10 * k + i, " ".join(far)))
    assert _found(spark, rows, 85) == _expected(rows, 85)


def test_missing_and_repeated_ids(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text, 1), (7, text, 2), (7, text, 3), (None, None, 4)],
                                 "doc_id long, text string, set int")
    found = near_duplicate_sets(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 4, 7, False), (7, 4, 7, True), (7, 4, 7, True), (None, 0, None, True)], key=str)
    assert near_duplicate_sets(docs.limit(0)).count() == 0
