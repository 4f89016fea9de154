"""Range-partitioned row numbers and running sums equal a plain window, hot groups included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retainly.functions import ordering
from retainly.functions.ordering import global_row_number, ordered_positions


def _frame(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])
        s = 5.0 if i < n // 3 else float(rnd.randint(0, 50))
        rows.append((i, g, s, rnd.randint(0, 9)))
    return spark.createDataFrame(rows, "id long, g string, s double, v long"), rows


def test_positions_and_running_sums_match_brute_force(spark):
    df, rows = _frame(spark)
    got = {r["id"]: (r["pos"], r["cum_v"]) for r in ordered_positions(
        df, ["g"], [F.col("s").desc(), F.col("id").asc()], sum_cols=["v"], partitions=7
    ).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        total = 0
        for pos, r in enumerate(members, 1):
            total += r[3]
            expected[r[0]] = (pos, total)
    assert got == expected


def test_next_values_cross_partitions(spark):
    df, rows = _frame(spark, n=600)
    ahead = ordered_positions(df, ["g"], [F.col("s").asc(), F.col("id").asc()], sum_cols=["v"],
                              partitions=9, peek=True)
    got = {r["id"]: r["next_v"] for r in ahead.collect()}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        assert [got[r[0]] for r in members] == [r[3] for r in members[1:]] + [None]


def test_global_row_number_is_a_permutation_in_order(spark):
    df, rows = _frame(spark, n=1000)
    ranked = global_row_number(df, [F.col("s").asc(), F.col("id").desc()], partitions=5)
    got = [r["id"] for r in ranked.orderBy("rank").collect()]
    assert got == [r[0] for r in sorted(rows, key=lambda r: (r[2], -r[0]))]
    ranks = sorted(r["rank"] for r in ranked.select("rank").collect())
    assert ranks == list(range(1, len(rows) + 1))


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, g string")
    assert ordered_positions(df, ["g"], [F.col("id").asc()]).count() == 0


def test_few_rows_take_few_tasks(spark, monkeypatch):
    df, rows = _frame(spark, n=900)
    order = [F.col("s").asc(), F.col("id").asc()]
    for size, ranges in ((1000, 1), (300, 3), (299, 4)):
        monkeypatch.setattr(ordering, "ROWS_PER_RANGE", size)
        assert ordering.range_count(df) == ranges
        ranked = ordered_positions(df, [], order, sum_cols=["v"], partitions=ranges)
        assert ranked.rdd.getNumPartitions() == ranges
        assert ranked.agg(F.max("cum_v")).first()[0] == sum(r[3] for r in rows)
