"""Numeric coercion, exact and approximate medians, modes and the null profile."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from retainly import config
from retainly.functions.text import parse_number
from retainly.operators import cleaning


def test_parse_number_accepts_only_plain_decimals(spark):
    texts = ["12", " 12 ", "+1.5", "-0.5", ".5", "3.", "1e3", "2E-2", "", " ", "#VALUE!",
             "NaN", "inf", "1d", "1,5", "1e", None, "\t7\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [12.0, 12.0, 1.5, -0.5, 0.5, 3.0, 1000.0, 0.02, None, None, None, None, None,
                   None, None, None, None, 7.0]


def _values_frame(spark, columns):
    n = max(len(v) for v in columns.values())
    rows = [tuple(columns[c][i] if i < len(columns[c]) else None for c in columns)
            for i in range(n)]
    schema = ", ".join(f"{c} double" for c in columns)
    return spark.createDataFrame(rows, schema)


def test_exact_median_even_odd_repeated_and_empty(spark):
    rnd = random.Random(3)
    big = [float(rnd.randint(0, 40)) for _ in range(2001)]
    cols = {"a": [1.0, 2.0, 3.0, 10.0, None], "b": [5.0, 5.0, 5.0, 1.0, 9.0],
            "c": big, "d": [None, None]}
    df = _values_frame(spark, cols)
    got = {r["column"]: r["fill"] for r in cleaning.exact_medians(df, list(cols)).collect()}
    assert got["a"] == 2.5
    assert got["b"] == 5.0
    assert got["c"] == statistics.median(big)
    assert got["d"] is None


def test_approx_median_within_rank_error(spark):
    rnd = random.Random(5)
    vals = [rnd.random() * 100 for _ in range(5000)]
    df = _values_frame(spark, {"x": vals, "y": [4.0] * 10})
    got = {r["column"]: r["fill"] for r in cleaning.approx_medians(df, ["x", "y"]).collect()}
    below = sum(v <= got["x"] for v in vals) / len(vals)
    above = sum(v >= got["x"] for v in vals) / len(vals)
    assert below >= 0.49 and above >= 0.49
    assert got["y"] == 4.0


def test_mode_ties_go_to_smallest_byte_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("Yes ",)], "g string")
    got = {r["column"]: r["fill"] for r in cleaning.modes(df, ["g"]).collect()}
    assert got == {"g": "a"}


def _snapshot_rows(spark):
    from .helpers import subscriber
    rows = [
        subscriber("f.csv", 2, "A", tenure="1", TotalCharges=" ", gender=None),
        subscriber("f.csv", 3, "B", tenure="2", TotalCharges="#VALUE!", gender="Female"),
        subscriber("f.csv", 4, "C", tenure="3", TotalCharges="100", gender="Female"),
        subscriber("f.csv", 5, "D", tenure=None, TotalCharges="NaN", gender="Male"),
        subscriber("f.csv", 6, "E", tenure="10", TotalCharges=None, Churn=None),
    ]
    df = spark.createDataFrame(rows, ", ".join(
        ["src_file string", "line_no bigint"]
        + [f"{c} string" for c in config.STANDARD_COLUMNS + [config.REMARK]]))
    return df.drop("src_file", "line_no").withColumn(config.SOURCE, F.lit("f"))


def test_clean_snapshot_and_null_profile(spark):
    snap = _snapshot_rows(spark)
    coerced = {r[config.KEY]: r for r in cleaning.coerce_numeric(snap).collect()}
    assert coerced["A"]["invalid_TotalCharges"] is True
    assert coerced["E"]["invalid_TotalCharges"] is False
    clean, fills = cleaning.clean_snapshot(snap)
    assert fills.medians["tenure"] == 2.5
    assert fills.medians["TotalCharges"] == 100.0
    assert fills.modes["gender"] == "Female"
    rows = {r[config.KEY]: r for r in clean.collect()}
    assert rows["D"]["tenure"] == 2.5 and rows["A"]["gender"] == "Female"
    assert rows["E"]["Churn"] is None
    profile = {r["column"]: r for r in cleaning.null_profile(snap, clean).collect()}
    assert profile["TotalCharges"]["missing_before"] == 4
    assert profile["TotalCharges"]["missing_after"] == 0
    assert profile["Churn"]["missing_after"] == 1 and not profile["Churn"]["filled"]
    assert profile["tenure"]["rows"] == 5
    assert all(not r["any_left"] for r in profile.values())


def test_median_table_matches_coerced_columns(spark):
    snap = _snapshot_rows(spark)
    table = {r["column"]: (r["missing"], r["fill"]) for r in
             cleaning.median_table(cleaning.coerce_numeric(snap, keep_others=True)).collect()}
    assert table["tenure"] == (1, 2.5)
    assert table["TotalCharges"] == (4, 100.0)


@pytest.mark.parametrize("approximate", [False, True])
def test_fit_fills_modes(spark, approximate):
    snap = _snapshot_rows(spark)
    fills = cleaning.fit_fills(cleaning.coerce_numeric(snap, keep_others=True), approximate)
    assert fills.modes["Contract"] == "Month-to-month"
    assert fills.missing["gender"] == 1


def test_fills_of_columns_with_very_many_values(spark):
    many = spark.range(250_001).select(
        F.col("id").cast("double").alias("x"),
        F.when(F.col("id") < 2, "often").otherwise(F.col("id").cast("string")).alias("g"))
    assert cleaning.exact_medians(many, ["x"]).collect()[0]["fill"] == 125_000.0
    assert cleaning.modes(many, ["g"]).collect()[0]["fill"] == "often"
