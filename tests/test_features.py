"""Encodings, the feature vector, new-record preprocessing and its SQL form."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from retainly import config
from retainly.operators import cleaning, features
from retainly.operators.features import Preprocessing, binary_code

from .test_cleaning import _snapshot_rows


def test_binary_codes_are_exact(spark):
    vals = ["Yes", "Male", "yes", "Yes ", "male", "No", "Female", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(binary_code(F.col("v"))).collect()] == \
        [1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def _prepared(spark, extra_contracts=()):
    snap = _snapshot_rows(spark)
    for i, contract in enumerate(extra_contracts):
        extra = snap.filter(F.col(config.KEY) == "C").withColumn(
            config.KEY, F.lit(f"X{i}")).withColumn("Contract", F.lit(contract))
        snap = snap.unionByName(extra)
    clean, prep = features.clean_and_fit(snap)
    return snap, clean, prep


def test_ordinal_codes_sorted_in_byte_order(spark):
    _, clean, prep = _prepared(spark, ["month-to-month", "Two year"])
    known = {(r["column"], r["value"]): r["code"] for r in prep.codes.collect()}
    assert {v: c for (f, v), c in known.items() if f == "Contract"} == {
        "Month-to-month": 0.0, "Two year": 1.0, "month-to-month": 2.0}
    assert {v: c for (f, v), c in known.items() if f == "InternetService"} == {"DSL": 0.0}
    codes = features.encode_ordinal(clean, prep).select("Contract").collect()
    assert {r[0] for r in codes} <= {0.0, 1.0, 2.0}


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 1.0), ("c", 2.0)], "customerID string, tenure double")
    prep = Preprocessing(cleaning.Fills({}, {}), None, {"tenure": 1.0}, {"tenure": math.sqrt(2 / 3)})
    got = [round(r[0], 4) for r in df.select(prep.scaled("tenure", F.col("tenure"))).collect()]
    assert got == [-1.2247, 0.0, 1.2247]


def test_fit_all_scaling_equals_filled_column_statistics(spark):
    snap, clean, prep = _prepared(spark)
    row = clean.agg(F.avg("TotalCharges").alias("m"), F.stddev_pop("TotalCharges").alias("s"),
                    F.avg("tenure").alias("mt"), F.stddev_pop("tenure").alias("st")).collect()[0]
    assert math.isclose(prep.means["TotalCharges"], row["m"], rel_tol=1e-12)
    assert math.isclose(prep.sds["TotalCharges"], row["s"] or 1.0, rel_tol=1e-9)
    assert math.isclose(prep.means["tenure"], row["mt"], rel_tol=1e-12)
    assert math.isclose(prep.sds["tenure"], row["st"], rel_tol=1e-9)


def test_vector_has_19_values_in_order(spark):
    _, clean, prep = _prepared(spark)
    vec = features.assemble_features(clean, prep).collect()
    assert all(len(r["features"]) == 19 for r in vec)
    assert all(v is not None for r in vec for v in r["features"])
    gender_pos = config.FEATURES.index("gender")
    by_key = {r[config.KEY]: r["features"] for r in vec}
    assert by_key["D"][gender_pos] == 1.0


def test_new_records_take_fills_and_unseen_codes_zero(spark):
    _, _, prep = _prepared(spark)
    arrivals = spark.createDataFrame(
        [(1, "N1", "Three year", None, None), (1, "N1", "Three year", None, None),
         (2, "N2", "Month-to-month", 5, 50.0)],
        "arrival_id long, customerID string, Contract string, tenure int, TotalCharges double")
    for c in config.FEATURES:
        if c not in arrivals.columns:
            arrivals = arrivals.withColumn(c, F.lit(None).cast(
                "double" if c in config.NUMERIC_FEATURES else "string"))
    out = {r["arrival_id"]: r["features"]
           for r in features.apply_preprocessing(arrivals, prep).collect()}
    assert len(out) == 2
    contract = config.FEATURES.index("Contract")
    assert out[1][contract] == 0.0
    tenure = config.FEATURES.index("tenure")
    expected = (prep.fills.medians["tenure"] - prep.means["tenure"]) / prep.sds["tenure"]
    assert math.isclose(out[1][tenure], expected, rel_tol=1e-12)


def test_a_saved_state_encodes_alike(spark, tmp_path):
    snap, _, prep = _prepared(spark, ["Two year"])
    coerced = cleaning.coerce_numeric(snap, keep_others=True)
    prep.save(str(tmp_path))
    loaded = Preprocessing.load(spark, str(tmp_path))
    encoded = [{r[config.KEY]: r["features"] for r in p.transform(coerced, [config.KEY]).collect()}
               for p in (prep, loaded)]
    assert encoded[0] == encoded[1] and loaded.feature_names == config.FEATURES


def test_a_feature_may_have_more_than_a_million_values(spark):
    n = 1_100_000
    counts = spark.range(n).select(F.lit("Contract").alias("column"),
                                   F.format_string("%08d", "id").alias("value"), F.lit(1).alias("n"))
    prep = Preprocessing(cleaning.Fills({}, {}), features.ordinal_codes(counts))
    rows = spark.createDataFrame([(f"{i:08d}",) for i in (0, 77, n - 1, n)], "Contract string")
    for c in config.ORDINAL_FEATURES:
        if c != "Contract":
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    found = {r["Contract"]: r["_code_Contract"] for r in prep.with_codes(rows).collect()}
    assert found == {"00000000": 0.0, "00000077": 77.0, f"{n - 1:08d}": n - 1.0, f"{n:08d}": None}


def test_features_and_label(spark):
    _, clean, _ = _prepared(spark)
    labelled = features.features_and_label(clean).collect()
    assert len(labelled) == 4
    assert {r["label"] for r in labelled} == {0.0}


def test_a_constant_column_is_only_centred(spark):
    row = {c: 1.0 if c in config.NUMERIC_FEATURES else "No" for c in config.FEATURES}
    row["MonthlyCharges"] = 70.35
    kinds = ", ".join(f"{c} {'double' if c in config.NUMERIC_FEATURES else 'string'}"
                      for c in config.FEATURES)
    df = spark.createDataFrame([tuple(row.values())] * 7043, kinds)
    assert features.fit_all(df).sds["MonthlyCharges"] == 1.0
