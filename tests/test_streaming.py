"""The arrival stream equals batch scoring, across a stop and a restart, without duplicates."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retainly import config
from retainly.operators import scoring
from retainly.operators.cleaning import Fills
from retainly.operators.features import Preprocessing
from retainly.streaming import jobs
from retainly.streaming.scoring import RESULT_COLUMNS, score_records

SCHEMA = ("arrival_id long, arrived_at timestamp, customerID string, " + ", ".join(
    f"{c} {'double' if c in ('MonthlyCharges', 'TotalCharges') else 'int' if c in ('SeniorCitizen', 'tenure') else 'string'}"
    for c in config.FEATURES) + ", customerName string, phone string")


def _arrivals(spark, n=60):
    rows = []
    for i in range(n):
        values = {c: None for c in config.FEATURES}
        values.update(gender="Male" if i % 2 else "Female", tenure=None if i % 7 == 0 else i,
                      Contract="Three year" if i % 11 == 0 else "Month-to-month",
                      MonthlyCharges=20.0 + i, SeniorCitizen=i % 2)
        rows.append(tuple([i, None, f"C{i:03d}"] + [values[c] for c in config.FEATURES]
                          + [None, None]))
    df = spark.createDataFrame(rows, SCHEMA).withColumn(
        "arrived_at", F.expr("timestamp'2024-01-01 00:00:00' + make_interval(0,0,0,0, arrival_id, 0, 0)"))
    return df.unionByName(df.filter("arrival_id % 10 = 0"))  # copies delivered twice


@pytest.fixture(scope="module")
def fitted(spark):
    values = ["Month-to-month", "No", "One year", "Two year"]
    codes = spark.createDataFrame([(c, v, float(i)) for c in config.ORDINAL_FEATURES
                                   for i, v in enumerate(values)],
                                  "column string, value string, code double")
    prep = Preprocessing(
        Fills({"SeniorCitizen": 0.0, "tenure": 12.0, "MonthlyCharges": 50.0, "TotalCharges": 100.0},
              {c: "No" for c in config.TEXT_FEATURES}),
        codes,
        {"tenure": 20.0, "MonthlyCharges": 60.0, "TotalCharges": 1000.0},
        {"tenure": 10.0, "MonthlyCharges": 20.0, "TotalCharges": 500.0})
    model = scoring.FixedModel("logistic", config.FEATURES, [f"名{i}" for i in range(19)],
                               [((-1) ** i) * (i + 1) / 40 for i in range(19)], [None] * 19, -0.5)
    return prep, model


def test_stream_equals_batch_after_restart(spark, fitted):
    prep, model = fitted
    arrivals = _arrivals(spark)
    work = tempfile.mkdtemp(prefix="retainly-stream-")
    source = os.path.join(work, "source")
    ordered = arrivals.orderBy("arrived_at")
    ordered.filter("arrival_id < 30").coalesce(1).write.parquet(os.path.join(source, "part1"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    q = jobs.start_scoring(spark, os.path.join(source, "*"), arrivals.schema, out, ckpt, prep,
                           model, "2024-01-31 00:00:00", files_per_batch=1)
    q.awaitTermination()
    ordered.filter("arrival_id >= 30").coalesce(1).write.parquet(os.path.join(source, "part2"))
    q = jobs.start_scoring(spark, os.path.join(source, "*"), arrivals.schema, out, ckpt, prep,
                           model, "2024-01-31 00:00:00", files_per_batch=1)
    q.awaitTermination()
    streamed = spark.read.parquet(out).select(*RESULT_COLUMNS)
    batch = score_records(arrivals.dropDuplicates(["arrival_id"]), prep, model,
                          F.to_timestamp(F.lit("2024-01-31 00:00:00"))).select(*RESULT_COLUMNS)
    assert streamed.count() == 60
    assert glob.glob(f"{ckpt}/state/**/*.zip", recursive=True)  # RocksDB's form of a checkpoint
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_tier_summary_stream(spark, fitted):
    prep, model = fitted
    arrivals = _arrivals(spark)
    work = tempfile.mkdtemp(prefix="retainly-stream-")
    source = os.path.join(work, "source")
    arrivals.coalesce(2).write.parquet(source)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    jobs.start_tier_summary(spark, source, arrivals.schema, out, ckpt, prep, model,
                            "2024-01-31 00:00:00", files_per_batch=1).awaitTermination()
    got = {r["risk_level"]: r for r in jobs.tier_summary(spark.read.parquet(out)).collect()}
    batch = score_records(arrivals.dropDuplicates(["arrival_id"]), prep, model, F.current_timestamp())
    assert got["ALL"]["count"] == 60
    for tier in config.TIERS:
        n = batch.filter(F.col("risk_level") == tier).count()
        assert got[tier]["count"] == n
    assert abs(sum(got[t]["share"] for t in config.TIERS) - 1.0) < 1e-12
