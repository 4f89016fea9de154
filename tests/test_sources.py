"""CSV round trip, exported lists and the newest export of a kind, and dashboard feeds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from retainly import config
from retainly.sources import csv_io


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="retainly-test-")


def test_csv_round_trip_keeps_every_value(spark, scratch):
    values = [None, "", " ", "a,b", 'say "hi"', "line1\nline2", "中文，测试", "x" * 5000, "  pad  "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    path = os.path.join(scratch, "t")
    csv_io.write_csv(df, path)
    back = {r["i"]: r["v"] for r in csv_io.read_csv(spark, path, df.schema).collect()}
    assert back == dict(enumerate(values))


def _report(spark):
    rows = []
    for i in range(30):
        tier = "HIGH" if i < 10 else "MEDIUM" if i < 20 else "LOW"
        rows.append((i + 1, f"K{i:03d}", 0.9 - i * 0.02, tier, "[x]", "s", 1.0, 2.0, 3.0,
                     "One year", "DSL", "Mailed check", "r" * (i * 10)))
    return spark.createDataFrame(rows, "rank bigint, customerID string, churn_proba double, "
                                       "risk_level string, risk_label string, strategy string, "
                                       "tenure double, MonthlyCharges double, TotalCharges double, "
                                       "Contract string, InternetService string, "
                                       "PaymentMethod string, churnReason string")
