"""Model invariants on a small labelled table with a planted signal.

The registered jobs train with the full settings (200 trees or rounds); these tests exercise
the same code with small tree counts so that they run in seconds.
"""

from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainly import config
from retainly.operators import evaluation
from retainly.plans import model_jobs

from . import helpers


@pytest.fixture(scope="module")
def labelled(spark):
    rnd = random.Random(42)
    rows = []
    for i in range(400):
        monthly = rnd.random() < 0.5
        tenure = rnd.randint(1, 72)
        charge = round(rnd.uniform(18, 118), 2)
        risk = 0.1 + (0.45 if monthly else 0) - tenure / 400
        label = 1.0 if rnd.random() < risk else 0.0
        values = {c: "No" for c in config.TEXT_FEATURES}
        values.update(Contract="Month-to-month" if monthly else "Two year",
                      gender=rnd.choice(["Male", "Female"]),
                      PaymentMethod=rnd.choice(["Electronic check", "Mailed check", None]),
                      SeniorCitizen=float(rnd.random() < 0.2), tenure=float(tenure),
                      MonthlyCharges=charge, TotalCharges=None if i % 37 == 0 else charge * tenure)
        rows.append(tuple([f"K{i:04d}", label] + [values[c] for c in config.FEATURES]))
    schema = "customerID string, label double, " + ", ".join(
        f"{c} {'double' if c in config.NUMERIC_FEATURES else 'string'}" for c in config.FEATURES)
    df = spark.createDataFrame(rows, schema)
    return df.filter(F.col("customerID") < "K0300"), df.filter(F.col("customerID") >= "K0300")


def _auc(scored):
    return evaluation.roc_auc(scored, []).first()["auc"]


def test_models_read_stored_rows_instead_of_merging_extracts_again(spark, tmp_path):
    rows = [helpers.subscriber("a.csv", i, f"K{i}", Churn="Yes" if i % 3 else "No") for i in range(30)]
    helpers.rows_frame(spark, rows).write.parquet(str(tmp_path / "subscriber_rows.parquet"))
    helpers.files_frame(spark, [("a.csv", "crm", 1, helpers.header(helpers.STANDARD_HEADER))]) \
        .write.parquet(str(tmp_path / "extract_files.parquet"))
    data = model_jobs.modeling_data(spark, str(tmp_path))
    assert data.count() == 30
    assert data.inputFiles() and not any("subscriber_rows" in f for f in data.inputFiles())
