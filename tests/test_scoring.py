"""Weights, tiers, the fixed logistic model, attributions, explanations and rule reasons."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from retainly import config
from retainly.operators import scoring


def _one_col(spark, values, kind="double"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_spend_weight_bands(spark):
    df = _one_col(spark, [50.0, 50.01, 70.0, 70.01, 100.0, 100.01, None])
    got = [r[0] for r in df.select(scoring.spend_weight(F.col("v"))).collect()]
    assert got == [1.0, 1.1, 1.1, 1.2, 1.2, 1.3, 1.0]


def test_reason_weight_keywords_once(spark):
    df = _one_col(spark, ["", "月租费用中等偏高(¥70/月)", "流失概率极高，需立即挽留", None,
                          "月付合同月付合同"], "string")
    got = [round(r[0], 10) for r in df.select(scoring.reason_weight(F.col("v"))).collect()]
    assert got == [1.0, 1.0, 1.2, 1.0, 1.05]


def test_composite_examples(spark):
    df = spark.createDataFrame([(0.4, 80.0, "月付合同"), (0.9, 110.0, "")], "p double, m double, r string")
    got = [r[0] for r in df.select(scoring.composite_score(F.col("p"), F.col("m"), F.col("r"))).collect()]
    assert math.isclose(got[0], 0.504, rel_tol=1e-12) and got[1] == 1.0


def test_tier_bounds(spark):
    df = _one_col(spark, [0.2999, 0.30, 0.5499, 0.55, 0.0, 1.0])
    got = [r[0] for r in df.select(scoring.tier_of(F.col("v"))).collect()]
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW", "HIGH"]


def test_risk_tier_composite_only_with_both_inputs(spark):
    df = spark.createDataFrame([("a", 0.5, 110.0, "月付合同"), ("b", 0.5, None, "月付合同")],
                               "customerID string, churn_proba double, MonthlyCharges double, churnReason string")
    got = {r["customerID"]: r for r in scoring.risk_tier(df, composite=True).collect()}
    assert got["a"]["risk_level"] == "HIGH" and got["a"]["monthly_weight"] == 1.3
    assert got["b"]["risk_level"] == "MEDIUM" and got["b"]["reason_weight"] == 1.0


@pytest.fixture(scope="module")
def model():
    feats = config.FEATURES
    return scoring.FixedModel("logistic", feats, [f"名{i}" for i in range(19)],
                              [((-1) ** i) * (i + 1) / 40 for i in range(19)], [None] * 19, -0.5)


def test_occlusion_matches_brute_force(spark, model):
    vec = [0.5 * ((i % 5) - 2) for i in range(19)]
    df = spark.createDataFrame([("k", vec)], "customerID string, features array<double>")
    got = df.select(scoring.occlusion_contributions(F.col("features"), model)).collect()[0][0]

    def p(x):
        return 1 / (1 + math.exp(-(model.intercept + sum(c * v for c, v in zip(model.coefficients, x)))))

    for i in range(19):
        zeroed = list(vec)
        zeroed[i] = 0.0
        assert math.isclose(got[i], abs(p(vec) - p(zeroed)), rel_tol=1e-9, abs_tol=1e-15)
    assert got[2] == 0.0  # position 2 is already 0


def test_explanation_order_and_text(spark, model):
    vec = [1.0] * 19
    cols = {c: None for c in config.FEATURES}
    cols.update(tenure=3.0, MonthlyCharges=95.5, Contract="Month-to-month")
    schema = "customerID string, features array<double>, " + ", ".join(
        f"{c} {'double' if c in config.NUMERIC_FEATURES else 'string'}" for c in config.FEATURES)
    df = spark.createDataFrame([tuple(["k", vec] + [cols[c] for c in config.FEATURES])], schema)
    ex = scoring.explain(df, model).collect()[0]

    def p(x):
        return 1 / (1 + math.exp(-(model.intercept + sum(c * v for c, v in zip(model.coefficients, x)))))

    contrib = [abs(p(vec) - p([0.0 if j == i else v for j, v in enumerate(vec)])) for i in range(19)]
    expected = sorted(range(19), key=lambda i: (-contrib[i], i))[:5]
    positions = [r["position"] for r in ex["reasons"]]
    assert positions == expected
    assert [r["contribution"] for r in ex["reasons"]] == [round(contrib[i], 4) for i in expected]
    by_feature = {r["feature"]: r for r in ex["reasons"]}
    if "Contract" in by_feature:
        assert by_feature["Contract"]["description"] == "名14：Month-to-month"
    if "TotalCharges" in by_feature:
        assert by_feature["TotalCharges"]["description"] == "名18（偏高）"
    described = scoring.with_reasons(df, scoring.FixedModel(
        "one", config.FEATURES, [f"名{i}" for i in range(19)],
        [0.0] * 14 + [2.0] + [0.0] * 3 + [1.0], [None] * 19, 0.0)).collect()[0]["reasons"]
    texts = {r["feature"]: r["description"] for r in described}
    assert texts["Contract"] == "名14：Month-to-month"
    assert texts["TotalCharges"] == "名18（偏高）"
    assert ex["summary"].startswith("该客户流失概率为 ")
    assert ex["summary"].endswith("。") and "%，主要风险因素为：" in ex["summary"]


def test_rule_reasons_examples(spark):
    rows = [("a", 0.9481, 100.8, 1.0, "Month-to-month", "Fiber optic", "Electronic check", None),
            ("b", 0.9386, 19.7, 16.0, "Two year", "No", "Mailed check", " "),
            ("c", 0.2, 80.0, 30.0, "Two year", "DSL", "Bank transfer (automatic)", "x"),
            ("d", 0.2, 60.0, None, None, None, None, None),
            ("e", 0.2, 116.5, 40.0, None, None, None, None)]
    df = spark.createDataFrame(rows, "customerID string, churn_proba double, MonthlyCharges double, "
                                     "tenure double, Contract string, InternetService string, "
                                     "PaymentMethod string, churnReason string")
    got = {r["customerID"]: r for r in scoring.rule_reasons(df).collect()}
    assert got["a"]["reason_codes"] == ["charge_high", "tenure_short", "monthly_contract", "fiber"]
    assert got["b"]["reason_codes"] == ["tenure_mid", "no_internet", "mailed_check", "very_likely"]
    assert got["c"]["reason_codes"] == ["charge_mid"] and not got["c"]["applies"]
    assert got["d"]["reason_codes"] == ["default"] and got["d"]["charge_shown"] is None
    assert got["e"]["charge_shown"] == 116 and got["b"]["applies"]
    text = df.select(scoring.rule_reason_text(
        scoring.rule_reason_codes(F.col("churn_proba"), F.col("MonthlyCharges"), F.col("tenure"),
                                  F.col("Contract"), F.col("InternetService"),
                                  F.col("PaymentMethod")),
        F.col("MonthlyCharges"), F.col("tenure"))).collect()
    assert text[0][0] == ("月租费用偏高(¥101/月)；在网时间较短(1个月)，客户黏性不足；"
                          "月付合同，转换成本低，易流失；光纤用户对网络质量要求高")
    assert text[1][0] == ("在网时间(16个月)，仍处于流失高风险期；无网络服务，增值业务少；"
                          "邮寄支票支付，便捷性差；流失概率极高，需立即挽留")


def test_observed_reasons(spark):
    rows = [("a", 1.0, "Month-to-month", 90.0, "Fiber optic", "No", "No", "No"),
            ("b", 1.0, "Two year", 20.0, "No", "No internet service", "No", "No"),
            ("c", 0.0, "Month-to-month", 90.0, "DSL", "No", "No", "No")]
    df = spark.createDataFrame(rows, "customerID string, label double, Contract string, "
                                     "MonthlyCharges double, InternetService string, "
                                     "TechSupport string, OnlineSecurity string, "
                                     "DeviceProtection string")
    got = {r["customerID"]: r["reason_codes"] for r in scoring.observed_reasons(df).collect()}
    assert got == {"a": ["contract_expiring", "charge_too_high", "network_unstable"],
                   "b": ["other"], "c": []}


def test_feature_importance_and_factors(spark):
    rows = [("rf", i, f"f{i}", f"d{i}", w, None, None) for i, w in enumerate([0.1, 0.3, 0.3, 0.2, 0.05, 0.05])]
    rows += [("lr", i, f"f{i}", f"d{i}", None, c, 0.1) for i, c in enumerate([-2.0, 1.0, 0.5])]
    rows += [("none", 0, "f0", "d0", None, None, None)]
    w = spark.createDataFrame(rows, "model string, position int, feature string, display_name string, "
                                    "importance double, coefficient double, intercept double")
    ranks = {(r["model"], r["rank"]): r["feature"] for r in scoring.feature_importance(w).collect()}
    assert ranks[("rf", 1)] == "f1" and ranks[("rf", 2)] == "f2" and ranks[("lr", 1)] == "f0"
    assert not any(m == "none" for m, _ in ranks)
    factors = {r["model"]: r["top_risk_factors"] for r in scoring.global_risk_factors(w).collect()}
    assert factors == {"rf": "d1 | d2 | d3 | d0 | d4"}
