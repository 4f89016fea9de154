"""Global rank, the warning report, summaries, histograms and the playbook lookup."""

from __future__ import annotations

import datetime as dt

import pytest

from retainly import config
from retainly.operators import report


@pytest.fixture(scope="module")
def scores(spark):
    rows = [("c", 0.54996), ("a", 0.55), ("b", 0.55004), ("d", 0.1), ("e", 0.29999),
            ("f", 0.7), ("g", 0.7)]
    return spark.createDataFrame(rows, "customerID string, churn_proba double")


def test_global_rank_ties_by_key(scores):
    got = [(r["rank"], r["customerID"], r["churn_proba"]) for r in
           report.global_rank(scores).orderBy("rank").collect()]
    assert got == [(1, "f", 0.7), (2, "g", 0.7), (3, "a", 0.55), (4, "b", 0.55), (5, "c", 0.55),
                   (6, "e", 0.3), (7, "d", 0.1)]


def _clean(spark):
    cols = {c: None for c in report.ATTRIBUTES}
    rows = [dict(cols, customerID="a", MonthlyCharges=100.8, tenure=1.0, Contract="Month-to-month",
                 InternetService="Fiber optic", PaymentMethod="Electronic check"),
            dict(cols, customerID="b", churnReason="价格太高；服务差"),
            dict(cols, customerID="z", churnReason="x")]
    schema = "customerID string, " + ", ".join(
        f"{c} {'double' if c in ('tenure', 'MonthlyCharges', 'TotalCharges') else 'string'}"
        for c in report.ATTRIBUTES)
    return spark.createDataFrame([tuple(r[c] for c in ["customerID"] + report.ATTRIBUTES)
                                  for r in rows], schema)


def _weights(spark):
    rows = [("random_forest", i, f, f"显示{i}", (19 - i) / 190, None, None)
            for i, f in enumerate(config.FEATURES)]
    return spark.createDataFrame(rows, "model string, position int, feature string, "
                                       "display_name string, importance double, "
                                       "coefficient double, intercept double")


def test_warning_report(spark, scores):
    rep = report.warning_report(scores, _clean(spark), _weights(spark), dt.datetime(2024, 1, 31))
    got = {r["customerID"]: r for r in rep.collect()}
    assert len(got) == 7
    assert got["c"]["risk_level"] == "MEDIUM" and got["c"]["churn_proba"] == 0.55
    assert got["a"]["risk_level"] == "HIGH" and got["a"]["risk_label"] == "[高风险]"
    assert got["a"]["strategy"] == "\n".join(config.PLAYBOOKS["HIGH"][:2])
    assert got["a"]["churnReason"].startswith("月租费用偏高(¥101/月)；在网时间较短(1个月)")
    assert got["b"]["churnReason"] == "价格太高；服务差"
    assert got["d"]["churnReason"] == config.RULE_REASON_PHRASES["default"]
    assert got["d"]["top_risk_factors"] == "显示0 | 显示1 | 显示2 | 显示3 | 显示4"
    assert got["d"]["report_time"] == dt.datetime(2024, 1, 31)


def test_summary_histogram_and_playbook(spark, scores):
    rep = report.warning_report(scores, _clean(spark), _weights(spark), dt.datetime(2024, 1, 31))
    summary = {r["risk_level"]: r for r in report.risk_summary(rep).collect()}
    assert summary["ALL"]["count"] == 7
    assert sum(summary[t]["count"] for t in config.TIERS) == 7
    assert summary["HIGH"]["count"] == 4 and summary["LOW"]["count"] == 2
    hist = report.risk_histogram(rep).collect()
    per_tier = {}
    for r in hist:
        per_tier[r["risk_level"]] = per_tier.get(r["risk_level"], 0) + r["count"]
    assert per_tier == {t: summary[t]["count"] for t in config.TIERS if summary[t]["count"]}
    low = sorted((r for r in hist if r["risk_level"] == "LOW"), key=lambda r: r["bin"])
    assert len(low) == 20 and low[0]["edge_lo"] == 0.1 and low[-1]["count"] == 1
    book = {r["customerID"]: r for r in report.tier_playbook(rep).collect()}
    assert book["a"]["n_actions"] == 5 and book["a"]["plan_actions"] == config.PLAYBOOKS["HIGH"][:4]
    assert book["d"]["all_actions"] == config.PLAYBOOKS["LOW"]
    unknown = spark.createDataFrame([("q", "SEVERE")], "customerID string, risk_level string")
    row = report.tier_playbook(unknown).collect()[0]
    assert row["all_actions"] == config.PLAYBOOKS["MEDIUM"] and row["risk_label"] is None


def test_empty_tier_summary_has_zeros(spark):
    rep = spark.createDataFrame([("a", 0.9, "HIGH")], "customerID string, churn_proba double, risk_level string")
    summary = {r["risk_level"]: r for r in report.risk_summary(rep).collect()}
    assert summary["LOW"]["count"] == 0 and summary["LOW"]["mean_proba"] == 0.0
    assert summary["HIGH"]["share"] == 1.0


def test_histogram_last_bin_holds_maximum(spark):
    df = spark.createDataFrame([("x", float(v)) for v in range(0, 31)], "g string, v double")
    h = {r["bin"]: r["count"] for r in report.histogram(df, ["g"], "v", 30).collect()}
    assert h[29] == 2 and sum(h.values()) == 31


def test_top_risk_scopes(spark, scores):
    rep = report.warning_report(scores, _clean(spark), _weights(spark), dt.datetime(2024, 1, 31))
    top = report.top_risk(rep, 3).collect()
    assert [r["customerID"] for r in top if r["scope"] == "ALL"] == ["f", "g", "a"]
    assert all(r["risk_level"] == "HIGH" for r in top if r["scope"] == "HIGH")
    attached = report.attach_attributes(scores, _clean(spark))
    by_contract = report.score_by_contract(attached).collect()
    assert [(r["Contract"], r["customers"], r["high"]) for r in by_contract] == [("Month-to-month", 1, 1)]


def test_histogram_values_lie_within_their_edges(spark):
    values = [i / 400 for i in range(220, 401)]
    rows = spark.createDataFrame([("HIGH", v) for v in values], "risk_level string, churn_proba double")
    for b in report.risk_histogram(rows).collect():
        inside = [v for v in values if b["edge_lo"] <= v and (v < b["edge_hi"] or b["bin"] == 19)]
        assert b["count"] == len(inside)
