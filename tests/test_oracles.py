"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from retainly.plans import evaluation_jobs as ev
from retainly.plans import evaluation_sql as evsql
from retainly.plans import report_jobs as rj
from retainly.plans import snapshot_jobs as sj
from retainly.plans import snapshot_sql as sq
from retainly.sources.tables import TABLES

CASES = {
    "churn_rate": (sj.churn_rate, sq.CHURN_RATE_SQL),
    "churn_rate_by_source": (sj.churn_rate_by_source, sq.CHURN_RATE_BY_SOURCE_SQL),
    "source_counts": (sj.source_counts, sq.SOURCE_COUNTS_SQL),
    "dedup_first": (sj.dedup_first, sq.DEDUP_FIRST_SQL),
    "scan_many": (sj.scan_many, sq.SCAN_MANY_SQL),
    "tag_source": (sj.tag_source, sq.TAG_SOURCE_SQL),
    "coerce_numeric": (sj.coerce_numeric, sq.COERCE_NUMERIC_SQL),
    "impute_median": (sj.impute_median, sq.IMPUTE_MEDIAN_SQL),
    "impute_mode": (sj.impute_mode, sq.IMPUTE_MODE_SQL),
    "spend_weight": (sj.spend_weight, sq.SPEND_WEIGHT_SQL),
    "reason_weight": (sj.reason_weight, sq.REASON_WEIGHT_SQL),
    "features_and_label": (sj.features_and_label, sq.FEATURES_AND_LABEL_SQL),
    "stratified_split": (sj.stratified_split, sq.STRATIFIED_SPLIT_SQL),
    "stratified_folds": (sj.stratified_folds, sq.STRATIFIED_FOLDS_SQL),
    "class_weights": (sj.class_weights, sq.CLASS_WEIGHTS_SQL),
    "churn_distribution": (sj.churn_distribution, sq.CHURN_DISTRIBUTION_SQL),
    "churn_by_category": (sj.churn_by_category, sq.CHURN_BY_CATEGORY_SQL),
    "correlation_matrix": (sj.correlation_matrix, sq.CORRELATION_MATRIX_SQL),
    "encode_binary": (sj.encode_binary, sq.ENCODE_BINARY_SQL),
    "mask_phone": (sj.mask_phone, sq.MASK_PHONE_SQL),
    "observed_reasons": (sj.observed_reasons, sq.OBSERVED_REASONS_SQL),
    "binary_metrics": (ev.binary_metrics, evsql.BINARY_METRICS_SQL),
    "confusion_matrix": (ev.confusion_matrix, evsql.CONFUSION_MATRIX_SQL),
    "roc_auc": (ev.roc_auc, evsql.ROC_AUC_SQL),
    "metrics_by_split": (ev.metrics_by_split, evsql.METRICS_BY_SPLIT_SQL),
    "feature_importance": (rj.feature_importance, evsql.FEATURE_IMPORTANCE_SQL),
    "top_features": (rj.top_features, evsql.TOP_FEATURES_SQL),
    "global_risk_factors": (rj.global_risk_factors, evsql.GLOBAL_RISK_FACTORS_SQL),
    "global_rank": (rj.global_rank, evsql.GLOBAL_RANK_SQL),
}


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('"
                    f"{os.path.join(small_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small_dir, duck, name):
    job, sql = CASES[name]
    df = job(spark, small_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    rel = duck.sql(sql)
    cols = rel.columns
    assert cols == df.columns
    exp = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (name, a, b)
            else:
                assert x == y, (name, a, b)
