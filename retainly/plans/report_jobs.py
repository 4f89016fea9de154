"""Jobs that score, rank, tier and explain customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import report, scoring
from ..sources import csv_io
from ..sources.exports import RUN_FORMAT
from ..sources.tables import Tables
from ..session import fresh_dir
from . import common


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_set(Tables(spark, data_dir).predictions).select(config.KEY,
                                                                         "churn_proba")


def build_report(spark: SparkSession, data_dir: str, as_of: str = common.DEFAULT_AS_OF,
                 prepared: common.Prepared | None = None) -> tuple[DataFrame, DataFrame]:
    """(warning report, clean snapshot); reuses ``prepared`` when given."""
    t = Tables(spark, data_dir)
    if prepared is not None:
        clean = prepared.clean
    else:
        clean, _ = common.clean_snapshot(spark, data_dir)
    rep = report.warning_report(_scores(spark, data_dir), clean, t.model_weights, as_of=as_of)
    return rep, clean


def as_of_ts(spark: SparkSession, as_of: str):
    return spark.sql(f"SELECT to_timestamp('{as_of}') AS t").collect()[0]["t"]


def warning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked report, written under its run time and read back."""
    rep, _ = build_report(spark, data_dir)
    run = as_of_ts(spark, common.DEFAULT_AS_OF).strftime(RUN_FORMAT)
    path = f"{fresh_dir(spark, 'warning-report')}/run_{run}"
    csv_io.write_parquet(rep, path)
    return spark.read.parquet(path)


def attach_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir)
    return report.attach_attributes(_scores(spark, data_dir), clean)


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.global_rank(_scores(spark, data_dir)).select(
        F.col("rank").cast("long").alias("rank"), config.KEY, "churn_proba")


def tier_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.tier_playbook(report.tiered(_scores(spark, data_dir)))


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_risk(report.global_rank(report.tiered(_scores(spark, data_dir))), 20)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_features(Tables(spark, data_dir).model_weights, "random_forest", 15)


def top_risk_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir)
    return report.top_risk_with_reasons(report.tiered(_scores(spark, data_dir)), clean, 20)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.risk_summary(report.tiered(_scores(spark, data_dir)))


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.risk_histogram(report.tiered(_scores(spark, data_dir)))


def score_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir)
    return report.score_by_contract(report.attach_attributes(_scores(spark, data_dir), clean))


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir)
    joined = report.attach_attributes(_scores(spark, data_dir), clean,
                                      ["MonthlyCharges", "churnReason"])
    mw = scoring.spend_weight(F.col("MonthlyCharges"))
    rw = scoring.reason_weight(F.col("churnReason"))
    return joined.select(config.KEY, F.col("churn_proba").alias("p"), mw.alias("monthly_weight"),
                         rw.alias("reason_weight"),
                         F.least(F.col("churn_proba") * mw * rw, F.lit(1.0)).alias("composite"))


def risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir)
    joined = report.attach_attributes(_scores(spark, data_dir), clean,
                                      ["MonthlyCharges", "churnReason"])
    return scoring.risk_tier(joined, composite=False)


def rule_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir)
    joined = report.attach_attributes(_scores(spark, data_dir), clean)
    return scoring.rule_reasons(joined)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.feature_importance(Tables(spark, data_dir).model_weights)


def global_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.global_risk_factors(Tables(spark, data_dir).model_weights)


# ---- fixed-model scoring and explanations ----------------------------------------------------


def _vectors(spark: SparkSession, data_dir: str):
    p = common.prepared(spark, data_dir)
    vec = p.prep.with_features(p.clean)
    return p, vec


def predict_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    p, vec = _vectors(spark, data_dir)
    model = scoring.load_model_weights(p.tables.model_weights, "logistic")
    return scoring.predict_fixed(vec, model)


def attribute_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    p, vec = _vectors(spark, data_dir)
    model = scoring.load_model_weights(p.tables.model_weights, "random_forest")
    return scoring.explode_contributions(
        vec, scoring.importance_contributions(F.col("features"), model), model)


def attribute_by_occlusion(spark: SparkSession, data_dir: str) -> DataFrame:
    p, vec = _vectors(spark, data_dir)
    model = scoring.load_model_weights(p.tables.model_weights, "logistic")
    return scoring.explode_contributions(
        vec, scoring.occlusion_contributions(F.col("features"), model), model)


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    p, vec = _vectors(spark, data_dir)
    model = scoring.load_model_weights(p.tables.model_weights, "logistic")
    ex = scoring.explain(vec, model)
    # The outer form avoids the inferred "size(reasons) > 0" filter, which Spark would push
    # below the projections by inlining the whole explanation; every array has five entries.
    return ex.select(config.KEY, "base_proba", "summary",
                     F.posexplode_outer("reasons").alias("i", "r")).select(
        config.KEY, (F.col("i") + 1).cast("int").alias("reason"), "r.feature", "r.display_name",
        "r.contribution", "r.raw_value", "r.description", "base_proba", "summary")


def _arrival_scores(spark: SparkSession, data_dir: str, as_of: str = common.DEFAULT_AS_OF):
    p = common.prepared(spark, data_dir)
    model = scoring.load_model_weights(p.tables.model_weights, "logistic")
    from ..streaming.scoring import score_records
    return score_records(p.tables.arrivals.dropDuplicates(["arrival_id"]), p.prep, model,
                         common.as_of_column(as_of))


def score_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """New records with score, tier and reasons; the table written also holds each record's full
    playbook and rule plan."""
    from ..streaming.scoring import RESULT_COLUMNS
    path = fresh_dir(spark, "scored-records")
    csv_io.write_parquet(_arrival_scores(spark, data_dir), path)
    return spark.read.parquet(path).select(*RESULT_COLUMNS)

