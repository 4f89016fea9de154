"""Jobs that watch scores, incoming records, campaigns and plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import features, ingest, monitoring, report, retention, scoring
from ..session import fresh_dir
from ..sources import csv_io
from ..sources.tables import Tables
from . import common, report_jobs, retention_jobs


def _tiers(t: Tables) -> DataFrame:
    return report.tiered(scoring.score_set(t.predictions).select(config.KEY, "churn_proba"))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which models' scores or tiers moved between their two latest runs."""
    return monitoring.score_drift(Tables(spark, data_dir).predictions)


def reason_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which reasons dominate each risk tier and contract."""
    clean, _ = common.clean_snapshot(spark, data_dir)
    return monitoring.reason_code_counts(_tiers(Tables(spark, data_dir)), clean)


def plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of HIGH-tier customers the text service answered, by day and status."""
    t = Tables(spark, data_dir)
    return monitoring.plan_coverage(_tiers(t).where("risk_level = 'HIGH'"), t.plan_responses)


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far down the ranked list a retention campaign should go, for each model."""
    test = Tables(spark, data_dir).predictions.where("split = 'test'")
    latest = F.broadcast(scoring.latest_runs(test))  # one row for each model
    return monitoring.lift_by_decile(
        scoring.distinct_predictions(test.join(latest, ["model", "run_ts"])))


def survival_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """When customers of each contract type leave."""
    clean, _ = common.clean_snapshot(spark, data_dir)
    return monitoring.survival_by_contract(features.features_and_label(clean))


def harmonize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of the text features with its canonical one; the repaired snapshot is written
    beside this table."""
    snap = common.snapshot(spark, data_dir)
    out = fresh_dir(spark, "harmonized")
    csv_io.write_parquet(monitoring.canonical_values(snap), f"{out}/spellings")
    spellings = spark.read.parquet(f"{out}/spellings")
    csv_io.write_parquet(monitoring.harmonized(snap, spellings), f"{out}/snapshot")
    return spellings


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each subscriber had from when to when, from successive extracts."""
    t = Tables(spark, data_dir)
    return monitoring.subscriber_history(t.extract_files, t.subscriber_rows)


def arrival_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features of new records have moved away from the snapshot."""
    t = Tables(spark, data_dir)
    return monitoring.arrival_drift(ingest.snapshot(t.extract_files, t.subscriber_rows), t.arrivals)


def all_tier_retention_plans(spark: SparkSession, data_dir: str,
                             tiers: Sequence[str] = config.TIERS) -> DataFrame:
    """One plan for every customer of the given tiers: the service's reply, else a rule plan. The
    requests are written beside the plans."""
    p = common.prepared(spark, data_dir)
    ranked, _ = report_jobs.build_report(spark, data_dir, prepared=p)
    model = scoring.load_model_weights(p.tables.model_weights, "logistic")
    out = fresh_dir(spark, "all-tier-plans")
    csv_io.write_parquet(retention_jobs.plan_targets(ranked, p.clean, p.prep, model, None, tiers),
                         f"{out}/targets")
    targets = spark.read.parquet(f"{out}/targets")
    csv_io.write_parquet(retention.plan_requests(targets), f"{out}/requests")
    responses = p.tables.plan_responses
    with_text = retention.usable_replies(responses).where(
        retention.clean_completion(F.col("content")) != "").select("response_id")
    plans = retention.resolve_plans(
        targets.withColumn("churnReason", F.col("churn_reason_summary")),
        responses.join(with_text, "response_id", "left_semi"))
    csv_io.write_parquet(plans.select("rank", config.KEY, "churn_proba", "risk_level",
                                      "plan_source", "response_id", "plan"), f"{out}/plans")
    return spark.read.parquet(f"{out}/plans")
