"""The whole retention run: raw extracts to snapshot, profiles, trained and compared models, the
ranked warning report, exported lists, retention plans and dashboard feeds.

Each step writes its output under one run folder, and later steps read it there. A run that was stopped
and is started again with the same folder repeats no finished step; only the small fitted values (fills,
scaling) are worked out again. The result lists every written output with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import cleaning, features, ingest, profiles, report, retention, scoring
from ..session import fresh_dir
from ..sources import csv_io, exports, feeds
from ..sources.tables import Tables
from . import model_jobs, report_jobs, retention_jobs
from .common import DEFAULT_AS_OF
from .steps import Steps, read_json


def churn_full_run(spark: SparkSession, data_dir: str, plan_targets: int = 10,
                   run_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    steps = Steps(spark, run_dir or fresh_dir(spark, "full-run"))

    steps.table("rejects", lambda: ingest.rejects(t.extract_files))
    snap = steps.table("snapshot", lambda: ingest.snapshot(t.extract_files, t.subscriber_rows))
    steps.table("source_counts", lambda: ingest.source_counts(t.extract_files, t.subscriber_rows))
    cleaned, fills = cleaning.clean_snapshot(snap)
    clean = steps.table("clean_snapshot", lambda: cleaned)
    steps.table("null_profile", lambda: cleaning.null_profile(snap, clean))
    labelled = features.features_and_label(clean)
    steps.table("churn_distribution", lambda: profiles.churn_distribution(labelled))
    steps.table("numeric_histograms", lambda: profiles.numeric_histograms(labelled))
    steps.table("churn_by_category", lambda: profiles.churn_by_category(labelled))
    steps.table("correlation_matrix", lambda: profiles.correlation_matrix(clean))

    steps.table("model_selection", lambda: model_jobs.train_and_select(spark, data_dir))

    as_of = report_jobs.as_of_ts(spark, DEFAULT_AS_OF)
    rep = steps.table("warning_report", lambda: report.warning_report(
        scoring.score_set(t.predictions).select(config.KEY, "churn_proba"), clean, t.model_weights,
        DEFAULT_AS_OF))
    steps.table("risk_summary", lambda: report.risk_summary(rep))
    steps.table("risk_histogram", lambda: report.risk_histogram(rep))

    def export_lists(path: str) -> None:
        exports.export_warning_list(rep, path, as_of, kind="full")
        exports.export_warning_list(rep, path, as_of, risk_filter="HIGH")

    steps.write("warning_lists", export_lists, exports.read_exports)

    def targets() -> DataFrame:
        prep = features.fit_preprocessing(clean, fills)
        model = scoring.load_model_weights(t.model_weights, "logistic")
        return retention_jobs.plan_targets(rep, clean, prep, model, plan_targets)

    chosen = steps.table("plan_targets", targets)
    steps.table("plan_requests", lambda: retention.plan_requests(chosen))
    plans = steps.table("retention_plans", lambda: retention.resolve_plans(
        chosen.withColumn("churnReason", F.col("churn_reason_summary")), t.plan_responses
    ).select("rank", config.KEY, "churn_proba", "risk_level", "churn_reason_summary",
             "plan_source", "response_id", F.col("plan").alias("ai_retention_plan"),
             "snap_reason", "Contract"))
    steps.write("warning_feed", lambda path: csv_io.write_json(feeds.warning_feed(rep), path), read_json)
    steps.write("plan_feed", lambda path: csv_io.write_json(feeds.plan_feed(plans), path), read_json)
    return steps.written()
