"""Jobs that evaluate stored model scores (the predictions table) per model and run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, scoring
from ..sources.tables import Tables

GROUPS = ["model", "run_ts"]


def _scored(spark: SparkSession, data_dir: str, split: str | None = "test") -> DataFrame:
    preds = Tables(spark, data_dir).predictions
    if split is not None:
        preds = preds.filter(F.col("split") == split)
    return scoring.distinct_predictions(preds).withColumnRenamed("churn_proba", "score")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.binary_metrics(_scored(spark, data_dir), GROUPS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_scored(spark, data_dir), GROUPS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(_scored(spark, data_dir), GROUPS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_scored(spark, data_dir), GROUPS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(_scored(spark, data_dir), GROUPS)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir)
    latest = scoring.latest_runs(scored)
    current = scored.join(F.broadcast(latest), GROUPS)
    metrics = evaluation.binary_metrics(current, GROUPS).join(
        evaluation.roc_auc(current, GROUPS), GROUPS)
    board = evaluation.leaderboard(metrics)
    return board.select("model", "run_ts", "accuracy", "precision", "recall", "f1", "auc",
                        "position", "best")


def metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir, split=None)
    groups = GROUPS + ["split"]
    m = evaluation.binary_metrics(scored, groups).select(*groups, "rows", "accuracy", "f1")
    return m.join(evaluation.roc_auc(scored, groups), groups)
