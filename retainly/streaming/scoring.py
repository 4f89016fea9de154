"""Scoring new subscriber records, as one stateless step used on batches and streams.

``score_records`` keeps no state: fills, scaling and model weights are literals, and codes come from a
fixed dictionary table, so the same function scores a batch table or a ``readStream`` source, and a
restarted stream recomputes exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..operators import scoring
from ..operators.features import Preprocessing
from ..operators.report import playbook_columns
from ..operators.retention import rule_plan

RESULT_COLUMNS = ["arrival_id", config.KEY, "churn_probability", "risk_level", "risk_label",
                  "churn_reasons", "report_time"]


def score_records(records: DataFrame, prep: Preprocessing, model: scoring.FixedModel,
                  report_time: Column) -> DataFrame:
    """Per record: probability from the fixed logistic model, tier, label, the five reason
    descriptions, report time, the tier's full playbook and a rule plan."""
    vec = prep.transform(records)
    scored = scoring.with_reasons(vec, model).withColumnRenamed("_p", "churn_probability") \
        .withColumnRenamed("reasons", "_reasons")
    tier = scoring.tier_of(F.col("churn_probability"))
    book = playbook_columns(tier)
    with_tier = scored.select(
        "*", tier.alias("risk_level"), book["risk_label"].alias("risk_label"),
        F.transform("_reasons", lambda r: r["description"]).alias("churn_reasons"),
        scoring.summary_text(F.col("churn_probability"), F.col("_reasons")).alias("summary"),
        report_time.cast("timestamp").alias("report_time"),
        book["all_actions"].alias("strategies"))
    plan_input = with_tier.withColumn("churn_proba", F.col("churn_probability")).withColumn(
        "churnReason", F.lit(None).cast("string"))
    for c in ("customerName", "phone"):
        if c not in plan_input.columns:
            plan_input = plan_input.withColumn(c, F.lit(None).cast("string"))
    return plan_input.select(*RESULT_COLUMNS, "strategies",
                             rule_plan(plan_input).alias("retention_plan"))
