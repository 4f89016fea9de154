"""The ranked warning report and the summaries built on it.

Scores and snapshot rows are both one row per customer ID, so attaching attributes is a 1:1
equi-join on the key; the global rank uses range-partitioned positions, never a single-task
window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.ordering import global_row_number
from ..functions.text import is_blank, round_half_even
from . import scoring

ATTRIBUTES = ["tenure", "MonthlyCharges", "TotalCharges", "Contract", "InternetService",
              "PaymentMethod", "customerName", "gender", "phone", "email", "province", "city",
              "district", "address", "churnReason"]


def attach_attributes(scores: DataFrame, clean: DataFrame,
                      columns: list[str] | None = None) -> DataFrame:
    """Each score with its own customer's clean attributes (exact key match, nulls when none)."""
    columns = columns or ATTRIBUTES
    attrs = clean.select(config.KEY, *columns)
    return scores.join(attrs, config.KEY, "left")


def tiered(scores: DataFrame) -> DataFrame:
    """Each customer's score rounded to 4 decimals, and the tier of the unrounded one."""
    return scores.select(config.KEY, scoring.tier_of(F.col("churn_proba")).alias("risk_level"),
                         round_half_even(F.col("churn_proba"), 4).alias("churn_proba"))


def global_rank(scores: DataFrame) -> DataFrame:
    """Adds the 4-dp ``churn_proba`` and ``rank`` 1..n by it descending, ties by key."""
    rounded = scores.withColumnRenamed("churn_proba", "_p").withColumn(
        "churn_proba", round_half_even(F.col("_p"), 4))
    ranked = global_row_number(rounded, [F.col("churn_proba").desc(),
                                         F.col(config.KEY).asc()], name="rank")
    return ranked


def playbook_columns(tier: F.Column) -> dict[str, F.Column]:
    """Label, action count and action prefixes of a tier (unknown tiers use MEDIUM's)."""
    books = F.create_map(*[x for k, v in config.PLAYBOOKS.items()
                           for x in (F.lit(k), F.array(*[F.lit(a) for a in v]))])
    default = F.array(*[F.lit(a) for a in config.PLAYBOOKS[config.DEFAULT_PLAYBOOK_TIER]])
    actions = F.coalesce(F.try_element_at(books, tier), default)
    return {
        "risk_label": scoring.tier_label(tier),
        "n_actions": F.size(actions).cast("int"),
        "all_actions": actions,
        "report_actions": F.slice(actions, 1, 2),
        "plan_actions": F.slice(actions, 1, 4),
    }


def tier_playbook(report: DataFrame) -> DataFrame:
    cols = playbook_columns(F.col("risk_level"))
    return report.select(config.KEY, "risk_level", *[v.alias(k) for k, v in cols.items()])


def warning_report(scores: DataFrame, clean: DataFrame, weights: DataFrame,
                   as_of: dt.datetime | str, factors_model: str = "random_forest") -> DataFrame:
    """Ranked report: rank, rounded probability, tier from the unrounded score, label,
    strategy, run time, global risk factors, key attributes and a filled churn reason.
    ``as_of`` as text is read in the session time zone."""
    attached = attach_attributes(scores, clean)
    factors = scoring.global_risk_factors(weights).filter(F.col("model") == factors_model)
    ranked = global_rank(attached)
    tier = scoring.tier_of(F.col("_p"))
    codes = scoring.rule_reason_codes(F.col("churn_proba"), F.col("MonthlyCharges"),
                                      F.col("tenure"), F.col("Contract"),
                                      F.col("InternetService"), F.col("PaymentMethod"))
    rule_text = scoring.rule_reason_text(codes, F.col("MonthlyCharges"), F.col("tenure"))
    reason = F.when(is_blank(F.col("churnReason")), rule_text).otherwise(F.col("churnReason"))
    book = playbook_columns(tier)
    # The factors table has one row per tree model; joining it on a constant model name keeps
    # the plan an equi-join.
    out = ranked.withColumn("_m", F.lit(factors_model)).join(
        F.broadcast(factors.withColumnRenamed("model", "_m")), "_m", "left")
    return out.select(
        F.col("rank").cast("long").alias("rank"), config.KEY, "churn_proba",
        tier.alias("risk_level"), book["risk_label"].alias("risk_label"),
        F.array_join(book["report_actions"], "\n").alias("strategy"),
        (F.to_timestamp(F.lit(as_of)) if isinstance(as_of, str) else F.lit(as_of))
        .cast("timestamp").alias("report_time"), "top_risk_factors",
        *[c for c in ATTRIBUTES if c != "churnReason"], reason.alias("churnReason"),
    )


def top_risk(report: DataFrame, n: int = 20) -> DataFrame:
    """The n best-ranked rows overall (scope ALL) and within HIGH (scope HIGH)."""
    cols = ["rank", config.KEY, "churn_proba", "risk_level"]
    overall = report.orderBy("rank").limit(n).select(F.lit("ALL").alias("scope"), *cols)
    high = (report.filter(F.col("risk_level") == "HIGH").orderBy("rank").limit(n)
            .select(F.lit("HIGH").alias("scope"), *cols))
    return overall.unionByName(high)


def risk_summary(report: DataFrame, score: str = "churn_proba",
                 mean_name: str = "mean_proba") -> DataFrame:
    """Count, share and mean score per tier plus an ALL row; empty tiers give zeros."""
    per = report.groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"),
                                           F.sum(score).alias("_sum"))
    spark = report.sparkSession
    tiers = spark.createDataFrame([(t,) for t in config.TIERS], "risk_level string")
    tiered = tiers.join(per, "risk_level", "left")
    total = per.agg(F.sum("count").alias("count"), F.sum("_sum").alias("_sum")).select(
        F.lit("ALL").alias("risk_level"), "count", "_sum")
    both = tiered.unionByName(total).fillna(0, ["count"])
    whole = F.sum(F.when(F.col("risk_level") == "ALL", F.col("count"))).over(
        _all_rows())
    return both.select(
        "risk_level", F.col("count").cast("long").alias("count"),
        F.coalesce(F.try_divide(F.col("count").cast("double"), whole), F.lit(0.0)).alias("share"),
        F.coalesce(F.try_divide(F.col("_sum"), F.col("count")), F.lit(0.0)).alias(mean_name))


def _all_rows():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(0))


def histogram(values: DataFrame, groups: list[str], value: str, bins: int) -> DataFrame:
    """Equal-width bins over each group's own range (±0.5 when constant); the last bin also
    holds the maximum; empty bins are listed. Returns groups, bin, edge_lo, edge_hi, count, n,
    w."""
    v = values.filter(F.col(value).isNotNull())
    stats = v.groupBy(*groups).agg(F.min(value).alias("_lo0"), F.max(value).alias("_hi0"),
                                   F.count(F.lit(1)).alias("n"))
    same = F.col("_lo0") == F.col("_hi0")
    stats = stats.select(*groups, "n",
                         F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
                         F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # One statistics row per group: broadcast to bin every value without a shuffle of values.
    # Rounding can put a value on an edge into the bin beside it; the edges returned decide.
    near = F.least(F.floor((F.col(value) - F.col("lo")) / F.col("w")), F.lit(bins - 1))
    binned = v.join(F.broadcast(stats), groups).withColumn("near", near).withColumn(
        "bin", F.when(F.col(value) < F.col("lo") + F.col("near") * F.col("w"), F.col("near") - 1)
        .when((F.col("near") < bins - 1)
              & (F.col(value) >= F.col("lo") + (F.col("near") + 1) * F.col("w")), F.col("near") + 1)
        .otherwise(F.col("near"))
        .cast("int"))
    counts = binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*groups, "n", "lo", "w",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, groups + ["bin"], "left").select(
        *groups, F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("edge_lo"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("edge_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "n", "w")


def risk_histogram(report: DataFrame, bins: int = 20) -> DataFrame:
    h = histogram(report, ["risk_level"], "churn_proba", bins)
    return h.select("risk_level", "bin", "edge_lo", "edge_hi", "count")


def score_by_contract(attached: DataFrame) -> DataFrame:
    """Per contract: scored customers, mean unrounded score and tier counts."""
    tier = scoring.tier_of(F.col("churn_proba"))
    return attached.filter(F.col("Contract").isNotNull()).groupBy("Contract").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn_proba").alias("mean_proba"),
        F.count_if(tier == "HIGH").alias("high"), F.count_if(tier == "MEDIUM").alias("medium"),
        F.count_if(tier == "LOW").alias("low"))


def top_features(weights: DataFrame, model: str = "random_forest", n: int = 15) -> DataFrame:
    ranked = scoring.feature_importance(weights).filter(F.col("model") == model)
    return ranked.filter(F.col("rank") <= n).select("rank", "feature", "display_name",
                                                    "importance")


def top_risk_with_reasons(tiers: DataFrame, clean: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the highest ``tiered`` scores, with rule reason codes (computed whether
    or not the snapshot already holds a reason)."""
    best = [F.col("churn_proba").desc(), F.col(config.KEY).asc()]
    # Only the n rows that are left get numbered, in one task.
    top = tiers.orderBy(*best).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*best)).cast("long"))
    attrs = clean.select(config.KEY, "MonthlyCharges", "tenure", "Contract", "InternetService",
                         "PaymentMethod")
    joined = top.join(attrs, config.KEY, "left")
    codes = scoring.rule_reason_codes(F.col("churn_proba"), F.col("MonthlyCharges"),
                                      F.col("tenure"), F.col("Contract"),
                                      F.col("InternetService"), F.col("PaymentMethod"))
    return joined.select("rank", config.KEY, "churn_proba", "risk_level",
                         codes.alias("reason_codes"))

