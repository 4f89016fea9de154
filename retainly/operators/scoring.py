"""Risk scoring: score sets, weights, tiers, the fixed logistic model, attributions and reasons.

All rules are column expressions evaluated row by row inside whole-stage code generation; model
weights are a 19-row table per model, read once into literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.text import decimal_text, is_blank, plain_number_text, round_half_even

# ---- score sets ------------------------------------------------------------------------------


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """Predictions with copies (same customer, model and run) counted once."""
    return predictions.dropDuplicates([config.KEY, "model", "run_ts"])


def latest_runs(predictions: DataFrame) -> DataFrame:
    """(model, run_ts) of each model's latest scoring run; one row per model."""
    return predictions.groupBy("model").agg(F.max("run_ts").alias("run_ts"))


def score_set(predictions: DataFrame, model: str = "random_forest") -> DataFrame:
    """One row per customer: the model's score from its latest run, with label and split."""
    chosen = predictions.filter(F.col("model") == model)
    latest = latest_runs(chosen)
    # Copies are identical in every column, so any aggregate of a copy group is the row itself.
    return (chosen.join(F.broadcast(latest), ["model", "run_ts"])
            .groupBy(config.KEY).agg(F.max("churn_proba").alias("churn_proba"),
                                     F.max("label").alias("label"),
                                     F.max("split").alias("split")))


# ---- weights and tiers -----------------------------------------------------------------------


def spend_weight(charge: Column) -> Column:
    w = F.lit(1.0)
    for bound, weight in reversed(config.SPEND_WEIGHTS):
        w = F.when(charge > F.lit(bound), F.lit(weight)).otherwise(w)
    return F.when(charge.isNull(), F.lit(1.0)).otherwise(w)


def reason_weight(reason: Column) -> Column:
    total = F.lit(1.0)
    for word, bonus in config.REASON_KEYWORDS:
        total = total + F.when(F.coalesce(reason.contains(word), F.lit(False)), F.lit(bonus)) \
            .otherwise(F.lit(0.0))
    return total


def composite_score(p: Column, charge: Column, reason: Column) -> Column:
    return F.least(p * spend_weight(charge) * reason_weight(reason), F.lit(1.0))


def tier_of(score: Column) -> Column:
    out = F.lit(config.TIERS[-1])
    for tier, bound in reversed(config.TIER_BOUNDS):
        out = F.when(score >= F.lit(bound), F.lit(tier)).otherwise(out)
    return out


def tier_label(tier: Column) -> Column:
    lookup = F.create_map(*[x for k, v in config.TIER_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, tier)


def risk_tier(scores: DataFrame, composite: bool = False) -> DataFrame:
    """Tier per scored customer from p, or from the composite score when asked and both the
    charge and the reason are present."""
    p = F.col("churn_proba")
    if composite:
        usable = F.col("MonthlyCharges").isNotNull() & F.col("churnReason").isNotNull()
        mw = F.when(usable, spend_weight(F.col("MonthlyCharges"))).otherwise(1.0)
        rw = F.when(usable, reason_weight(F.col("churnReason"))).otherwise(1.0)
        score = F.when(usable, F.least(p * mw * rw, F.lit(1.0))).otherwise(p)
    else:
        mw, rw, score = F.lit(1.0), F.lit(1.0), p
    return scores.select(config.KEY, score.alias("score"), tier_of(score).alias("risk_level"),
                         mw.alias("monthly_weight"), rw.alias("reason_weight"))


# ---- model weights ---------------------------------------------------------------------------


@dataclass
class FixedModel:
    """Per-position weights of one stored model (coefficients or importances)."""

    name: str
    features: list[str]
    display_names: list[str]
    coefficients: list[float | None]
    importances: list[float | None]
    intercept: float | None

    def coefficient_array(self) -> Column:
        return F.array(*[F.lit(float(c or 0.0)) for c in self.coefficients])

    def terms(self, features: Column) -> Column:
        """array<double> of c_i · x_i."""
        return F.zip_with(features, self.coefficient_array(), lambda x, c: x * c)

    def margin(self, features: Column) -> Column:
        """b + Σ c_i · x_i, summed from the intercept in position order. Written with
        higher-order functions, so the expression stays small wherever the optimizer copies it."""
        return F.aggregate(self.terms(features), F.lit(float(self.intercept or 0.0)),
                           lambda acc, t: acc + t)


def load_model_weights(weights: DataFrame, model: str) -> FixedModel:
    rows = (weights.filter(F.col("model") == model).dropDuplicates(["model", "position"])
            .orderBy("position").collect())
    if not rows:
        raise ValueError(f"no weights stored for model {model!r}")
    return FixedModel(
        model, [r["feature"] for r in rows], [r["display_name"] for r in rows],
        [r["coefficient"] for r in rows], [r["importance"] for r in rows],
        next((r["intercept"] for r in rows if r["intercept"] is not None), None))


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def predict_fixed(vectors: DataFrame, model: FixedModel, keys: list[str] | None = None
                  ) -> DataFrame:
    keys = keys or [config.KEY]
    p = sigmoid(model.margin(F.col("features")))
    return vectors.select(*keys, p.alias("churn_proba")).withColumn(
        "prediction", (F.col("churn_proba") > 0.5).cast("int"))


def occlusion_contributions(features: Column, model: FixedModel) -> Column:
    """array<double>: |p(x) − p(x with position i set to 0)| for each position."""
    m = model.margin(features)
    p = sigmoid(m)
    return F.transform(model.terms(features), lambda t: F.abs(p - sigmoid(m - t)))


def importance_contributions(features: Column, model: FixedModel) -> Column:
    weights = F.array(*[F.lit(float(w or 0.0)) for w in model.importances])
    return F.zip_with(features, weights, lambda x, w: w * (F.lit(1.0) + F.abs(x)))


def explode_contributions(vectors: DataFrame, contributions: Column, model: FixedModel
                          ) -> DataFrame:
    names = F.array(*[F.lit(f) for f in model.features])
    return vectors.select(config.KEY, F.posexplode_outer(contributions).alias("position", "contribution"),
                          names.alias("_names")).select(
        config.KEY, F.col("position").cast("int").alias("position"),
        F.element_at("_names", F.col("position") + 1).alias("feature"), "contribution")


def feature_importance(weights: DataFrame) -> DataFrame:
    """Per stored model and feature: importance (tree) or |coefficient| (logistic), ranked.
    The weights table has 19 rows per model, so the per-model window is small."""
    w = weights.dropDuplicates(["model", "position"]).withColumn(
        "imp", F.coalesce(F.col("importance"), F.abs(F.col("coefficient")))
    ).filter(F.col("imp").isNotNull())
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.col("imp").desc(),
                                                                  F.col("position").asc()))
    return w.select("model", rank.cast("int").alias("rank"), "feature", "display_name",
                    F.col("imp").alias("importance"))


def global_risk_factors(weights: DataFrame, top: int = config.GLOBAL_FACTORS) -> DataFrame:
    """Per tree model: display names of its top features joined by ' | '."""
    ranked = feature_importance(weights.filter(F.col("importance").isNotNull()))
    return ranked.filter(F.col("rank") <= top).groupBy("model").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "display_name"))),
                                 lambda s: s["display_name"]),
                     config.GLOBAL_FACTOR_SEPARATOR).alias("top_risk_factors"))


# ---- explanations ----------------------------------------------------------------------------


def _raw_text(name: str) -> Column:
    c = F.col(name)
    if name in config.NUMERIC_FEATURES:
        return plain_number_text(c.cast("double"))
    return c.cast("string")


def with_reasons(rows: DataFrame, model: FixedModel, top: int = config.TOP_REASONS
                 ) -> DataFrame:
    """Adds ``_p`` (probability of the fixed model) and ``reasons``: array<struct> of the top
    occlusion reasons (position, feature, display_name, contribution to 4 dp, raw_value,
    description), ordered by contribution descending, ties to the lower position. ``rows``
    holds ``features`` and the clean feature columns.

    The margin and the contributions are computed once in their own projections, and every
    expression is written with higher-order functions over 19-element arrays, so even where
    the optimizer copies an expression into a filter its size stays linear."""
    staged = rows.withColumn("_m", model.margin(F.col("features")))
    staged = staged.withColumn("_p", sigmoid(F.col("_m")))
    staged = staged.withColumn("_c", F.transform(
        model.terms(F.col("features")), lambda t: F.abs(F.col("_p") - sigmoid(F.col("_m") - t))))
    names = F.array(*[F.lit(f) for f in model.features])
    shown = F.array(*[F.lit(d) for d in model.display_names])
    raws = F.array(*[_raw_text(n) if n in rows.columns else F.lit(None).cast("string")
                     for n in model.features])
    staged = staged.withColumn("_raw", raws)

    def item(c, i):
        x = F.col("features")[i]
        disp = shown[i]
        raw = F.col("_raw")[i]
        fallback = F.concat(disp, F.when(x > 0, config.DESCRIPTION_HIGH)
                            .when(x < -0.5, config.DESCRIPTION_LOW)
                            .otherwise(config.DESCRIPTION_NORMAL))
        desc = F.when(raw.isNull(), fallback).otherwise(
            F.concat(disp, F.lit(config.DESCRIPTION_SEPARATOR), raw))
        return F.struct((-c).alias("k"), i.alias("position"), names[i].alias("feature"),
                        disp.alias("display_name"),
                        round_half_even(c, 4).alias("contribution"),
                        raw.alias("raw_value"), desc.alias("description"))

    ordered = F.slice(F.array_sort(F.transform(F.col("_c"), item)), 1, top)
    return staged.withColumn("reasons", F.transform(ordered, lambda s: s.dropFields("k"))) \
        .drop("_m", "_c", "_raw")


def summary_text(p: Column, reasons: Column) -> Column:
    firsts = F.slice(F.transform(reasons, lambda s: s["description"]), 1, 3)
    return F.concat(F.lit(config.SUMMARY_PREFIX), decimal_text(p * 100, 1),
                    F.lit(config.SUMMARY_MIDDLE), F.array_join(firsts, config.SUMMARY_JOIN),
                    F.lit(config.SUMMARY_END))


def explain(rows: DataFrame, model: FixedModel, keys: list[str] | None = None) -> DataFrame:
    """Per row: base probability (4 dp), the top reasons array and the summary sentence."""
    keys = keys or [config.KEY]
    ex = with_reasons(rows, model)
    return ex.select(*keys, round_half_even(F.col("_p"), 4).alias("base_proba"), "reasons",
                     summary_text(F.col("_p"), F.col("reasons")).alias("summary"), "_p")


# ---- rule reasons ----------------------------------------------------------------------------

def _whole(c: Column) -> Column:
    return F.rint(c).cast("long")


def rule_reason_codes(p4: Column, charge: Column, tenure: Column, contract: Column,
                      internet: Column, payment: Column) -> Column:
    """Up to four reason codes from six ordered rule groups, else ['default']."""
    groups = [
        F.when(charge > 80, "charge_high").when(charge > 60, "charge_mid"),
        F.when(tenure < 12, "tenure_short").when(tenure < 24, "tenure_mid"),
        F.when(contract == "Month-to-month", "monthly_contract")
        .when(contract == "One year", "annual_contract"),
        F.when(internet == "Fiber optic", "fiber").when(internet == "No", "no_internet"),
        F.when(payment == "Electronic check", "electronic_check")
        .when(payment == "Mailed check", "mailed_check"),
        F.when(p4 > 0.7, "very_likely"),
    ]
    fired = F.slice(F.array_compact(F.array(*groups)), 1, config.MAX_RULE_REASONS)
    return F.when(F.size(fired) > 0, fired).otherwise(F.array(F.lit("default")))


def rule_reason_text(codes: Column, charge: Column, tenure: Column) -> Column:
    """The reason phrases of the codes joined by '；', with whole-yuan charges and months."""
    m = _whole(charge).cast("string")
    t = _whole(tenure).cast("string")
    def phrase(code):
        out = F.lit(None).cast("string")
        for k, text in config.RULE_REASON_PHRASES.items():
            if "{m}" in text:
                pre, post = text.split("{m}")
                val = F.concat(F.lit(pre), m, F.lit(post))
            elif "{t}" in text:
                pre, post = text.split("{t}")
                val = F.concat(F.lit(pre), t, F.lit(post))
            else:
                val = F.lit(text)
            out = F.when(code == k, val).otherwise(out)
        return out

    return F.array_join(F.transform(codes, phrase), config.RULE_REASON_SEPARATOR)


def rule_reasons(scores: DataFrame) -> DataFrame:
    """Per scored customer (with clean attributes): codes, shown charge and months, and
    whether the rule text replaces a missing reason."""
    p4 = round_half_even(F.col("churn_proba"), 4)
    codes = rule_reason_codes(p4, F.col("MonthlyCharges"), F.col("tenure"), F.col("Contract"),
                              F.col("InternetService"), F.col("PaymentMethod"))
    charge_fired = F.exists(F.col("reason_codes"), lambda c: c.isin("charge_high", "charge_mid"))
    tenure_fired = F.exists(F.col("reason_codes"), lambda c: c.isin("tenure_short", "tenure_mid"))
    return scores.select(config.KEY, codes.alias("reason_codes"), "MonthlyCharges", "tenure",
                         "churnReason").select(
        config.KEY, "reason_codes",
        F.when(charge_fired, _whole(F.col("MonthlyCharges"))).alias("charge_shown"),
        F.when(tenure_fired, _whole(F.col("tenure"))).alias("tenure_shown"),
        is_blank(F.col("churnReason")).alias("applies"))


def observed_reason_codes(contract: Column, charge: Column, internet: Column, tech: Column,
                          security: Column, protection: Column) -> Column:
    has_net = F.coalesce(internet != "No", F.lit(False))
    rules = [
        F.when(contract == "Month-to-month", "contract_expiring"),
        F.when(charge > 80, "charge_too_high"),
        F.when(internet == "Fiber optic", "network_unstable"),
        F.when(tech == "No", "no_tech_support"),
        F.when((security == "No") & has_net, "no_security"),
        F.when((protection == "No") & has_net, "no_protection"),
    ]
    fired = F.slice(F.array_compact(F.array(*rules)), 1, config.MAX_OBSERVED_REASONS)
    return F.when(F.size(fired) > 0, fired).otherwise(F.array(F.lit("other")))


#: The features that observed reasons come from.
OBSERVED_COLUMNS = ["Contract", "MonthlyCharges", "InternetService", "TechSupport", "OnlineSecurity",
                    "DeviceProtection"]


def observed_reasons(labelled: DataFrame) -> DataFrame:
    codes = observed_reason_codes(*map(F.col, OBSERVED_COLUMNS))
    return labelled.select(config.KEY, "label", F.when(F.col("label") == 1.0, codes).otherwise(
        F.array().cast("array<string>")).alias("reason_codes"))
