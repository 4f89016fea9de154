"""Watching the retention process: drifting scores and inputs, lift, survival and plan coverage.

Each function reduces its input to counts first; what is ordered or compared afterwards has one row
for each distinct value, customer and file, or group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.ordering import ordered_positions
from ..functions.text import is_positive_label, parse_number, strip_ws
from . import cleaning, ingest, retention, scoring

TRACKED_TEXTS = ["Contract", "InternetService", "PaymentMethod"]


def _risk_steps(p: Column) -> Column:
    """How many tier bounds a score reaches; a riskier tier has more."""
    reached = [F.when(p >= bound, 1).otherwise(0) for _, bound in config.TIER_BOUNDS]
    return sum(reached[1:], reached[0])


def score_drift(predictions: DataFrame) -> DataFrame:
    """How each model's two latest scoring runs differ, customer by customer; a model with a single
    run gives no row."""
    runs = predictions.select("model", "run_ts").distinct()
    latest = runs.groupBy("model").agg(F.max("run_ts").alias("latest_run"))
    pairs = (runs.join(latest, "model").where("run_ts < latest_run")
             .groupBy("model", "latest_run").agg(F.max("run_ts").alias("previous_run")))
    both = (predictions.join(F.broadcast(pairs), "model")  # one row for each model
            .groupBy("model", "previous_run", "latest_run", config.KEY)
            .agg(F.max(F.when(F.col("run_ts") == F.col("previous_run"), F.col("churn_proba")))
                 .alias("before"),
                 F.max(F.when(F.col("run_ts") == F.col("latest_run"), F.col("churn_proba")))
                 .alias("after"))
            .where("before IS NOT NULL OR after IS NOT NULL"))
    change = F.col("after") - F.col("before")
    steps = _risk_steps(F.col("after")) - _risk_steps(F.col("before"))
    return both.groupBy("model", "previous_run", "latest_run").agg(
        F.count(change).alias("customers"),
        F.count_if(change.isNull()).alias("only_one_run"),
        F.avg(change).alias("mean_change"), F.avg(F.abs(change)).alias("mean_abs_change"),
        F.max(F.abs(change)).alias("max_abs_change"),
        F.count_if(change.isNotNull() & (steps > 0)).alias("tier_up"),
        F.count_if(change.isNotNull() & (steps < 0)).alias("tier_down"))


def reason_code_counts(tiers: DataFrame, clean: DataFrame) -> DataFrame:
    """How many customers of each tier and contract have each rule reason code.

    ``tiers`` has a rounded score and a tier for each customer. Customers are counted by their whole
    list of codes before these are taken apart, so what follows no longer grows with them.
    """
    facts = ["MonthlyCharges", "tenure", "Contract", "InternetService", "PaymentMethod"]
    joined = tiers.join(clean.select(config.KEY, *facts), config.KEY, "left")
    codes = scoring.rule_reason_codes(F.col("churn_proba"), *[F.col(c) for c in facts])
    lists = (joined.select("risk_level", "Contract", codes.alias("codes"))
             .groupBy("risk_level", "Contract", "codes").agg(F.count(F.lit(1)).alias("n")))
    group = ["risk_level", "Contract"]
    sized = lists.select("*", F.sum("n").over(Window.partitionBy(*group)).alias("group_n"),
                         F.sum("n").over(Window.partitionBy("risk_level")).alias("tier_n"))
    counts = (sized.select(*group, "n", "group_n", "tier_n",
                           F.explode("codes").alias("reason_code"))
              .groupBy(*group, "reason_code", "group_n", "tier_n")
              .agg(F.sum("n").alias("customers")))
    in_tier = F.sum("customers").over(Window.partitionBy("risk_level", "reason_code"))
    return counts.select(*group, "reason_code", "customers",
                         (F.col("customers") / F.col("group_n")).alias("share"),
                         (in_tier / F.col("tier_n")).alias("tier_share"))


def plan_coverage(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests, retries and answered targets for each day and status of the text service.

    ``targets`` has one row for each customer who should get a plan. A customer's first request over
    all days is no retry.
    """
    day = F.to_date("requested_at").alias("request_day")
    asked = responses.join(targets.select(config.KEY), config.KEY, "left_semi")
    usable = retention.usable_replies(asked).select("response_id").distinct().withColumn(
        "usable", F.lit(1))
    group = ["request_day", "status"]
    totals = (asked.select("response_id", config.KEY, day, "status")
              .join(usable, "response_id", "left")
              .groupBy(*group, config.KEY)
              .agg(F.count(F.lit(1)).alias("n"), F.max("usable").alias("usable"))
              .groupBy(*group)
              .agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("customers"),
                   F.count("usable").alias("answered"), F.lit(0).cast("long").alias("first")))
    firsts = (asked.groupBy(config.KEY)
              .agg(F.min(F.struct("requested_at", "response_id", "status")).alias("r"))
              .select("r.*").groupBy(day, "status").agg(F.count(F.lit(1)).alias("first")))
    zero = F.lit(0).cast("long")
    rows = totals.unionByName(firsts.select(
        *group, "first", *[zero.alias(c) for c in ("requests", "customers", "answered")]))
    summed = rows.groupBy(*group).agg(
        *[F.sum(c).alias(c) for c in ("requests", "first", "customers", "answered")])
    everyone = targets.agg(F.count(F.lit(1))).scalar()
    return summed.select(*group, "requests", (F.col("requests") - F.col("first")).alias("retries"),
                         "customers", "answered",
                         (F.col("answered") / everyone).alias("answered_share"))


def lift_by_decile(scored: DataFrame) -> DataFrame:
    """What share of each model's churners every tenth of its ranked customers holds.

    ``scored`` has one row for each model and customer, with ``churn_proba`` and ``label``.
    """
    ranked = ordered_positions(scored.select("model", config.KEY, "churn_proba", "label"), ["model"],
                               [F.col("churn_proba").desc(), F.col(config.KEY).asc_nulls_first()],
                               name="r")
    sizes = scored.groupBy("model").agg(F.count(F.lit(1)).alias("n"))
    tenths = (ranked.join(F.broadcast(sizes), "model")  # one row for each model
              .withColumn("decile", F.expr("CAST((10 * r + n - 1) DIV n AS INT)"))
              .groupBy("model", "decile", "n")
              .agg(F.count(F.lit(1)).alias("customers"),
                   F.count_if(F.col("label") == 1).alias("churners"),
                   F.avg("churn_proba").alias("mean_proba")))
    model = Window.partitionBy("model")
    churners = F.sum("churners").over(model)
    so_far = F.sum("churners").over(model.orderBy("decile"))
    rate = F.col("churners") / F.col("customers")
    return tenths.select("model", "decile", "customers", "churners", "mean_proba",
                         rate.alias("churn_rate"),
                         F.try_divide(rate, churners / F.col("n")).alias("lift"),
                         F.try_divide(so_far, churners).alias("captured"))


def survival_by_contract(labelled: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of each contract's customers still subscribed after each
    month of tenure."""
    months = (labelled.where("Contract IS NOT NULL AND tenure IS NOT NULL")
              .groupBy("Contract", "tenure")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("churned")))
    contract = Window.partitionBy("Contract")
    at_risk = months.withColumn("at_risk", F.sum("n").over(contract.orderBy(F.desc("tenure"))))
    stayed = F.product(1 - F.col("churned") / F.col("at_risk"))
    return at_risk.select("Contract", "tenure", "at_risk", "churned",
                          stayed.over(contract.orderBy("tenure")).alias("survival"))


def canonical_values(snap: DataFrame) -> DataFrame:
    """(column, value, canonical, rows): each text value and the commonest spelling among those that
    differ from it in letter case and outer white space alone."""
    counts = cleaning.value_counts(snap, config.TEXT_FEATURES)
    spellings = Window.partitionBy("column", F.lower(strip_ws(F.col("value"))))
    commonest = F.min(F.struct((-F.col("n")).alias("neg"), "value")).over(spellings)
    return counts.select("column", "value", commonest["value"].alias("canonical"),
                         F.col("n").alias("rows"))


def harmonized(snap: DataFrame, canonical: DataFrame) -> DataFrame:
    """The snapshot with every spelling replaced by its canonical value. Only rows that need a repair
    are carried through the joins by value."""
    repairs = canonical.where("value <> canonical").select("column", "value", "canonical")
    cells = snap.select(config.KEY, *config.TEXT_FEATURES).unpivot(
        [config.KEY], config.TEXT_FEATURES, "column", "value")
    fixes = cells.join(repairs, ["column", "value"]).groupBy(F.col(config.KEY).alias("_key")).agg(
        *[F.max(F.when(F.col("column") == c, F.col("canonical"))).alias(f"_{c}")
          for c in config.TEXT_FEATURES])
    return snap.join(fixes, snap[config.KEY].eqNullSafe(fixes["_key"]), "left").select(
        *[F.coalesce(F.col(f"_{c}"), F.col(c)).alias(c) if c in config.TEXT_FEATURES else F.col(c)
          for c in snap.columns])


def subscriber_history(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Which contract, services, charges and label each subscriber had from when to when.

    A customer has at most one row for each file once the first of each is taken, which Spark does
    before the shuffle, so the placeholder account stays as small as any other.
    """
    tracked = [*TRACKED_TEXTS, "MonthlyCharges", "label"]
    loaded = ingest.loaded_rows(files, rows, keep_copies=True, columns=[
        config.KEY, *TRACKED_TEXTS, "MonthlyCharges", config.LABEL])
    states = loaded.where(F.col(config.KEY).isNotNull()).select(
        config.KEY, "src_file", "line_no", *TRACKED_TEXTS,
        parse_number(F.col("MonthlyCharges")).alias("MonthlyCharges"),
        is_positive_label(F.col(config.LABEL)).cast("int").alias("label"))
    firsts = (states.groupBy(config.KEY, "src_file")
              .agg(F.min(F.struct("line_no", *tracked)).alias("r"))
              .select(config.KEY, "src_file", "r.*")
              .join(files.select("src_file", "exported_at"), "src_file"))
    in_time = Window.partitionBy(config.KEY).orderBy("exported_at", "src_file")
    state = F.struct(*[F.lower(strip_ws(F.col(c))).alias(c) for c in TRACKED_TEXTS],
                     "MonthlyCharges", "label")
    marked = firsts.withColumn("state", state).withColumn(
        "changed", F.when(F.col("state").eqNullSafe(F.lag("state").over(in_time)), 0).otherwise(1))
    versions = (marked.withColumn("version", F.sum("changed").over(in_time).cast("int"))
                .groupBy(config.KEY, "version")
                .agg(F.min(F.struct("exported_at", "src_file", *tracked)).alias("r"),
                     F.count(F.lit(1)).alias("extracts")))
    following = Window.partitionBy(config.KEY).orderBy("version")
    return versions.select(config.KEY, "version", F.col("r.exported_at").alias("valid_from"),
                           F.lead("r.exported_at").over(following).alias("valid_to"),
                           *[F.col("r")[c].alias(c) for c in tracked], "extracts")


def arrival_drift(snap: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How far the values of each feature in new records have moved from those in the snapshot.

    Numbers are compared by the largest gap between the two cumulative distributions, texts by half
    the summed differences of their shares.
    """
    def numbers_clean(df: DataFrame) -> DataFrame:
        return df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
                           if c in config.NUMERIC_FEATURES else F.col(c) for c in config.FEATURES])

    sides = {"old": numbers_clean(cleaning.coerce_numeric(snap, keep_others=True)),
             "new": numbers_clean(arrivals.dropDuplicates(["arrival_id"]))}
    missing = {side: df.agg(*[F.avg(F.col(c).isNull().cast("int")).alias(c)
                              for c in config.FEATURES])
               .unpivot([], config.FEATURES, "column", f"{side}_missing")
               for side, df in sides.items()}
    counts = {side: cleaning.value_counts(df, config.FEATURES).withColumnRenamed("n", side)
              for side, df in sides.items()}
    values = counts["old"].join(counts["new"], ["column", "value"], "full").fillna(0)
    totals = values.groupBy("column").agg(F.sum("old").alias("old_n"), F.sum("new").alias("new_n"))
    shares = values.join(F.broadcast(totals), "column").select(  # one row for each feature
        "column", "value", "new", F.try_divide("old", "old_n").alias("p"),
        F.try_divide("new", "new_n").alias("q"))
    number = F.col("column").isin(config.NUMERIC_FEATURES)
    texts = shares.where(~number).groupBy("column").agg(
        (F.sum(F.abs(F.col("p") - F.col("q"))) / 2).alias("distance"),
        F.when(F.count("p") > 0, F.sum(F.when(F.col("p") == 0, F.col("q")).otherwise(
            F.when(F.col("q").isNotNull(), 0.0)))).alias("unseen_share"))
    ordered = ordered_positions(
        values.where(number).withColumn("value", F.col("value").cast("double")), ["column"],
        [F.col("value").asc()], sum_cols=["old", "new"])
    numbers = ordered.join(F.broadcast(totals), "column").groupBy("column").agg(
        F.max(F.abs(F.try_divide("cum_old", "old_n") - F.try_divide("cum_new", "new_n")))
        .alias("distance"), F.lit(None).cast("double").alias("unseen_share"))
    return (missing["old"].join(missing["new"], "column")
            .join(texts.unionByName(numbers), "column", "left")
            .select(F.col("column").alias("feature"), F.col("old_missing").alias("baseline_missing"),
                    F.col("new_missing").alias("arrivals_missing"), "distance", "unseen_share"))
