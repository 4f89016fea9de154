"""Model evaluation over scored rows: confusion counts, class-1 metrics, exact ROC AUC and curves.

Every function takes a frame with group columns (model, run, split, ...), a 0/1 ``label`` and a
``score`` and returns one result per group. Counting is plain aggregation; the exact AUC and the
curve need running sums over the distinct scores, done with range-partitioned positions rather
than a window that would put each model into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import ordered_positions, range_count
from ..session import stored


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, groups: Sequence[str], threshold: float = 0.5,
                     score: str = "score") -> DataFrame:
    """Per group: rows, tp, fp, fn, tn with prediction = score > threshold."""
    pred = F.col(score) > F.lit(threshold)
    pos = F.col("label") == 1
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    return (counts.withColumn("accuracy", _safe_div(tp + tn, F.col("rows")))
            .withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall"))))


def binary_metrics(scored: DataFrame, groups: Sequence[str], threshold: float = 0.5,
                   score: str = "score") -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 per group (0 for a zero denominator)."""
    m = metrics_from_counts(confusion_counts(scored, groups, threshold, score))
    return m.select(*groups, "rows", "accuracy", "precision", "recall", "f1")


def _score_counts(scored: DataFrame, groups: Sequence[str], score: str) -> DataFrame:
    return scored.groupBy(*groups, F.col(score).alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"))


def roc_auc(scored: DataFrame, groups: Sequence[str], score: str = "score") -> DataFrame:
    """Exact area under the ROC curve per group: the share of (positive, negative) pairs where
    the positive scores higher, ties counting half. Null when a class is absent."""
    counts = stored(_score_counts(scored, groups, score), "score-counts")
    run = ordered_positions(counts, groups, [F.col("score").asc()], name="_i", sum_cols=["neg"],
                            partitions=range_count(counts))
    below = F.col("cum_neg") - F.col("neg")
    return run.groupBy(*groups).agg(
        F.sum(F.col("pos") * (below + F.col("neg") * 0.5)).alias("_u"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"),
    ).select(*groups, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                             F.col("_u") / (F.col("_p") * F.col("_n"))).alias("auc"))


def roc_curve(scored: DataFrame, groups: Sequence[str], score: str = "score") -> DataFrame:
    """ROC points per group: one per distinct score (descending) with fp and tp counting rows at
    or above it; points inside an evenly stepped straight run are dropped (first and last stay),
    and (0, 0) with a null threshold is prepended as point 0."""
    groups = list(groups)
    counts = _score_counts(scored, groups, score)
    run = ordered_positions(counts, groups, [F.col("score").desc()], name="i",
                            sum_cols=["pos", "neg"], peek=True)
    sizes = counts.groupBy(*groups).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    # A point lies inside an evenly stepped run if the step after it equals the step to it.
    turns = (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg"))
    kept = (
        run.where((F.col("i") == 1) | F.col("next_pos").isNull() | turns)
        .join(F.broadcast(sizes), groups)
        .select(*groups, "i", F.col("score").alias("threshold"), F.col("cum_pos").alias("tp"),
                F.col("cum_neg").alias("fp"), "_P", "_N")
    )
    numbered = ordered_positions(kept, groups, [F.col("i").asc()], name="point")
    origin = sizes.select(*groups, F.lit(0).cast("long").alias("point"),
                          F.lit(None).cast("double").alias("threshold"),
                          F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
                          "_P", "_N")
    allpts = numbered.select(*groups, "point", "threshold", "tp", "fp", "_P", "_N").unionByName(
        origin)
    return allpts.select(*groups, F.col("point").cast("int").alias("point"), "threshold",
                         F.try_divide(F.col("fp").cast("double"), F.col("_N")).alias("fpr"),
                         F.try_divide(F.col("tp").cast("double"), F.col("_P")).alias("tpr"))


def confusion_matrix(scored: DataFrame, groups: Sequence[str], threshold: float = 0.5,
                     score: str = "score") -> DataFrame:
    """Four rows per group (actual × predicted) with zero-filled counts."""
    c = confusion_counts(scored, groups, threshold, score)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )
    return c.select(*groups, F.explode(cells).alias("c")).select(
        *groups, F.col("c.actual").cast("int").alias("actual"),
        F.col("c.predicted").cast("int").alias("predicted"),
        F.col("c.n").cast("long").alias("count"))


def classification_report(scored: DataFrame, groups: Sequence[str], threshold: float = 0.5,
                          score: str = "score") -> DataFrame:
    """Per class precision, recall, F1 and support; accuracy; macro and weighted averages."""
    c = confusion_counts(scored, groups, threshold, score)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    c = c.select(*groups, "rows", (tp + fn).alias("s1"), (tn + fp).alias("s0"),
                 p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
                 _safe_div(tp + tn, n).alias("acc"))
    c = (c.withColumn("f1_1", _safe_div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")))
         .withColumn("f1_0", _safe_div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))))

    def wavg(a, b):
        return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("rows"))

    def entry(name, p, r, f, s):
        return F.struct(F.lit(name).alias("entry"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    rows = F.array(
        entry("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        entry("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        entry("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("rows")),
        entry("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
              (F.col("f1_0") + F.col("f1_1")) / 2, F.col("rows")),
        entry("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f1_0", "f1_1"),
              F.col("rows")),
    )
    return c.select(*groups, F.explode(rows).alias("e")).select(*groups, "e.*")


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Models ordered by AUC then name (both descending); ``best`` on position 1. The input has
    one row per model, so a plain window is used."""
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("model").desc())
    ranked = metrics.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.withColumn("best", F.col("position") == 1)
