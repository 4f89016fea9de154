"""Jobs that train, cross-validate, tune, compare and store the churn classifiers.

Preprocessing is always fitted on the rows a model is fitted on (the training split, or the
training folds inside cross-validation); validation and test rows only ever pass through it.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.ordering import range_count
from ..operators import cleaning, evaluation, features, ingest, models, report, sampling, scoring
from ..session import fresh_dir, stored
from ..sources import csv_io
from ..sources.tables import Tables
from . import common

SPECS = [models.MODEL_SPECS[n] for n in config.MODEL_NAMES]


def modeling_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, coerced but unfilled snapshot rows with their split, stored."""
    t = Tables(spark, data_dir)
    snap = ingest.snapshot(t.extract_files, t.subscriber_rows, columns=config.MODEL_COLUMNS)
    labelled = features.features_and_label(cleaning.coerce_numeric(snap, keep_others=True))
    labelled = stored(labelled, "labelled")
    return stored(sampling.stratified_split(labelled, partitions=range_count(labelled)), "split")


def _split(data: DataFrame, name: str) -> DataFrame:
    return data.filter(F.col("split") == name).drop("split")


def _train(spark: SparkSession, data_dir: str, names: Sequence[str]
           ) -> tuple[list[models.FittedModel], dict[str, float]]:
    """The named models fitted on the training split, and their AUC on the test split."""
    data = modeling_data(spark, data_dir)
    fitted = models.fit_models(_split(data, "train"), [models.MODEL_SPECS[n] for n in names])
    scored = models.test_scores(fitted, _split(data, "test"))
    auc = {r["model"]: r["auc"] for r in evaluation.roc_auc(scored, ["model"]).collect()}
    return fitted, auc


def _importance_rows(spark: SparkSession, model: models.FittedModel, auc: float,
                     extra: dict[str, str] | None = None) -> DataFrame:
    """A row for each feature; a model without trees gives the size of its coefficients."""
    extra = extra or {}
    values = model.importances() or [abs(c) for c in model.core.coefficients.toArray().tolist()]
    rows = [(*extra.values(), i, f, float(v), float(auc))
            for i, (f, v) in enumerate(zip(config.FEATURES, values, strict=True))]
    schema = ", ".join([f"{k} string" for k in extra] + [
        "position int", "feature string", "importance double", "test_auc double"])
    return spark.createDataFrame(rows, schema)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    (model,), auc = _train(spark, data_dir, ["logistic"])
    rows = [(i, f, float(c), float(model.core.intercept), float(auc["logistic"])) for i, (f, c) in
            enumerate(zip(config.FEATURES, model.core.coefficients.toArray(), strict=True))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double, "
                                       "intercept double, test_auc double")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    (model,), auc = _train(spark, data_dir, ["random_forest"])
    return _importance_rows(spark, model, auc["random_forest"])


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    (model,), auc = _train(spark, data_dir, ["gbt"])
    return _importance_rows(spark, model, auc["gbt"])


def train_gbt_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    (deep, balanced), auc = _train(spark, data_dir, ["gbt_deep", "gbt_balanced"])
    return _importance_rows(spark, deep, auc["gbt_deep"], {"preset": deep.name}).unionByName(
        _importance_rows(spark, balanced, auc["gbt_balanced"], {"preset": balanced.name}))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold AUC and F1 of the five models, written and read back."""
    train = _split(modeling_data(spark, data_dir), "train")
    path = fresh_dir(spark, "cv-results")
    folds = stored(sampling.stratified_folds(train, partitions=range_count(train)), "folds")
    csv_io.write_parquet(models.cross_validate(folds, SPECS), path)
    return spark.read.parquet(path)


def compare_and_save(spark: SparkSession, data_dir: str) -> tuple[DataFrame, models.FittedModel, str]:
    """Fits, tests and cross-validates the five models and saves all. Returns their metrics, the model
    with the best AUC on the test split, and the folder."""
    data = modeling_data(spark, data_dir)
    train = _split(data, "train")
    fitted = models.fit_models(train, SPECS)
    out = fresh_dir(spark, "models")
    for model in fitted:
        model.save(spark, f"{out}/{model.name}")
    folds = stored(sampling.stratified_folds(train, partitions=range_count(train)), "folds")
    csv_io.write_parquet(models.cross_validate(folds, SPECS), f"{out}/cv_results")
    scored = models.test_scores(fitted, _split(data, "test")).persist(StorageLevel.MEMORY_AND_DISK)
    metrics = evaluation.binary_metrics(scored, ["model"]).join(
        evaluation.roc_auc(scored, ["model"]), "model").join(
        spark.read.parquet(f"{out}/cv_results"), "model", "left")
    auc = {r["model"]: -1.0 if r["auc"] is None else r["auc"]
           for r in metrics.select("model", "auc").collect()}
    best = max(fitted, key=lambda m: auc[m.name])  # of equal ones, the first in the usual order
    csv_io.write_parquet(_importance_rows(spark, best, auc[best.name]), f"{out}/feature_importance")
    metrics = metrics.select("model", "accuracy", "precision", "recall", "f1", "auc", "cv_auc_mean",
                             "cv_auc_std", "cv_f1_mean", "cv_f1_std",
                             (F.col("model") == best.name).alias("selected"))
    csv_io.write_parquet(metrics, f"{out}/metrics")
    scored.unpersist()
    return spark.read.parquet(f"{out}/metrics"), best, out


def train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics and cross-validation of the five models; the best by test AUC is flagged,
    every model is saved, and the winner's importances are written."""
    return compare_and_save(spark, data_dir)[0]


def trained_warning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers, labelled or not, ranked by the best of the models just trained."""
    _, best, out = compare_and_save(spark, data_dir)
    clean, _ = common.clean_snapshot(spark, data_dir, config.MODEL_COLUMNS)
    csv_io.write_parquet(rank_customers(best, clean), f"{out}/warning_report")
    return spark.read.parquet(f"{out}/warning_report")


def rank_customers(model: models.FittedModel, clean: DataFrame) -> DataFrame:
    """Rank, tier and main attributes of every row of the clean snapshot by a fitted model."""
    keep = [config.KEY, "tenure", "MonthlyCharges", "Contract"]
    ranked = report.global_rank(model.score(clean, keep).withColumnRenamed("score", "churn_proba"))
    return ranked.select(
        F.col("rank").cast("long").alias("rank"), config.KEY, F.lit(model.name).alias("model"),
        "churn_proba", scoring.tier_of(F.col("_p")).alias("risk_level"), *keep[1:])


def explain_trained_models(spark: SparkSession, data_dir: str,
                           names: Sequence[str] = ("logistic", "random_forest")) -> DataFrame:
    """The five strongest reasons for every customer's score, by each of the named models."""
    train = _split(modeling_data(spark, data_dir), "train")
    fitted = models.fit_models(train, [models.MODEL_SPECS[n] for n in names])
    clean, _ = common.clean_snapshot(spark, data_dir, config.MODEL_COLUMNS)
    out = None
    for model in fitted:
        part = models.explain(model, clean)
        out = part if out is None else out.unionByName(part)
    return out


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold (unshuffled, stratified) grid search of trees × depth × minimum split.

    A forest holds all smaller ones: its first trees, cut at a lower depth. So each fold needs one
    forest of the largest size for each leaf size. Minimum rows per leaf {1, 3} stand for the minimum
    split sizes {2, 5}."""
    train = _split(modeling_data(spark, data_dir), "train")
    folds = stored(sampling.block_folds(train, 3, range_count(train)), "folds")
    means, best = tune_forest(spark, folds, models.MODEL_SPECS["random_forest"],
                              sizes=(100, 200), depths=(6, 8, 10), splits={2: 1, 5: 3})
    (refit,) = models.fit_models(train, [best])
    refit.save(spark, fresh_dir(spark, "tuned-forest"))
    return means


def tune_forest(spark: SparkSession, folds: DataFrame, base: models.ModelSpec, sizes: Sequence[int],
                depths: Sequence[int], splits: dict[int, int]) -> tuple[DataFrame, models.ModelSpec]:
    """Mean fold AUC of every point of the grid, and the settings of the best one. ``splits`` has the
    minimum rows per leaf for each minimum split size."""
    work = fresh_dir(spark, "grid")
    points = [*itertools.product(sizes, depths)]

    def one(fold: int, split: int) -> DataFrame:
        spec = replace(base, trees=max(sizes), depth=max(depths), min_rows_per_leaf=splits[split])
        (model,) = models.fit_models(folds.filter(F.col("fold") != fold).drop("fold"), [spec])
        path = f"{work}/{fold}-{split}"
        model.core.save(path)
        held = model.prep.transform(folds.filter(F.col("fold") == fold), ["label"])
        scores = models.grid_scores(held, models.forest_trees(spark, path, max(depths)), points)
        return scores.select(F.lit(fold).alias("fold"), F.lit(split).alias("split"), "label",
                             F.posexplode("scores").alias("point", "score"))

    scored = None
    n = folds.agg(F.max("fold")).first()[0] + 1
    for part in models.in_parallel([lambda f=f, s=s: one(f, s) for f in range(n) for s in splits], 3):
        scored = part if scored is None else scored.unionByName(part)
    auc = evaluation.roc_auc(scored, ["fold", "split", "point"]).collect()
    mean = {(*points[p], s): sum(r["auc"] for r in auc if (r["point"], r["split"]) == (p, s)) / n
            for p in range(len(points)) for s in splits}
    size, depth, split = best = max(mean, key=lambda p: mean[p])  # the first of equal ones
    rows = [(*p, float(v), p == best) for p, v in mean.items()]
    return spark.createDataFrame(rows, "trees int, max_depth int, min_split int, mean_auc double, "
                                       "best boolean"), replace(
        base, trees=size, depth=depth, min_rows_per_leaf=splits[split])


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves each trained model with its preprocessing, reloads it and compares test scores."""
    data = modeling_data(spark, data_dir)
    fitted = models.fit_models(_split(data, "train"), SPECS)
    root = fresh_dir(spark, "roundtrip")
    return saved_and_loaded(spark, fitted, _split(data, "test"), root)


def saved_and_loaded(spark: SparkSession, fitted: Sequence[models.FittedModel], rows: DataFrame,
                     root: str) -> DataFrame:
    """How the scores of reloaded models differ from the original ones."""

    def compare(model: models.FittedModel) -> tuple:
        path = f"{root}/{model.name}"
        model.save(spark, path)
        loaded = models.FittedModel.load(spark, path)
        # Both get the values as they are in ``rows``, and both scores of a row stay in it.
        raw = rows.select(F.struct(*rows.columns).alias("_raw"), "*")
        a = model.score(raw, ["_raw"]).select("_raw.*", F.col("score").alias("_first"))
        stats = loaded.score(a, ["_first"]).agg(
            F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("_first") - F.col("score"))).alias("d")).first()
        return (model.name, int(stats["n"]), float(stats["d"] or 0.0),
                loaded.prep.feature_names == model.prep.feature_names)

    out = models.in_parallel([lambda m=m: compare(m) for m in fitted])
    return spark.createDataFrame(out, "model string, rows_scored bigint, max_abs_diff double, "
                                      "same_features boolean")
