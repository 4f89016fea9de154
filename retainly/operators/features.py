"""Feature encoding: label, two-valued, ordinal and scaled features and the 19-value vector.

The fitted state is a handful of statistics (fill values, means and deviations), which become plain
column expressions, and a dictionary of the ordinal features' values and codes. The dictionary is a
written table that rows are joined with by value, so a feature may have any number of values; Spark
broadcasts it while it is small. Batches and streams are encoded alike.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.ordering import ordered_positions, range_count
from ..functions.text import is_positive_label
from ..session import stored
from . import cleaning
from .cleaning import Fills, clean_snapshot, coerce_numeric


def _features_of(rows: DataFrame) -> list[str]:
    return [c for c in config.FEATURES if c in rows.columns]


def features_and_label(clean: DataFrame) -> DataFrame:
    """Labelled rows only: key, 0/1 label and the clean features (19, or those at hand) in standard order."""
    return clean.filter(F.col(config.LABEL).isNotNull()).select(
        config.KEY,
        F.when(is_positive_label(F.col(config.LABEL)), 1.0).otherwise(0.0).alias("label"),
        *_features_of(clean),
    )


def binary_code(c: Column) -> Column:
    """1.0 for exactly 'Yes' or 'Male', else 0.0 (null included)."""
    return F.when(c.isin("Yes", "Male"), 1.0).otherwise(0.0)


def ordinal_codes(counts: DataFrame) -> DataFrame:
    """(column, value, code) of the ordinal features in a table of value counts: each value's place
    among all values of its column in byte order, from 0. Written, so later jobs read it."""
    pairs = counts.filter(F.col("column").isin(config.ORDINAL_FEATURES)).select("column", "value")
    placed = ordered_positions(pairs, ["column"], [F.col("value").asc()], name="place",
                               partitions=range_count(pairs))
    return stored(placed.select("column", "value", (F.col("place") - 1).cast("double").alias("code")),
                  "ordinal-codes")


def fit_scaling(clean: DataFrame) -> tuple[dict, dict]:
    """Mean and population deviation (0 replaced by 1) of each scaled feature."""
    row = clean.agg(*[F.avg(c).alias(f"m_{c}") for c in config.SCALED_FEATURES],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in config.SCALED_FEATURES]).collect()[0]
    means = {c: row[f"m_{c}"] for c in config.SCALED_FEATURES}
    sds = {c: (1.0 if not row[f"s_{c}"] else row[f"s_{c}"]) for c in config.SCALED_FEATURES}
    return means, sds


@dataclass
class Preprocessing:
    """Fitted preprocessing: fills, ordinal codes and scaling, in the standard feature order."""

    fills: Fills
    codes: DataFrame | None = None
    means: dict[str, float | None] = field(default_factory=dict)
    sds: dict[str, float] = field(default_factory=dict)
    feature_names: list[str] = field(default_factory=lambda: list(config.FEATURES))

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Adds ``_code_<feature>`` for each ordinal feature; null for a null or unknown value."""
        for c in config.ORDINAL_FEATURES:
            known = self.codes.filter(F.col("column") == c).select(
                F.col("value").alias("_value"), F.col("code").alias(f"_code_{c}"))
            df = df.join(known, F.col(c) == F.col("_value"), "left").drop("_value")
        return df

    def scaled(self, name: str, c: Column) -> Column:
        mean = self.means.get(name)
        if mean is None:
            return F.lit(None).cast("double")
        return (c.cast("double") - F.lit(mean)) / F.lit(self.sds[name])

    def encoded(self, name: str, c: Column) -> Column:
        if name in config.BINARY_FEATURES:
            return binary_code(c)
        if name in config.ORDINAL_FEATURES:
            return F.col(f"_code_{name}")
        if name in config.SCALED_FEATURES:
            return self.scaled(name, c)
        return c.cast("double")

    def with_features(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``keep`` (all columns, if none are named) of already-filled rows and ``features``, their 19
        encoded values as array<double>. Unknown values and features without any value are 0."""
        values = [F.coalesce(self.encoded(c, F.col(c)), F.lit(0.0)) for c in self.feature_names]
        return self.with_codes(df).select(*(keep or df.columns), F.array(*values).alias("features"))

    def fill(self, df: DataFrame) -> DataFrame:
        return self.fills.apply(df)

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Fill raw-typed records and add ``features`` (array<double>)."""
        return self.with_features(self.fill(df), keep)

    def save(self, path: str) -> None:
        """Writes the statistics as one line of JSON and the dictionary as a table."""
        state = json.dumps({"fills": self.fills.to_dict(), "means": self.means, "sds": self.sds,
                            "feature_names": self.feature_names}, ensure_ascii=False)
        self.codes.sparkSession.createDataFrame([(state,)], "state string").coalesce(1) \
            .write.text(os.path.join(path, "statistics"))
        self.codes.write.parquet(os.path.join(path, "codes"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Preprocessing":
        d = json.loads(spark.read.text(os.path.join(path, "statistics")).first()[0])
        return Preprocessing(Fills.from_dict(d["fills"]),
                             spark.read.parquet(os.path.join(path, "codes")),
                             d["means"], d["sds"], d["feature_names"])


def fit_preprocessing(clean: DataFrame, fills: Fills) -> Preprocessing:
    """Codes and scaling fitted on clean rows, with the given fill values."""
    codes = ordinal_codes(stored(cleaning.value_counts(clean, config.ORDINAL_FEATURES), "value-counts"))
    means, sds = fit_scaling(clean)
    return Preprocessing(fills, codes, means, sds)


def _fit_fills(coerced: DataFrame) -> tuple[Fills, dict, DataFrame]:
    """Fill values of the features at hand, with what they come from: the columns' moments and (stored)
    value counts."""
    cols = _features_of(coerced)
    numeric = [c for c in cols if c in config.NUMERIC_FEATURES]
    moments = cleaning.column_moments(coerced, cols, numeric)
    counts = stored(cleaning.value_counts(coerced, cols), "value-counts")
    is_number = F.col("column").isin(config.NUMERIC_FEATURES)
    numbers = counts.filter(is_number)
    found = {r["column"]: r["fill"] for r in (
        cleaning.medians_of_counts(numbers, range_count(numbers)).collect() if numeric else ())}
    medians = {c: found.get(c) for c in numeric}
    found = {r["column"]: r["fill"]
             for r in cleaning.modes_of_counts(counts.filter(~is_number)).collect()}
    modes = {c: found.get(c) for c in cols if c not in numeric}
    return Fills(medians, modes, {c: moments[c]["missing"] for c in cols}), moments, counts


def snapshot_fills(rows: DataFrame) -> Fills:
    """Fill values alone, of snapshot-shaped rows (text numeric features)."""
    return _fit_fills(coerce_numeric(rows, keep_others=True))[0]


def fit_all(coerced: DataFrame) -> Preprocessing:
    """Fill values, codes and scaling fitted on coerced, unfilled rows in few passes.

    The ordinal dictionaries have the distinct non-null raw values (a fill value is always one of
    them), and the mean and population deviation of a filled column follow from the raw
    column's count, mean and variance plus its fill value, so no pass over filled rows is
    needed."""
    fills, moments, counts = _fit_fills(coerced)
    codes = ordinal_codes(counts)
    means: dict[str, float | None] = {}
    sds: dict[str, float] = {}
    for c in config.SCALED_FEATURES:
        m = moments[c]
        fill = fills.medians.get(c)
        if m["n"] == 0:
            means[c], sds[c] = None, 1.0
            continue
        # Filled rows join as a group of equal values. Deviations are combined, never the
        # difference of large sums, so a constant column has exactly none.
        share = m["missing"] / (m["n"] + m["missing"])
        apart = fill - m["mean"]
        means[c] = m["mean"] + share * apart
        sds[c] = ((1 - share) * (m["variance"] + share * apart * apart)) ** 0.5 or 1.0
    return Preprocessing(fills, codes, means, sds)


def fit_on_snapshot_rows(rows: DataFrame) -> Preprocessing:
    """Fit fills, codes and scaling on snapshot-shaped rows (text numeric features)."""
    return fit_all(coerce_numeric(rows, keep_others=True))


def fit_on_labelled(labelled: DataFrame) -> Preprocessing:
    """Fit fills, codes and scaling on ``features_and_label``-shaped rows (typed)."""
    return fit_all(labelled)


def encode_binary(clean: DataFrame) -> DataFrame:
    return clean.select(config.KEY, *[binary_code(F.col(c)).alias(c)
                                      for c in config.BINARY_FEATURES])


def encode_ordinal(clean: DataFrame, prep: Preprocessing) -> DataFrame:
    return prep.with_codes(clean).select(config.KEY, *[F.col(f"_code_{c}").alias(c)
                                                       for c in config.ORDINAL_FEATURES])


def standardize(clean: DataFrame, prep: Preprocessing) -> DataFrame:
    return clean.select(config.KEY, *[prep.scaled(c, F.col(c)).alias(c)
                                      for c in config.SCALED_FEATURES])


def assemble_features(clean: DataFrame, prep: Preprocessing) -> DataFrame:
    return prep.with_features(clean, [config.KEY])


def clean_and_fit(snap: DataFrame) -> tuple[DataFrame, Preprocessing]:
    """Clean snapshot plus the preprocessing fitted on all of its rows."""
    prep = fit_on_snapshot_rows(snap)
    clean, _ = clean_snapshot(snap, prep.fills)
    return clean, prep


def apply_preprocessing(arrivals: DataFrame, prep: Preprocessing) -> DataFrame:
    """New records (one per arrival_id) encoded with the fitted state; unseen categories → 0."""
    distinct = arrivals.dropDuplicates(["arrival_id"])
    return prep.transform(distinct, keep=["arrival_id", config.KEY])
