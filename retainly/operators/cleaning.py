"""Cleaning the snapshot: numeric coercion and fill values (exact median or most frequent value).

Fill values are statistics, so they are fitted with distributed aggregations and only the
resulting scalars reach the driver. The exact median never buffers a column in one task: values
are counted per distinct value (combined map-side), then the middle ranks are located with
range-partitioned running counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.ordering import ordered_positions, range_count
from ..functions.text import parse_number
from ..session import stored


def coerce_numeric(snap: DataFrame, keep_others: bool = False) -> DataFrame:
    """The four numeric features as doubles (blank or junk text → null), plus a flag for a
    TotalCharges text that was present but not a number."""
    numeric = [parse_number(F.col(c)).alias(c) for c in config.NUMERIC_FEATURES]
    flag = (F.col("TotalCharges").isNotNull()
            & parse_number(F.col("TotalCharges")).isNull()).alias("invalid_TotalCharges")
    if keep_others:
        others = [F.col(c) if c not in config.NUMERIC_FEATURES else parse_number(F.col(c)).alias(c)
                  for c in snap.columns]
        return snap.select(*others)
    return snap.select(config.KEY, *numeric, flag)


def _unpivot(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    return df.select(*[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        [], list(cols), "column", "value")


def missing_counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()[0]
    return {c: int(row[c]) for c in cols}


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, n): how often each non-null value of each column occurs. Numbers are counted
    by their text form, which parses back to the same double."""
    return (_unpivot(df, cols, "string").filter(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))


def medians_of_counts(counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """(column, fill): the exact median of each column of a ``value_counts`` table, the mean of the
    two middle values for an even count. ``partitions`` are as in ``ordered_positions``."""
    counts = counts.withColumn("value", F.col("value").cast("double"))
    ranked = ordered_positions(counts, ["column"], [F.col("value").asc()], sum_cols=["n"],
                               partitions=partitions)
    totals = counts.groupBy("column").agg(F.sum("n").alias("total"))
    lo_k = F.floor((F.col("total") + 1) / 2)
    hi_k = F.floor(F.col("total") / 2) + 1
    start = F.col("cum_n") - F.col("n")
    picked = ranked.join(F.broadcast(totals), "column").groupBy("column").agg(
        F.min(F.when((start < lo_k) & (lo_k <= F.col("cum_n")), F.col("value"))).alias("lo"),
        F.min(F.when((start < hi_k) & (hi_k <= F.col("cum_n")), F.col("value"))).alias("hi"),
    )
    return picked.select("column", ((F.col("lo") + F.col("hi")) / 2).alias("fill"))


def modes_of_counts(counts: DataFrame) -> DataFrame:
    """(column, fill): the most frequent value of each column of a ``value_counts`` table, ties to
    the smallest in byte order."""
    best = F.min(F.struct((-F.col("n")).alias("neg"), "value"))
    return counts.groupBy("column").agg(best.alias("b")).select("column",
                                                                F.col("b.value").alias("fill"))


def _every_column(fills: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A row for each column, with a null fill where it has no value."""
    names = fills.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(fills, "column", "left")


def exact_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, fill): the exact median of each column; null for a column without values."""
    counts = stored(value_counts(df, cols), "value-counts")
    return _every_column(medians_of_counts(counts, range_count(counts)), cols)


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """(column, fill): a median within 1/accuracy of rank, from a mergeable quantile sketch."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                   for c in cols]).collect()[0]
    return df.sparkSession.createDataFrame([(c, row[c]) for c in cols],
                                           "column string, fill double")


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, fill): the most frequent text of each column; null for a column without values."""
    return _every_column(modes_of_counts(value_counts(df, cols)), cols)


@dataclass
class Fills:
    """Fill values per feature, fitted on a set of rows and kept for scoring new records."""

    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    missing: dict[str, int] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c in self.medians and self.medians[c] is not None:
                out.append(F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c])).alias(c))
            elif c in self.medians:
                out.append(F.col(c).cast("double").alias(c))
            elif c in self.modes and self.modes[c] is not None:
                out.append(F.coalesce(F.col(c), F.lit(self.modes[c])).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    def to_dict(self) -> dict:
        return {"medians": self.medians, "modes": self.modes, "missing": self.missing}

    @staticmethod
    def from_dict(d: dict) -> "Fills":
        return Fills(dict(d["medians"]), dict(d["modes"]), dict(d.get("missing", {})))


def column_moments(df: DataFrame, cols: Sequence[str], numeric: Sequence[str]
                   ) -> dict[str, dict[str, float]]:
    """Missing count of every column and, for the numeric ones, non-null count, mean and
    population variance, in one pass."""
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"m_{c}"))
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"a_{c}"),
                     F.var_pop(x).alias(f"v_{c}")]
    row = df.agg(*aggs).collect()[0]
    out: dict[str, dict[str, float]] = {}
    for c in cols:
        out[c] = {"missing": int(row[f"m_{c}"])}
        if c in numeric:
            out[c].update(n=int(row[f"n_{c}"]), mean=row[f"a_{c}"],
                          variance=row[f"v_{c}"])
    return out


def fit_fills(coerced: DataFrame, approximate: bool = False) -> Fills:
    """Fill values of the 19 features over ``coerced`` (numeric features already doubles)."""
    medians = (approx_medians if approximate else exact_medians)(coerced, config.NUMERIC_FEATURES)
    return Fills({r["column"]: r["fill"] for r in medians.collect()},
                 {r["column"]: r["fill"] for r in modes(coerced, config.TEXT_FEATURES).collect()},
                 missing_counts(coerced, config.FEATURES))


def median_table(coerced: DataFrame, approximate: bool = False) -> DataFrame:
    """(column, missing, fill) for the four numeric features."""
    cols = config.NUMERIC_FEATURES
    missing = coerced.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).unpivot(
        [], cols, "column", "missing")
    fills = (approx_medians if approximate else exact_medians)(coerced, cols)
    return missing.join(fills, "column").select("column", "missing", "fill")


def mode_table(snap: DataFrame) -> DataFrame:
    """(column, missing, fill) for the fifteen text features."""
    miss = snap.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in config.TEXT_FEATURES])
    miss_long = miss.unpivot([], config.TEXT_FEATURES, "column", "missing")
    return miss_long.join(modes(snap, config.TEXT_FEATURES), "column").select(
        "column", F.col("missing").cast("long"), "fill")


def clean_snapshot(snap: DataFrame, fills: Fills | None = None) -> tuple[DataFrame, Fills]:
    """Numeric features coerced and every feature gap filled; other columns untouched."""
    coerced = coerce_numeric(snap, keep_others=True)
    if fills is None:
        fills = fit_fills(coerced)
    return fills.apply(coerced), fills


def null_profile(snap: DataFrame, clean: DataFrame) -> DataFrame:
    """Per column: rows, nulls before filling (after coercion) and after, whether filled, and
    whether any feature gap remains."""
    coerced = coerce_numeric(snap, keep_others=True)
    cols = clean.columns
    before = coerced.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()[0]
    after = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()[0]
    any_left = any(after[c] > 0 for c in config.FEATURES)
    data = [(c, int(before["_rows"]), int(before[c]), int(after[c]), c in config.FEATURES,
             any_left) for c in cols]
    return snap.sparkSession.createDataFrame(
        data, "column string, rows bigint, missing_before bigint, missing_after bigint, "
              "filled boolean, any_left boolean")
