"""Jobs that load, merge, clean, encode and profile the subscriber extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import cleaning, features, ingest, profiles, sampling
from ..operators import scoring
from ..sources import csv_files, csv_io, extracts
from ..sources.tables import Tables
from ..session import fresh_dir
from . import common

# ---- loading and merging ---------------------------------------------------------------------


def detect_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.detect_encoding(Tables(spark, data_dir).extract_files)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.normalize_headers(Tables(spark, data_dir).extract_files)


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.tag_source(Tables(spark, data_dir).extract_files)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file with a header, each read as ``scan_csv`` reads one file."""
    t = Tables(spark, data_dir)
    return ingest.scan_all(t.extract_files, t.subscriber_rows)


def scan_many(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    status = ingest.scan_many(t.extract_files, t.subscriber_rows)
    csv_io.write_parquet(ingest.rejects(t.extract_files), fresh_dir(spark, "rejects"))
    return status


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.union_columns(Tables(spark, data_dir).extract_files)


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.dedup_first(t.extract_files, t.subscriber_rows)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.surrogate_key(t.extract_files, t.subscriber_rows)


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged rows, written and read back. Beside them stand the snapshot without ``_source``,
    the rejected files, and the rows kept per source with the duplicates removed."""
    t = Tables(spark, data_dir)
    out = fresh_dir(spark, "ingest")
    csv_io.write_parquet(ingest.snapshot(t.extract_files, t.subscriber_rows), f"{out}/merged")
    merged = spark.read.parquet(f"{out}/merged")
    csv_io.write_parquet(merged.drop(config.SOURCE), f"{out}/snapshot")
    csv_io.write_parquet(ingest.rejects(t.extract_files), f"{out}/rejects")
    csv_io.write_parquet(ingest.source_counts(t.extract_files, t.subscriber_rows),
                         f"{out}/source_counts")
    return merged


def load_csv_folder(spark: SparkSession, folder: str, tags: DataFrame) -> DataFrame:
    """The subscriber snapshot of a folder of CSV files; ``tags`` (src_file, source_tag) names their
    senders. Files that cannot be loaded are listed in a table beside the snapshot."""
    catalogue = csv_files.csv_catalogue(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    out = fresh_dir(spark, "csv-folder")
    csv_io.write_parquet(catalogue.where("status <> 'loaded'").select(
        "src_file", F.col("status").alias("reason")), f"{out}/rejects")
    with extracts.all_charsets(spark):
        cells = ingest.clean_cells(csv_files.read_csv_folder(spark, folder, catalogue))
        first = ingest.first_row_per_customer(csv_files.with_source(cells, tags))
        csv_io.write_parquet(first.select(*config.SNAPSHOT_COLUMNS), f"{out}/snapshot")
    catalogue.unpersist()
    return spark.read.parquet(f"{out}/snapshot")


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.source_counts(t.extract_files, t.subscriber_rows)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.churn_rate(common.snapshot(spark, data_dir, columns=[config.LABEL]))


def churn_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.churn_rate_by_source(
        common.snapshot(spark, data_dir, columns=[config.SOURCE, config.LABEL]))


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the snapshot as headed UTF-8 CSV and returns what reads back."""
    snap = common.snapshot(spark, data_dir).drop(config.SOURCE)
    path = fresh_dir(spark, "snapshot-csv")
    csv_io.write_csv(snap, path)
    return csv_io.read_csv(spark, path, snap.schema)


# ---- cleaning --------------------------------------------------------------------------------


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_numeric(common.snapshot(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = common.persisted_snapshot(spark, data_dir)
    return cleaning.median_table(cleaning.coerce_numeric(snap, keep_others=True))


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = common.persisted_snapshot(spark, data_dir)
    return cleaning.median_table(cleaning.coerce_numeric(snap, keep_others=True),
                                 approximate=True)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.mode_table(common.persisted_snapshot(spark, data_dir))


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows, written and read back. Beside them stand the missing counts before and after
    filling, and the fitted state (fills, codes, scaling) as JSON for scoring new records."""
    p = common.prepared(spark, data_dir)
    out = fresh_dir(spark, "clean-snapshot")
    csv_io.write_parquet(p.clean, f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    csv_io.write_parquet(cleaning.null_profile(p.snapshot, clean), f"{out}/null_profile")
    p.prep.save(f"{out}/fitted")
    p.snapshot.unpersist()
    return clean


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = common.prepared(spark, data_dir)
    return cleaning.null_profile(p.snapshot, p.clean)


# ---- features --------------------------------------------------------------------------------


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir)
    return features.features_and_label(clean)


def encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir, [config.KEY, *config.BINARY_FEATURES])
    return features.encode_binary(clean)


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    p = common.prepared(spark, data_dir)
    return features.encode_ordinal(p.clean, p.prep)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    p = common.prepared(spark, data_dir)
    return features.standardize(p.clean, p.prep)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = common.prepared(spark, data_dir)
    return features.assemble_features(p.clean, p.prep)


def apply_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    p = common.prepared(spark, data_dir)
    return features.apply_preprocessing(p.tables.arrivals, p.prep)


def _labelled(spark: SparkSession, data_dir: str, columns: Sequence[str] = config.MODEL_COLUMNS
              ) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir, columns)
    return features.features_and_label(clean)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_split(_labelled(spark, data_dir)).select(
        config.KEY, "label", "split")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    split = sampling.stratified_split(_labelled(spark, data_dir))
    return split.filter(F.col("split") == "train").drop("split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_folds(_train(spark, data_dir)).select(config.KEY, "label", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.class_weights(_train(spark, data_dir)).select(config.KEY, "label", "weight")


# ---- profiles --------------------------------------------------------------------------------


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.churn_distribution(_labelled(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.numeric_histograms(_labelled(spark, data_dir))


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.churn_by_category(_labelled(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir)
    return profiles.correlation_matrix(clean)


def observed_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.observed_reasons(_labelled(
        spark, data_dir, [config.KEY, config.LABEL, *scoring.OBSERVED_COLUMNS]))


def spend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir)
    return clean.select(config.KEY, "MonthlyCharges",
                        scoring.spend_weight(F.col("MonthlyCharges")).alias("monthly_weight"))


def reason_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = common.clean_snapshot(spark, data_dir)
    return clean.select(config.KEY, "churnReason",
                        scoring.reason_weight(F.col("churnReason")).alias("reason_weight"))


def mask_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.retention import mask_phone as mask
    clean, _ = common.clean_snapshot(spark, data_dir)
    return clean.select(config.KEY, mask(F.col("phone")).alias("phone_masked"))
