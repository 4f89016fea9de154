"""Shared steps of the jobs: loading, the snapshot, the clean snapshot and the fitted state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import cleaning, features, ingest
from ..operators.features import Preprocessing
from ..sources.tables import Tables

DEFAULT_AS_OF = "2024-01-31 00:00:00"


def as_of_column(as_of: str = DEFAULT_AS_OF):
    return F.to_timestamp(F.lit(as_of))


@dataclass
class Prepared:
    """The snapshot, its clean version and the preprocessing fitted on all clean rows."""

    tables: Tables
    snapshot: DataFrame
    clean: DataFrame
    prep: Preprocessing


def snapshot(spark: SparkSession, data_dir: str, keep_position: bool = False,
             columns: Sequence[str] = config.SNAPSHOT_COLUMNS) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.snapshot(t.extract_files, t.subscriber_rows, keep_position, columns)


def persisted_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot, persisted because the calling job reads it more than once."""
    return snapshot(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def prepared(spark: SparkSession, data_dir: str) -> Prepared:
    """Snapshot (persisted, since several statistics read it) and the clean snapshot."""
    t = Tables(spark, data_dir)
    snap = ingest.snapshot(t.extract_files, t.subscriber_rows).persist(
        StorageLevel.MEMORY_AND_DISK)
    clean, prep = features.clean_and_fit(snap)
    return Prepared(t, snap, clean, prep)


def clean_snapshot(spark: SparkSession, data_dir: str, columns: Sequence[str] = config.SNAPSHOT_COLUMNS
                   ) -> tuple[DataFrame, cleaning.Fills]:
    """``columns`` of the clean snapshot, and the fill values of the features among them."""
    snap = snapshot(spark, data_dir, columns=columns).persist(StorageLevel.MEMORY_AND_DISK)
    return cleaning.clean_snapshot(snap, features.snapshot_fills(snap))
