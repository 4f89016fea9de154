"""Readers of the input tables the jobs run on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ["extract_files", "subscriber_rows", "arrivals", "predictions", "model_weights",
          "plan_responses"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
