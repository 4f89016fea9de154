"""Headed UTF-8 CSV and Parquet writers, and a lossless CSV read-back.

Spark's CSV writer trims values by default, so the options below keep single spaces and escape
quotes by doubling them. Null is written as an unquoted empty field and empty text as a quoted
``""``. On reading, Spark would turn both into null; giving the reader a ``nullValue`` that a
quoted field cannot produce (a lone NUL character, which delivered text never holds) keeps them
apart. Reading back uses ``multiLine`` because values may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, header_names: dict[str, str] | None = None) -> None:
    """Writes ``df`` as headed UTF-8 CSV files under ``path`` (optionally renaming headers)."""
    out = df.withColumnsRenamed(header_names) if header_names else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads files written by ``write_csv`` back with the given schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON records, one per line, with null fields written out."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
