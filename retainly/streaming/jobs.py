"""Structured Streaming jobs over landed arrival files.

Copies of an arrival are identical in every column, so de-duplication keeps only arrival ids in
state (no watermark: a record arriving late is still scored and still de-duplicated). These ids grow
for as long as the stream lives, so they are kept in RocksDB on the executors' disks. Scored rows
go to a Parquet file sink, which together with the checkpoint gives exactly-once output across
stops and restarts. The tier summary keeps running counts and sums in state and rewrites its
small result table on every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import config
from ..operators import scoring
from ..operators.features import Preprocessing
from .scoring import score_records


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; the session's own setting comes back after.

    A query reads the setting when it starts. One that goes on from a checkpoint keeps the store it
    began with.
    """
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def arrival_stream(spark: SparkSession, source_dir: str, schema: StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_scoring(spark: SparkSession, source_dir: str, schema: StructType,
                  output_dir: str, checkpoint_dir: str, prep: Preprocessing,
                  model: scoring.FixedModel, report_time: str,
                  files_per_batch: int | None = None):
    """Starts the scoring stream (available-now trigger) and returns the running query."""
    stream = arrival_stream(spark, source_dir, schema, files_per_batch)
    scored = score_records(stream.dropDuplicates(["arrival_id"]), prep, model,
                           F.to_timestamp(F.lit(report_time)))
    with state_on_disk(spark):
        return (scored.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start(output_dir))


def start_tier_summary(spark: SparkSession, source_dir: str, schema: StructType,
                       output_dir: str, checkpoint_dir: str, prep: Preprocessing,
                       model: scoring.FixedModel, report_time: str,
                       files_per_batch: int | None = None):
    """Starts the running tier summary stream; each batch rewrites ``output_dir``."""
    stream = arrival_stream(spark, source_dir, schema, files_per_batch)
    scored = score_records(stream.dropDuplicates(["arrival_id"]), prep, model,
                           F.to_timestamp(F.lit(report_time)))
    counts = scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"),
                                              F.sum("churn_probability").alias("total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output_dir)

    with state_on_disk(spark):
        return (counts.writeStream.outputMode("complete").foreachBatch(write)
                .option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start())


def tier_summary(counts: DataFrame) -> DataFrame:
    """Final summary from the running counts: each tier and ALL, share and mean probability."""
    spark = counts.sparkSession
    tiers = spark.createDataFrame([(t,) for t in config.TIERS], "risk_level string")
    per = tiers.join(counts, "risk_level", "left").fillna(0, ["count"]).fillna(0.0, ["total"])
    overall = per.agg(F.sum("count").alias("count"), F.sum("total").alias("total")).select(
        F.lit("ALL").alias("risk_level"), "count", "total")
    both = per.unionByName(overall)
    from pyspark.sql import Window
    whole = F.max("count").over(Window.partitionBy(F.lit(0)))
    return both.select(
        "risk_level", F.col("count").cast("long").alias("count"),
        F.coalesce(F.try_divide(F.col("count").cast("double"), whole), F.lit(0.0))
        .alias("share"),
        F.coalesce(F.try_divide(F.col("total"), F.col("count")), F.lit(0.0))
        .alias("mean_probability"))
