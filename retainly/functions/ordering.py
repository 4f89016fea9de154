"""Row numbers and running sums over a total order, without funnelling a group into one task.

An unpartitioned window (or one partitioned by a two-valued label) runs in a single task. Here the
rows are range-partitioned on the full sort key, so a hot group is split across many tasks; each
task numbers its own rows, and per-partition totals — a table of at most
``partitions + groups`` rows — are turned into offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits

ROWS_PER_RANGE = 50_000


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_count(rows: DataFrame) -> int:
    """How many ranges suit a stored frame, whose rows are quickly counted: few rows take few tasks, and no
    task gets more of them as the frame grows."""
    return max(1, -(-rows.count() // ROWS_PER_RANGE))


def ordered_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    name: str = "pos",
    sum_cols: Sequence[str] = (),
    partitions: int | None = None,
    peek: bool = False,
) -> DataFrame:
    """Adds ``name``, the 1-based row number within each group by ``order_cols``, and for each of
    ``sum_cols`` a column ``cum_<c>`` with its inclusive running sum in that order. With ``peek``,
    ``next_<c>`` is its value in the group's next row, null in the last one.

    ``order_cols`` must make the order total within a group (end with a unique key), so that the
    result does not depend on partitioning. ``group_cols`` must have few distinct values (a label,
    a model, a column name): the offset table broadcast back has one row per partition and group.
    """
    group_cols = list(group_cols)
    taken = [c for c in [name] + [f"cum_{c}" for c in sum_cols]
             + [f"next_{c}" for c in sum_cols if peek] if c in df.columns]
    if taken:
        raise ValueError(f"output columns already exist: {taken}")
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order_cols)
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    part_keys = ["_pid"] + group_cols

    if sum_cols:
        if partitions:  # a window would deal the ranges out to the session's number of tasks
            ranged = ranged.repartition(n, "_pid")
        w = Window.partitionBy(*part_keys).orderBy(*order_cols)
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = ranged.withColumn("_lpos", F.row_number().over(w))
        for c in sum_cols:
            local = local.withColumn(f"_lcum_{c}", F.sum(c).over(running))
            if peek:
                local = local.withColumn(f"_lnext_{c}", F.lead(c).over(w))
    else:
        local = (
            ranged.sortWithinPartitions(*keys)
            .withColumn("_mono", F.monotonically_increasing_id())
            .withColumn("_rec", F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        )

    # Both the per-partition totals and the rows read this one persisted frame, so the range
    # boundaries are sampled once even when column pruning gives the two branches different
    # exchanges; a lost block is recomputed through the same partitioner.
    local = local.persist(StorageLevel.MEMORY_AND_DISK)

    aggs = [F.count(F.lit(1)).alias("_cnt")]
    if not sum_cols:
        aggs.append(F.min("_rec").alias("_first"))
    aggs += [F.sum(c).alias(f"_tot_{c}") for c in sum_cols]
    if peek:
        aggs += [F.max(F.when(F.col("_lpos") == 1, F.col(c))).alias(f"_head_{c}") for c in sum_cols]
    totals = local.groupBy(*part_keys).agg(*aggs)

    spec = Window.partitionBy(*group_cols) if group_cols else Window
    before = spec.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    for c in sum_cols:
        offsets = offsets.withColumn(
            f"_off_{c}", F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)))
        if peek:  # the last row of a partition sees the first one of the group's next partition
            offsets = offsets.withColumn(f"_after_{c}",
                                         F.lead(f"_head_{c}").over(spec.orderBy("_pid")))
    offsets = offsets.withColumnRenamed("_cnt", "_size").drop(
        *[f"{part}_{c}" for c in sum_cols for part in ("_tot", "_head")])

    offsets = offsets.select(*[F.col(k).alias(f"_o{k}") for k in part_keys],
                             *[c for c in offsets.columns if c not in part_keys])
    cond = [local[k].eqNullSafe(offsets[f"_o{k}"]) for k in part_keys]
    joined = local.join(F.broadcast(offsets), on=cond, how="inner").drop(
        *[f"_o{k}" for k in part_keys])
    if sum_cols:
        out = joined.withColumn(name, F.col("_off") + F.col("_lpos"))
        for c in sum_cols:
            out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_lcum_{c}"))
            if peek:
                out = out.withColumn(f"next_{c}", F.when(
                    F.col("_lpos") == F.col("_size"), F.col(f"_after_{c}"))
                    .otherwise(F.col(f"_lnext_{c}")))
        drop = ["_lpos"] + [f"{part}_{c}" for c in sum_cols
                            for part in ("_lcum", "_off", "_lnext", "_after")]
    else:
        out = joined.withColumn(name, F.col("_off") + F.col("_rec") - F.col("_first") + 1)
        drop = ["_mono", "_rec", "_first"]
    return out.drop("_pid", "_off", "_size", *drop)


def global_row_number(df: DataFrame, order_cols: Sequence[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """1..n over the whole frame in ``order_cols`` order (which must be total)."""
    return ordered_positions(df, [], order_cols, name=name, partitions=partitions)
