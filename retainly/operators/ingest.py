"""Merging delivered extracts into the subscriber snapshot.

The placeholder account and the null key can each hold a large share of all rows, so nothing
here groups rows into a per-key task: the first row per customer is taken with a ``min`` over a
struct that leads with (file, line), which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.ordering import global_row_number
from ..functions.text import is_positive_label, null_tokens
from ..sources import extracts

VALUE_COLUMNS = config.STANDARD_COLUMNS + [config.REMARK]


def clean_cells(rows: DataFrame) -> DataFrame:
    """Missing-value tokens become null; all other text is kept byte for byte."""
    return rows.select(*[null_tokens(F.col(c)).alias(c) if c in VALUE_COLUMNS else F.col(c)
                         for c in rows.columns])


def drop_copies(rows: DataFrame) -> DataFrame:
    """A row stored twice (same file and line) counts once. Copies are identical in every
    column, so a plain ``distinct`` (a hash aggregation with map-side combining) removes them."""
    return rows.distinct()


def loaded_rows(files: DataFrame, rows: DataFrame, keep_copies: bool = False,
                columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """``columns`` of the rows of loadable files, missing-value tokens as nulls, with ``_source``.

    Rows stored twice are dropped unless ``keep_copies`` (for consumers such as the first row per
    customer that copies cannot change). Raises ``ValueError`` when no delivered file is loadable.
    """
    loadable = extracts.loadable_files(files)
    if loadable.isEmpty():
        raise ValueError("no delivered extract is loadable (all empty or without Churn)")
    rows = rows.select("src_file", "line_no", *columns)
    cells = clean_cells(rows if keep_copies else drop_copies(rows))
    return cells.join(loadable, "src_file")


def first_row_per_customer(loaded: DataFrame) -> DataFrame:
    """Per customerID (exact text; null keys form one group) the row with the smallest file
    name in byte order, then line number, and the number of other rows of that key."""
    payload = ["src_file", "line_no"] + [c for c in loaded.columns
                                         if c not in ("src_file", "line_no")]
    first = loaded.groupBy(F.col(config.KEY).alias("_key")).agg(
        F.min(F.struct(*payload)).alias("_row"),
        (F.count(F.lit(1)) - 1).alias("duplicates_removed"),
    )
    return first.select("_row.*", "duplicates_removed")


def snapshot(files: DataFrame, rows: DataFrame, keep_position: bool = False,
             columns: Sequence[str] = config.SNAPSHOT_COLUMNS) -> DataFrame:
    """The subscriber snapshot: first loaded row per customer, in the standard column order.
    Copies are identical rows, so they cannot change which row is first and are not dropped
    (saving a shuffle). Tasks sort
    the rows by customer with all ``columns``, so a job should name those it needs: memory follows them."""
    wanted = [c for c in VALUE_COLUMNS if c in columns or c == config.KEY]
    first = first_row_per_customer(loaded_rows(files, rows, keep_copies=True, columns=wanted))
    cols = [c for c in config.SNAPSHOT_COLUMNS if c in columns]
    return first.select(*cols, *(["src_file", "line_no"] if keep_position else []))


def dedup_first(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per customer ID: which file and line were kept and how many rows were dropped."""
    first = first_row_per_customer(loaded_rows(files, rows, columns=[config.KEY]))
    return first.select(config.KEY, "src_file", "line_no", "duplicates_removed")


def source_counts(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Snapshot rows per source and the total duplicates removed by the merge."""
    first = first_row_per_customer(loaded_rows(files, rows, columns=[config.KEY]))
    removed = first.agg(F.sum("duplicates_removed")).scalar()
    return first.groupBy(config.SOURCE).agg(F.count(F.lit(1)).alias("rows")).select(
        config.SOURCE, "rows", removed.alias("duplicates_removed"))


def churn_rate(snap: DataFrame) -> DataFrame:
    """Row count and share of rows labelled as churned (null labels stay in the denominator)."""
    return snap.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(is_positive_label(F.col(config.LABEL)), F.lit(False)))
        .alias("churners"),
    ).select("rows", "churners",
             F.try_divide(F.col("churners"), F.col("rows")).cast("double").alias("churn_rate"))


def churn_rate_by_source(snap: DataFrame) -> DataFrame:
    """Churn rate per source tag over labelled rows."""
    return snap.groupBy(config.SOURCE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(config.LABEL).alias("labelled"),
        F.count_if(F.coalesce(is_positive_label(F.col(config.LABEL)), F.lit(False)))
        .alias("churners"),
    ).select(config.SOURCE, "rows", "labelled", "churners",
             F.try_divide(F.col("churners").cast("double"), F.col("labelled"))
             .alias("churn_rate"))


def surrogate_key(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows without a customer ID get 'CUST-TEST-' and their 0-based position among such rows
    (file name, then line), padded to five digits; other keys are kept as they are."""
    loaded = loaded_rows(files, rows, columns=[config.KEY]).drop(config.SOURCE)
    keyed = loaded.filter(F.col(config.KEY).isNotNull())
    missing = global_row_number(
        loaded.filter(F.col(config.KEY).isNull()),
        [F.col("src_file").asc(), F.col("line_no").asc()], name="_n")
    named = missing.select("src_file", "line_no",
                           F.format_string("CUST-TEST-%05d", F.col("_n") - 1).alias(config.KEY))
    return keyed.unionByName(named)


def scan_csv(files: DataFrame, rows: DataFrame, src_file: str) -> DataFrame:
    """The data lines of one delivered extract with missing-value tokens as nulls.

    Raises ``ValueError`` for an unknown file or one whose header is empty.
    """
    info = files.filter(F.col("src_file") == src_file).select(
        F.length("header_raw").alias("n")).collect()
    if not info:
        raise ValueError(f"unknown extract: {src_file}")
    if not info[0]["n"]:
        raise ValueError(f"extract has an empty header: {src_file}")
    return clean_cells(drop_copies(rows.filter(F.col("src_file") == src_file)))


def scan_all(files: DataFrame, rows: DataFrame) -> DataFrame:
    """``scan_csv`` of every file with a header, as one table."""
    with_header = files.filter(F.length("header_raw") > 0).select("src_file")
    return clean_cells(drop_copies(rows.join(with_header, "src_file", "left_semi")))


def scan_many(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per delivered file: load order, status and the rows loaded. Fails when none loads."""
    status = global_row_number(extracts.file_status(files), [F.col("src_file").asc()],
                               name="load_order")
    if status.where("status = 'loaded'").isEmpty():
        raise ValueError("no delivered extract is loadable (all empty or without Churn)")
    counts = (drop_copies(rows.select("src_file", "line_no"))
              .groupBy("src_file").agg(F.count(F.lit(1)).alias("_n")))
    return status.join(counts, "src_file", "left").select(
        "src_file", F.col("load_order").cast("int").alias("load_order"), "status",
        F.when(F.col("status") == "loaded", F.coalesce(F.col("_n"), F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
    )


def union_columns(files: DataFrame) -> DataFrame:
    """Merged column list of the loaded files in first-seen order (file name, then position)."""
    first = (extracts.normalize_headers(files).where("has_churn").groupBy("standard_name")
             .agg(F.min(F.struct("src_file", "position")).alias("_first")))
    # Every name is a standard column or the remark, so one task numbers at most so many rows.
    return first.select(
        F.col("standard_name").alias("column_name"),
        (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("position"))


def rejects(files: DataFrame) -> DataFrame:
    """Files that could not be loaded, with the reason."""
    return extracts.file_status(files).filter(F.col("status") != "loaded").select(
        "src_file", F.col("status").alias("reason"))
