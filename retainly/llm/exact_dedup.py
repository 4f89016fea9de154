"""Exact dedup: texts that differ in white space alone count as one, and the longest row stays.

A Misra-Gries summary names the few digests that may hold a large share of all rows. Their counts
and winners are settled with partial aggregation and broadcast, so their rows never meet in a task.
All other digests go through an ordinary shuffle. Texts are read once; everything after works on a
checkpointed table of ids, lengths and digests.

Defined cases: a null text equals an empty or blank one; of equally long texts the smallest
``doc_id`` stays, a null one last; of rows that repeat both, one stays; an empty table gives no
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.llm.corpus import ids_and_texts, read_documents
from retainly.session import checkpoint_dir

#: A digest is frequent if it may hold more than this share of the rows; so there are at most
#: 1 / FREQUENT_SHARE of them, which bounds what is broadcast.
FREQUENT_SHARE = 0.001

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_chars of the text, and the SHA-256 of the text without white space."""
    text = F.col("text")
    return ids_and_texts(docs, id_col, text_col).select(
        "doc_id", F.length(text).alias("n_chars"),
        F.sha2(F.regexp_replace(text, WHITE_SPACE, "").cast("binary"), 256).alias("text_sha256"))


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept and text_sha256."""
    checkpoint_dir(docs.sparkSession)
    digests = text_digests(docs, id_col, text_col).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()  # so that a row keeps its number

    best = F.min(F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "row"))
    size = F.count(F.lit(1))
    candidates = digests.stat.freqItems(["text_sha256"], frequent_share).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")).checkpoint()  # one list for all
    winners = (
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(best.alias("best"), size.alias("group_size"))
    )
    frequent = digests.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    others = (
        digests.join(F.broadcast(candidates), "text_sha256", "left_anti")
        .withColumns({"best": best.over(same), "group_size": size.over(same)})
    )
    keep_id = F.col("best.doc_id")
    return frequent.unionByName(others).select(
        "doc_id", keep_id.alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return mark_exact_copies(read_documents(spark, sf_dir))
