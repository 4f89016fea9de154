"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, written and read again, so a lost
executor costs one stage's work at most. All stages but the last return the columns of
``documents``. The first one adds a last column, a key of each row, which the dedup stages choose and
drop rows by, so one row of each group stays also where a ``doc_id`` is missing or repeats; the string
stage drops it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.corpus import read_documents, tokenizer_json
from retainly.llm.exact_dedup import mark_exact_copies
from retainly.llm.packing import pack_documents
from retainly.llm.quality import fit_quality, keep_good
from retainly.llm.simhash import near_duplicates
from retainly.llm.suffixes import remove_repeated_strings
from retainly.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, each with a key of its own."""
    good = keep_good(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return good.withColumn(name, F.monotonically_increasing_id())


def _named(docs: DataFrame) -> DataFrame:
    """The texts by a name that no two rows share: by ``doc_id``, missing ones last, then by key."""
    name = F.struct(F.isnull("doc_id").alias("missing"), "doc_id",
                    F.col(docs.columns[-1]).alias("row_key"))
    return docs.select(name.alias("doc_id"), "text")


def _without(docs: DataFrame, marked: DataFrame, dropped: Column) -> DataFrame:
    """The rows of ``docs`` whose name is not among the dropped ones of ``marked``."""
    key = docs.columns[-1]
    return docs.join(marked.where(dropped).select(F.col("doc_id.row_key").alias(key)), key,
                     "left_anti").select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The longest document of each group whose texts differ in white space alone."""
    return _without(docs, mark_exact_copies(_named(docs)), ~F.col("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    marked = near_duplicates(_named(docs), shingle_words=3)
    return _without(docs, marked, F.col("doc_id") != F.col("component_id"))


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the strings of 250 bytes that occur again, about 50 short words; U+FFFD
    stands where a cut leaves a character incomplete."""
    docs = docs.drop(docs.columns[-1])
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = remove_repeated_strings(docs, size=250, carry=others)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    columns = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*[columns.get(c, F.col("carried")[c]).alias(c) for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_json(), capacity=2048)


STAGES = [
    ("quality_classifier", good_documents),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("suffix_array_dedup", without_repeated_strings),
    ("best_fit_packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; returns the packed pieces."""
    docs = read_documents(spark, sf_dir)
    folder = fresh_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
