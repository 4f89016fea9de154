"""Delivered CSV extracts: header decoding, header-name matching, source tags and file status.

All of it is plain projections of the file catalogue, so it is cheap to repeat and never leaves the
cluster; whether a join with the catalogue broadcasts it is left to Spark, which knows its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config

#: What Java writes for bytes that GBK leaves undefined: the replacement character, or one for
#: private use.
UNDEFINED_IN_GBK = "[\uFFFD\uE000-\uF8FF]"


@contextmanager
def all_charsets(spark: SparkSession) -> Iterator[None]:
    """Lets ``decode`` know GBK and mark bad bytes instead of failing.

    An expression keeps the settings it was built under, so they are needed only meanwhile.
    """
    names = ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction")
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "true")
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_header(files: DataFrame) -> DataFrame:
    """Adds ``encoding``, the first of UTF-8, GBK and Latin-1 that strictly decodes the header
    bytes, and ``header``, their text without a byte-order mark. A missing header is empty text."""
    raw = F.coalesce(F.col("header_raw"), F.lit(b""))
    with all_charsets(files.sparkSession):
        texts = files.select("*", raw.cast("string").alias("_utf8"),
                             F.decode(raw, "GBK").alias("_gbk"),
                             F.decode(raw, "ISO-8859-1").alias("_latin"))
    encoding = (F.when(F.is_valid_utf8("_utf8"), "utf-8")
                .when(~F.col("_gbk").rlike(UNDEFINED_IN_GBK), "gbk").otherwise("latin-1"))
    text = (F.when(F.col("encoding") == "utf-8", F.col("_utf8"))
            .when(F.col("encoding") == "gbk", F.col("_gbk")).otherwise(F.col("_latin")))
    return texts.withColumn("encoding", encoding).select(
        *files.columns, "encoding", F.regexp_replace(text, "^\uFEFF", "").alias("header"))


def detect_encoding(files: DataFrame) -> DataFrame:
    """Per file: the encoding of its header, whether the header starts with a byte-order mark, and
    its text."""
    return with_header(files).select(
        "src_file", "encoding",
        F.coalesce(F.hex("header_raw").startswith("EFBBBF"), F.lit(False)).alias("has_bom"),
        "header")


def _match_key(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"(?U)[\s_\-]", ""))


def standard_names(header: Column) -> Column:
    """The standard column that each name of a header line denotes, else 'remark'."""
    lookup = F.create_map(*[x for c in config.STANDARD_COLUMNS
                            for x in (F.lit(c.lower()), F.lit(c))])
    return F.transform(F.split(header, ",", -1), lambda name: F.coalesce(
        F.element_at(lookup, _match_key(name)), F.lit(config.REMARK)))


def normalize_headers(files: DataFrame) -> DataFrame:
    """One row per header name of every non-empty file: the name as decoded, the standard column
    it denotes once case, white space, '_' and '-' are ignored (else 'remark'), and whether the
    file carries the Churn label."""
    decoded = with_header(files.filter(F.length("header_raw") > 0))
    names = decoded.select("src_file", F.posexplode(F.split("header", ",", -1)).alias(
        "position", "raw_name"))
    lookup = F.create_map(*[x for c in config.STANDARD_COLUMNS
                            for x in (F.lit(c.lower()), F.lit(c))])
    named = names.withColumn(
        "standard_name", F.coalesce(F.element_at(lookup, _match_key(F.col("raw_name"))),
                                    F.lit(config.REMARK)))
    per_file = Window.partitionBy("src_file")
    return named.select(
        "src_file", F.col("position").cast("int").alias("position"), "raw_name", "standard_name",
        F.max((F.col("standard_name") == config.LABEL).cast("int")).over(per_file)
        .cast("boolean").alias("has_churn"),
    )


def source_tag() -> Column:
    """The sender's tag, else the file name without '.csv'."""
    return F.coalesce(F.col("source_tag"), F.regexp_replace("src_file", r"\.csv$", ""))


def tag_source(files: DataFrame) -> DataFrame:
    """The source tag of each file."""
    return files.select("src_file", source_tag().alias(config.SOURCE))


def file_status(files: DataFrame) -> DataFrame:
    """Per file: when it was delivered, its source tag and its status ('empty', 'no_churn' for one
    without the label column, or 'loaded')."""
    has_label = F.exists(F.split("header", ",", -1),
                         lambda name: _match_key(name) == config.LABEL.lower())
    return with_header(files).select(
        "src_file", "delivered_at", source_tag().alias(config.SOURCE),
        F.when(F.coalesce(F.length("header_raw"), F.lit(0)) == 0, "empty")
        .when(~has_label, "no_churn").otherwise("loaded").alias("status"))


def loadable_files(files: DataFrame) -> DataFrame:
    """The name and source tag of each file that can be loaded."""
    return file_status(files).where("status = 'loaded'").select("src_file", config.SOURCE)
