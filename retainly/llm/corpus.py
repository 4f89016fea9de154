"""Reading the documents of a corpus, and small helpers shared by its operators."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one step of a vectorised task works on; a longer text makes a step alone.
STEP_BYTES = 8 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_json(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a vocabulary file, from ``folder`` or the one that TOKENIZER_DIR names.

    It is read once by the caller and travels with the tasks, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def ids_and_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns ``doc_id`` and ``text`` alone; a null text becomes the empty text."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key's text leaves the remainder ``fold``; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def steps(batches: Iterator[pa.RecordBatch], column: str = "text",
          most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches into runs of rows that hold about ``most`` bytes of text each.

    A row is never cut, so memory follows the longest text and not the number of rows.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        start = held = 0
        for i, n in enumerate(sizes.to_pylist()):
            if held and held + n > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


def mounted_path(uri: str) -> str:
    """A ``file:`` URI as a plain path; other paths stay as they are."""
    return re.sub(r"^file:/+", "/", uri)
