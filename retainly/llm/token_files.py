"""Token files: the ids of a corpus as flat unsigned integers that a trainer can memory-map.

Documents are dealt to files by ranges of ``doc_id``, so the files in order hold the corpus in
ascending order. File ``k`` is three flat files: ``.ids`` (unsigned 16-bit integers where the
vocabulary allows, else 32-bit), ``.offsets`` (64-bit, one more than documents) and ``.keys``
(64-bit document ids). The place of a file in the corpus is the sum of the sizes before it; one
manifest row for each file is all that the driver gathers.

Defined cases: a null text is empty and still gets its end id; a null ``doc_id`` sorts first; rows
that repeat a ``doc_id`` are written one after the other, ordered by a hash of their text; an empty
table gives no files.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.corpus import ids_and_texts, mounted_path, read_documents, steps, tokenizer_json
from retainly.llm.encoding import library_encoder
from retainly.session import fresh_dir

#: Stands for a null document id in a keys file.
NULL_KEY = np.iinfo(np.int64).min


@dataclass(frozen=True)
class TokenFile:
    """One file of a corpus; ``start`` counts the ids in all files before it."""
    path: str
    start: int
    documents: int
    width: int

    def open(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Memory-mapped ids, offsets and keys."""
        offsets = np.memmap(f"{self.path}.offsets", "<i8", "r")
        ids = np.memmap(f"{self.path}.ids", f"<u{self.width}", "r") if offsets[-1] else \
            np.empty(0, f"<u{self.width}")
        return ids, offsets, np.memmap(f"{self.path}.keys", "<i8", "r")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> list[TokenFile]:
    """Encodes every text, appends ``end_id`` and writes token files into a new shared folder.

    ``tokenizer`` is the text of a vocabulary file of the tokenizers library. ``folder`` must be a
    path that driver and executors all have mounted. A task that runs again writes files under a
    new name; only those of the attempt that succeeded are listed.
    """
    folder = mounted_path(folder)
    width = 2 if _highest_id(tokenizer, end_id) < 1 << 16 else 4
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer)
        os.makedirs(folder, exist_ok=True)
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}"
        total, documents = 0, 0
        with (open(f"{path}.ids", "wb") as ids_file, open(f"{path}.keys", "wb") as keys_file,
              open(f"{path}.offsets", "wb") as offsets_file):
            offsets_file.write(np.zeros(1, "<i8").tobytes())
            for rows in steps(batches):
                ids = [x + end for x in encode(rows.column("text").to_pylist())]
                offsets = total + np.cumsum([len(x) // 4 for x in ids], dtype="<i8")
                ids_file.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes())
                offsets_file.write(offsets.tobytes())
                keys = rows.column("doc_id").cast(pa.int64()).fill_null(NULL_KEY)
                keys_file.write(keys.to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                total, documents = int(offsets[-1]), documents + rows.num_rows
        if documents:
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [path], "documents": [documents], "ids": [total]})

    manifest = (
        ids_and_texts(docs, id_col, text_col)
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
        .mapInArrow(write, "part long, path string, documents long, ids long")
        .collect()
    )
    manifest.sort(key=lambda row: row["part"])
    starts = accumulate((row["ids"] for row in manifest), initial=0)
    return [TokenFile(row["path"], start, row["documents"], width)
            for row, start in zip(manifest, starts, strict=False)]


def read_token_files(spark: SparkSession, files: list[TokenFile],
                     batch_documents: int = 4096) -> DataFrame:
    """One row for each document in the files: doc_id, start (ids of all documents before it),
    n_tokens, and the CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k in (k for batch in batches for k in batch.column(0).to_pylist()):
            ids, offsets, keys = files[k].open()
            for a in range(0, len(keys), batch_documents):
                ends = offsets[a:a + batch_documents + 1]
                some = ids[ends[0]:ends[-1]].astype("<u4")
                cuts = (ends - ends[0]).tolist()
                doc_ids = np.asarray(keys[a:a + batch_documents])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_KEY),
                    "start": pa.array(files[k].start + ends[:-1]),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids_crc32": pa.array([zlib.crc32(some[i:j]) for i, j in
                                           zip(cuts, cuts[1:], strict=False)], pa.int64()),
                })

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _highest_id(tokenizer: str, end_id: int | None) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(tokenizer).get_vocab().values(), default=0) | (end_id or 0)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus as token files, each document closed by id 2, and read back from them."""
    files = write_token_files(read_documents(spark, sf_dir), tokenizer_json(),
                              fresh_dir(spark, "token-files"), end_id=2)
    return read_token_files(spark, files)
