"""SimHash near-dedup by ball hashing that meets in the middle.

A fingerprint has a bit for each majority among the hashes of a text's word shingles. Two
fingerprints within three bits have a value between them that is one flip from one and at most two
flips from the other. So every fingerprint sends out its variants, and all that share a variant are
linked through one of them: no pairs are formed, and a group's rows are at most its ball.

Few fingerprints need their variants of two flips. Fingerprints three bits apart differ in parity,
so only odd ones send them; two of the three bits lie in the same half, so both flips may; and one
half differs by one bit at most, so an odd fingerprint without an even one that close in either
half has no such neighbour. All this loses no link.

Defined cases: a null text or one without words has the fingerprint zero, linked as any other; a
text with fewer words than a shingle is one shingle; a null ``doc_id`` is never a component's name
unless all are null; rows that repeat a ``doc_id`` are returned each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.llm.components import connected_components
from retainly.llm.corpus import ids_and_texts, read_documents, steps
from retainly.session import checkpoint_dir

HASH_SEED = 42
BITS = 64
_HALVES = (range(0, 32), range(32, 64))


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of a text, ignoring the case of A-Z and the amount of white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, line = [0, *ends[:-1].tolist()], b" ".join(words)
    stops = (ends - 1).tolist()
    spans = zip(starts, stops[shingle_words - 1:] or stops[-1:], strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 4096):
        some = hashes[k:k + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""
    texts = ids_and_texts(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            bits = np.array([simhash(t, shingle_words) for t in rows.column("text").to_pylist()],
                            np.uint64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return texts.mapInArrow(
        run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, bits long")


def _flipped(bits: Column, flips: list[int]) -> Column:
    """A row for each of the flips, given as signed 64-bit masks."""
    masks = F.array(*[F.lit(int(np.uint64(m).astype(np.int64))) for m in flips])
    return F.explode(F.transform(masks, lambda m: bits.bitwiseXOR(m)))


def near_links(values: DataFrame) -> DataFrame:
    """Links ``a`` and ``b`` that connect all distinct ``bits`` within three flips of each other."""
    bits = F.col("bits")
    odd = F.bit_count("bits") % 2 == 1
    single = [1 << i for i in range(BITS)]
    double = [1 << i | 1 << j for half in _HALVES for i in half for j in half if i < j]

    def halves(rows: DataFrame, flips: list[int]) -> DataFrame:
        low, high = bits.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(bits, 32)
        half = F.explode(F.array(low, high + (1 << 32)))
        rows = rows.select("bits", half.alias("half"))
        return rows.select("bits", F.explode(F.transform(
            F.array(*map(F.lit, flips)), lambda m: F.col("half").bitwiseXOR(m))).alias("half"))

    around = halves(values.where(~odd), [0, *single[:32]]).select("half").distinct()
    close = halves(values.where(odd), [0]).join(around, "half", "left_semi").select(
        "bits").distinct()

    sent = (
        values.select("bits", _flipped(bits, [0, *single]).alias("variant"), F.lit(1).alias("near"))
        .unionByName(close.select("bits", _flipped(bits, double).alias("variant"),
                                  F.lit(None).cast("int").alias("near")))
    )
    hub = F.min(F.when(F.col("near") == 1, bits)).over(Window.partitionBy("variant"))
    return sent.select("bits", hub.alias("hub")).where("bits <> hub").select(
        F.col("bits").alias("a"), F.col("hub").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, fingerprint in hexadecimal, and component_id.

    Fingerprints link at three or fewer differing bits; ``component_id`` is the smallest ``doc_id``
    that a chain of links reaches.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    values = marked.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(near_links(values.select("bits")))
    named = values.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    names = named.join(smallest, "root").select("bits", "component_id")
    return marked.join(names, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document, over shingles of three words."""
    return near_duplicates(read_documents(spark, sf_dir))
