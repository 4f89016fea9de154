"""Substring dedup: word sequences that an earlier document already has are cut from later ones.

Every window of a fixed number of words gets a rolling Rabin-Karp hash of 64 bits. Equal windows meet
in one bucket, where the smallest document that has them is found. Spark sorts the buckets of a task, so
the task holds the windows of one bucket at a time. Before that, each map step settles the
repeats it can see itself, so a passage in a third of all documents sends its hashes once for each
step and not for each document. Neighbouring windows travel as runs. Repeated ones go back to their
documents, where overlapping runs merge into maximal removed intervals.

Defined cases: a null text has no words; a document with fewer words than a window keeps them all; a
null ``doc_id`` comes after all others; rows that repeat a ``doc_id`` count as one document, whose
windows never remove each other. Hashes of 64 bits are not compared further: among a billion
windows, the chance that any two different ones agree is about 3 in 100.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.corpus import ids_and_texts, read_documents, steps

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BUCKETS = 4  # of a task
_LAST = np.iinfo(np.int64).max  # a null document id, after all others


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """The rolling hash of each run of ``size`` word hashes, by the place of its first word."""
    if len(values) < size:
        return np.empty(0, np.uint64)
    powers = np.full(len(values), _BASE, np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(powers))])
    powers[1:] = _INVERSE
    return (sums[size:] - sums[:-size]) * np.cumprod(powers)[:len(values) - size + 1]


def _window_buckets(values: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """Where each window is settled: by the smallest hash among its shorter runs of words.

    Equal windows agree on it, and neighbours mostly do, so a passage stays together.
    """
    inner = min(4, size)
    least = window_hashes(values, inner)
    least = (least ^ (least >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    least = np.lib.stride_tricks.sliding_window_view(least, size - inner + 1).min(axis=1)
    least = (least ^ (least >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return ((least >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end."""
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])


def _earlier(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries have their hash in a smaller document too."""
    order = np.lexsort((docs, hashes))
    starts = _runs(hashes[order])
    repeated = np.zeros(len(hashes), bool)
    repeated[order] = docs[order] > np.repeat(docs[order[starts[:-1]]], np.diff(starts))
    return repeated


def repeated_windows(texts: DataFrame, size: int) -> DataFrame:
    """``row``, ``first`` and ``windows``: runs of windows that a smaller document has too.

    ``texts`` has doc_id, text and ``row``, which tells rows apart also where ids repeat.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            ids = rows.column("doc_id").cast(pa.int64()).fill_null(_LAST).to_numpy()
            split = [text.encode().split() for text in rows.column("text").to_pylist()]
            counts = np.array([len(words) for words in split])
            if counts.sum() < size:
                continue
            values = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)),
                                 np.uint64, counts.sum())
            del split
            owner = np.repeat(np.arange(len(ids)), counts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            inside = np.flatnonzero(owner[:len(owner) - size + 1] == owner[size - 1:])
            hashes = window_hashes(values, size)[inside]
            bucket = _window_buckets(values, size, _BUCKETS * partitions)[inside]
            owner, place = owner[inside], place[inside]
            if not len(hashes):
                continue
            settled = _earlier(hashes, ids[owner])
            for known, some in ((False, ~settled), (True, settled)):
                order = np.flatnonzero(some)
                order = order[np.argsort(bucket[order], kind="stable")]  # keeps documents' order
                if len(order):
                    yield _packed(known, bucket[order], ids[owner[order]],
                                  rows.column("row").to_numpy()[owner[order]], place[order],
                                  hashes[order])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        current = None
        for batch in batches:
            for bucket, known, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bucket != current:
                    yield from _settled(held)
                    current = bucket
                docs, rows, runs, first, windows, hashes = (
                    np.frombuffer(x, kind) for x, kind in zip(packed, _KINDS, strict=True))
                rows = np.repeat(rows, runs)
                if known:
                    yield _spans(rows, first, windows)
                else:
                    held.append((np.repeat(np.repeat(docs, runs), windows),
                                 np.repeat(rows, windows), _places(first, windows), hashes))
        yield from _settled(held)

    return (
        texts.select("doc_id", "row", "text")
        .mapInArrow(deal, "bucket int, known boolean, docs binary, rows binary, runs binary, "
                          "first binary, windows binary, hashes binary")
        .repartitionById(partitions, (F.col("bucket") / _BUCKETS).cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(settle, "row long, first long, windows long")
    )


def _settled(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """The repeated windows of a bucket, whose arrays are taken out of ``held``."""
    if not held:
        return
    docs, rows, place, hashes = map(np.concatenate, zip(*held, strict=True))
    held.clear()
    again = np.flatnonzero(_earlier(hashes, docs))
    if len(again):
        again = again[np.lexsort((place[again], rows[again]))]
        cuts = _breaks(rows[again], place[again])
        yield _spans(rows[again][cuts[:-1]], place[again][cuts[:-1]], np.diff(cuts))


#: Of a bucket's documents: ids, rows and numbers of runs; of runs: first window and number of
#: windows; of windows: hashes.
_KINDS = ("<i8", "<i8", "<u4", "<u4", "<u4", "<u8")


def _breaks(rows: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where each run of neighbouring windows of a row starts, and the end."""
    new = (rows[1:] != rows[:-1]) | (place[1:] != place[:-1] + 1)
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows)]])


def _places(first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    ends = np.cumsum(windows, dtype=np.int64)
    return np.arange(ends[-1]) + np.repeat(first - (ends - windows), windows)


def _spans(rows: np.ndarray, first: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(x.astype(np.int64)) for x in (rows, first, windows)], ["row", "first", "windows"])


def _packed(known: bool, bucket: np.ndarray, ids: np.ndarray, rows: np.ndarray,
            place: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket. Windows that are settled already need no hashes."""
    out = []
    for a, b in pairwise(_runs(bucket).tolist()):
        runs = _breaks(rows[a:b], place[a:b])
        starts = a + runs[:-1]
        docs = _runs(rows[starts])
        parts = (ids[starts[docs[:-1]]], rows[starts[docs[:-1]]], np.diff(docs), place[starts],
                 np.diff(runs), hashes[a:0 if known else b])
        out.append((int(bucket[a]), known,
                    *(x.astype(kind).tobytes() for x, kind in zip(parts, _KINDS, strict=True))))
    kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * len(_KINDS))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)],
        ["bucket", "known", "docs", "rows", "runs", "first", "windows", "hashes"])


def remove_repeated_passages(docs: DataFrame, size: int = 13, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, kept (the words that stay, joined by a space), n_words,
    n_removed and removed_runs (array of first word and number of words)."""
    texts = ids_and_texts(docs, id_col, text_col).withColumn("row", F.xxhash64("doc_id", "text"))
    found = repeated_windows(texts, size).groupBy("row").agg(
        F.collect_list(F.struct("first", "windows")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            out = []
            for text, found in zip(rows.column("text").to_pylist(),
                                   rows.column("found").to_pylist(), strict=True):
                words, runs = text.encode().split(), []
                for first, stop in sorted((f["first"], f["first"] + f["windows"] + size - 1)
                                          for f in found or ()):
                    if runs and first <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], stop)
                    else:
                        runs.append([first, stop])
                edges = [0, *chain.from_iterable(runs), len(words)]
                kept = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]]
                out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept),
                            [{"first": a, "words": b - a} for a, b in runs]))
            kinds = (pa.string(), pa.int64(), pa.int64(),
                     pa.list_(pa.struct({"first": pa.int64(), "words": pa.int64()})))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(c, kind) for c, kind in
                                          zip(zip(*out, strict=True), kinds, strict=True))],
                ["doc_id", "kept", "n_words", "n_removed", "removed_runs"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(found, "row", "left").select("doc_id", "text", "found").mapInArrow(
        cut, f"doc_id {kind}, kept string, n_words long, n_removed long, "
             "removed_runs array<struct<first: long, words: long>>")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 13-word passages that smaller documents have too, as a digest."""
    return remove_repeated_passages(read_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias(
            "kept_sha256"))
