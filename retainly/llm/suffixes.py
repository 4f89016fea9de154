"""Suffix-array dedup: bytes covered by a long string that also starts elsewhere are removed.

Comparing all suffixes of a corpus at once is not a job for one machine, so the work is first split
by content. Every window of ``size`` bytes picks as its anchor the string in it, of a quarter of the
length, that has the smallest hash. Equal windows pick equal anchors at equal places, so only the stretches
around anchors that occur again can hold repeats. Stretches that are equal throughout are known by
their digest; one of each kind goes on, with all that differ from it somewhere.

There, suffixes are sorted column by column: each round inserts one symbol in front of every
stretch, sorts the stretches by it while keeping the order of the round before (the column's
Burrows-Wheeler order), and updates the common prefix of neighbours. Where that reaches ``size``, a
window starts in both. The stretches are aligned at their anchors, so equal windows meet in the
same round, and a task holds one column's order and prefixes at a time. Columns reach the tasks
through Spark's sorted shuffle files.

Defined cases: a null text is empty; texts shorter than ``size`` keep every byte; an overlap of a
string with itself counts; rows that repeat a ``doc_id`` are documents of their own; kept bytes may
end inside a character, so they are returned as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retainly.llm.corpus import read_documents, steps
from retainly.session import checkpoint_dir

_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_STRETCH_BITS = 18  # a text is scanned in runs of so many positions; memory follows this
_MASK = np.uint64((1 << _STRETCH_BITS) - 1)
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)
_POWERS = np.cumprod(np.full(1 << _STRETCH_BITS, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(1 << _STRETCH_BITS, pow(_BASE, -1, 1 << 64), np.uint64))


def anchor_bytes(size: int) -> int:
    """The length of an anchor among windows of ``size`` bytes."""
    return size // 4


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(27))


def anchors(text: bytes, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The windows of a text by their anchor, as arrays: first window, number of windows, place of
    the anchor after the first window, hash of the anchor, hash of all bytes of the windows."""
    most, inner = (1 << _STRETCH_BITS) - size, anchor_bytes(size)
    for start in range(0, len(text) - size + 1, most):
        part = np.frombuffer(text, np.uint8, min(len(text) - start, most + size - 1), start)
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(_VALUES[part] * _POWERS[:len(part)])])
        grams = _mix((sums[inner:] - sums[:-inner]) * _INVERSES[:len(sums) - inner])
        least = (grams & ~_MASK) | np.arange(len(grams), dtype=np.uint64)
        width, reach = size - inner + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[:reach - width], least[width - reach:])
        place = (least & _MASK).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        after = np.append(first[1:], len(place))
        whole = _mix((sums[after + size - 1] - sums[first]) * _INVERSES[first])
        yield (first + start, after - first, place[first] - first,
               grams[place[first]].view(np.int64), whole.view(np.int64))


def anchor_table(texts: DataFrame, size: int) -> DataFrame:
    """All anchors of ``texts`` (row, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            parts = [(row, *found) for row, text in
                     zip(rows.column("row").to_pylist(), rows.column("text").to_pylist(),
                         strict=True) for found in anchors(text.encode(), size)]
            if parts:
                row, *columns = zip(*parts, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(row, [len(x) for x in columns[0]])),
                     *(pa.array(np.concatenate(column)) for column in columns)],
                    ["row", "first", "windows", "shift", "anchor", "whole"])

    return texts.select("row", "text").mapInArrow(
        run, "row long, first long, windows long, shift long, anchor long, whole long")


def column_repeats(stretches: list[bytes], shifts: list[int], size: int) -> np.ndarray:
    """Which windows also start in another stretch, by stretch and place before the anchor.

    ``shifts`` has the place of the anchor in each stretch. Column ``size - anchor_bytes(size)``
    of the result is the window that starts with the anchor.
    """
    count, left = len(stretches), size - anchor_bytes(size)
    symbols = np.zeros((left + size, count), np.uint16)  # zero: the stretch has no such byte
    for i, (stretch, shift) in enumerate(zip(stretches, shifts, strict=True)):
        symbols[left - shift:left - shift + len(stretch), i] = \
            np.frombuffer(stretch, np.uint8).astype(np.uint16) + 1
    repeated = np.zeros((left + 1, count), bool)
    order = np.arange(count)
    common = np.zeros(count + 1, np.int32)  # with the stretch before in the order; one to spare
    for column in range(left + size - 1, -1, -1):
        inserted = symbols[column, order]
        by_symbol = np.argsort(inserted, kind="stable")
        inserted = inserted[by_symbol]
        longer = np.zeros(count + 1, np.int32)
        cuts = [0, *(np.flatnonzero(np.diff(inserted)) + 1).tolist(), count]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b - a > 1 and inserted[a]:
                longer[a + 1:b] = np.minimum.reduceat(common, by_symbol[a:b] + 1)[:-1] + 1
        order, common = order[by_symbol], longer
        if column <= left:
            same = np.flatnonzero(common[:-1] >= size)
            repeated[column, order[same]] = True
            repeated[column, order[same - 1]] = True
    return repeated.T


def repeated_spans(texts: DataFrame, size: int, batch: int = 4096) -> DataFrame:
    """``row``, ``start`` and ``length`` of spans that cover all repeated strings of ``size``."""
    found = anchor_table(texts, size)
    again = found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"),
    ).where("n > 1").select("anchor", "mixed").checkpoint()  # so that a hot anchor's join can split
    found = found.join(again, "anchor").checkpoint()

    mixed = found.where("mixed")
    kinds = mixed.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "windows", "shift")).alias("one"),
    ).checkpoint()
    copies = mixed.join(kinds.where("n > 1"), ["anchor", "whole"], "left_semi")
    equal = found.where("not mixed").unionByName(copies.select(found.columns))
    chosen = kinds.select("anchor", "one.*").groupBy("row").agg(
        F.collect_set(F.struct("first", "windows", "shift", "anchor")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            out = []
            for row, text, wanted in zip(*(rows.column(c).to_pylist()
                                           for c in ("row", "text", "wanted")), strict=True):
                text = text.encode()
                out += [(w["anchor"], row, w["first"], w["shift"],
                         text[w["first"]:w["first"] + w["windows"] + size - 1]) for w in wanted]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, zip(*out, strict=True))],
                ["anchor", "row", "first", "shift", "stretch"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for rows in batches:
            for item in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                if len(held) >= batch and item[0] != held[-1][0]:
                    yield spans(held)
                    held = []
                held.append(item)
        if held:
            yield spans(held)

    def spans(held: list[tuple]) -> pa.RecordBatch:
        _, row, first, shift, stretches = zip(*held, strict=True)
        repeated = column_repeats(stretches, shift, size)
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (i, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        begin = np.array(first)[i] + start - (size - anchor_bytes(size)) + np.array(shift)[i]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(row, np.int64)[i]), pa.array(begin),
             pa.array(stop - start + size - 1)], ["row", "start", "length"])

    sorted_ = (
        texts.select("row", "text").join(chosen, "row")
        .mapInArrow(cut, "anchor long, row long, first long, shift long, stretch binary")
        .repartition("anchor").sortWithinPartitions("anchor", "row", "first")
        .mapInArrow(compare, "row long, start long, length long")
    )
    return sorted_.unionByName(equal.select(
        "row", F.col("first").alias("start"), (F.col("windows") + size - 1).alias("length")))


def remove_repeated_strings(docs: DataFrame, size: int = 400, id_col: str = "doc_id",
                            text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row for each document: doc_id, kept (the bytes that stay), n_bytes, n_removed, n_spans
    (maximal removed runs), and ``carried``, a struct of the columns named in ``carry``."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
    ).withColumn("row", F.xxhash64("doc_id", "text"))  # tells rows apart also where ids repeat
    spans = repeated_spans(texts, size).groupBy("row").agg(
        F.collect_list(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            out = []
            for text, found in zip(rows.column("text").to_pylist(),
                                   rows.column("spans").to_pylist(), strict=True):
                text, at, kept, runs = text.encode(), 0, [], 0
                end = -1
                for start, stop in sorted((s["start"], s["start"] + s["length"])
                                          for s in found or ()):
                    if start > end:
                        kept.append(text[at:start])
                        runs += 1
                    at = end = max(end, stop)
                rest = b"".join([*kept, text[at:]])
                out.append((rest, len(text), len(text) - len(rest), runs))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("carried"),
                 *map(pa.array, zip(*out, strict=True))],
                ["doc_id", "carried", "kept", "n_bytes", "n_removed", "n_spans"])

    both = texts.join(spans, "row", "left").select("doc_id", "carried", "text", "spans")
    schema = StructType(both.schema.fields[:2]).add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return both.mapInArrow(cut, schema)


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur again, as a digest."""
    return remove_repeated_strings(read_documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
