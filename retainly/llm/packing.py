"""Best-fit packing: token pieces laid into training sequences with as little padding as possible.

Texts are encoded where they are read; only a narrow row for each piece is shuffled. Each packing
task keeps a fixed number of open sequences. A bitset has one bit for each amount of free space that
some open sequence has, so the tightest fit for a piece is the lowest set bit at or above its
length. When all places are taken, the fullest open sequence closes first.

Defined cases: a null or empty text has its closing id only; pieces of a document may lie in
different sequences; rows that repeat a ``doc_id`` are packed each; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.corpus import ids_and_texts, read_documents, steps, tokenizer_json
from retainly.llm.encoding import library_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """A bounded set of sequences that still take pieces.

    ``add`` places a piece and returns the pieces of a sequence that this closes, if any.
    """

    def __init__(self, capacity: int, most_open: int):
        self._capacity = capacity
        self._most = most_open
        self._open = 0
        self._by_space: list[list[list[tuple]]] = [[] for _ in range(capacity + 1)]
        self._spaces = 0  # bit s is set while a sequence with s free places is open

    def add(self, piece: tuple, length: int) -> list[tuple] | None:
        fitting = self._spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self._capacity, []
        sequence.append((piece, self._capacity - space))
        space -= length
        if not space:
            return sequence
        self._by_space[space].append(sequence)
        self._spaces |= 1 << space
        self._open += 1
        return self._fullest() if self._open > self._most else None

    def close(self) -> Iterator[list[tuple]]:
        while self._open:
            yield self._fullest()

    def _fullest(self) -> list[tuple]:
        return self._take((self._spaces & -self._spaces).bit_length() - 1)

    def _take(self, space: int) -> list[tuple]:
        sequence = self._by_space[space].pop()
        if not self._by_space[space]:
            self._spaces ^= 1 << space
        self._open -= 1
        return sequence


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes each text, closes it with ``end_id`` and cuts it into pieces of ``capacity`` ids.

    Only a longer document is cut, and its first piece takes what the full ones leave over.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer)
        for rows in steps(batches):
            out = []
            for doc, ids in zip(rows.column("doc_id").to_pylist(),
                                encode(rows.column("text").to_pylist()), strict=True):
                ids += end
                start, stop = 0, len(ids) // 4 % capacity or capacity
                for piece in range(-(-len(ids) // (4 * capacity))):
                    part = ids[4 * start:4 * stop]
                    out.append((doc, piece, start, len(part) // 4, zlib.crc32(part)))
                    start, stop = stop, stop + capacity
            yield _batch(out, ("doc_id", "piece", "start", "length", "ids_crc32"))

    return ids_and_texts(docs, id_col, text_col).mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: int, most_open: int = 4096) -> DataFrame:
    """Places every piece: adds ``sequence_id`` and its ``offset`` in that sequence.

    Pieces are dealt by a hash and taken in its order, which mixes lengths and gives a task that
    runs again the same sequences.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        names = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
        sequences, done = OpenSequences(capacity, most_open), []

        def closed(sequence: list[tuple]) -> None:
            nonlocal number
            done.extend((*piece, number, offset) for piece, offset in sequence)
            number += 1

        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in names[:5]), strict=True)
            for row in rows:
                if full := sequences.add(row, row[3]):
                    closed(full)
            if done:
                yield _batch(done, names)
                done.clear()
        for rest in sequences.close():
            closed(rest)
        if done:
            yield _batch(done, names)

    mixed = F.xxhash64("doc_id", "piece", "ids_crc32")
    return (
        pieces.repartition(mixed)
        .sortWithinPartitions(mixed, "doc_id", "piece", "ids_crc32")
        .mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
    )


def _batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    kinds = [pa.int32() if name == "piece" else pa.int64() for name in names]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], list(names))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``capacity`` ids."""
    return pack(token_pieces(docs, tokenizer, capacity), capacity)


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, sf_dir), tokenizer_json())
