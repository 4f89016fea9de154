"""Phrase mining: word sequences that occur together far more often than apart, for each language.

Occurrences of phrases are counted in counting quotient filters. A phrase is the sequence of its
words' 64-bit ids. An invertible permutation spreads these over the key space; the top bits of the
result, the quotient, say where in the filter the entry belongs, and all other bits, the remainder,
are kept there, so counts are exact and the ids can be had back. Each step of a task builds filters
sorted by key, and those of the same range of quotients are merged into one.

Phrases grow by one word at a time: one is counted only if all shorter phrases in it may reach the
least count themselves. What may reach it is told by a bit table of fixed size, which can only let
more phrases through, never fewer.

Defined cases: a null text is empty; a null language is ``und``; no phrase crosses a mark or line end;
rows that repeat a document count each; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.llm.corpus import read_documents, steps
from retainly.session import checkpoint_dir

LONGEST = 4
QUOTIENT_BITS = 16

_SLOT_BITS = 18  # the bit table has 2**18 words of 64 bits, two megabytes
_LOWER = bytes(range(256)).lower()
_MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pieces(text: str) -> list[list[bytes]]:
    """The words of each piece of a text between marks and line ends, in lower case."""
    plain = text.encode().translate(_LOWER).translate(_MARKS)
    return [list(filter(None, piece.split(b" "))) for piece in plain.split(b"\n")]


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``a``, its occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            found: dict[str, Counter] = {}
            for lang, text in zip(*(rows.column(c).to_pylist() for c in ("lang", "text")),
                                  strict=True):
                found.setdefault(lang, Counter()).update(chain.from_iterable(pieces(text)))
            for lang, words in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()),
                     pa.array(list(words), pa.binary()).cast(pa.string()),
                     pa.array(list(words.values()), pa.int64())], ["lang", "word", "a"])

    return texts.select("lang", "text").mapInArrow(run, "lang string, word string, a long").groupBy(
        "lang", "word").agg(F.sum("a").alias("a"))


def word_id(word: bytes, lang_seed: int) -> int:
    return xxhash.xxh64_intdigest(word, lang_seed)


def _lang_seed(lang: str, attempt: int) -> int:
    return xxhash.xxh64_intdigest(lang.encode(), attempt)


def with_ids(words: DataFrame) -> tuple[DataFrame, int]:
    """``words`` with an ``id`` that no two of them share, and the seed that made them differ."""
    kinds = words.schema

    for attempt in count():
        def run(batches: Iterator[pa.RecordBatch], attempt: int = attempt) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                seeds: dict[str, int] = {}
                ids = []
                for lang, word in zip(*(rows.column(c).to_pylist() for c in ("lang", "word")),
                                      strict=True):
                    if lang not in seeds:
                        seeds[lang] = _lang_seed(lang, attempt)
                    ids.append(word_id(word.encode(), seeds[lang]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.array(ids, np.uint64).view(np.int64))],
                    [*rows.schema.names, "id"])

        named = words.mapInArrow(run, type(kinds)([*kinds.fields]).add("id", "long")).checkpoint()
        if named.groupBy("id").count().where("count > 1").isEmpty():
            return named, attempt


def bit_table(keys: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit set for each 64-bit ``key``; others may share it."""
    slot = F.shiftrightunsigned("key", 64 - _SLOT_BITS)
    bit = F.shiftrightunsigned("key", 58 - _SLOT_BITS).bitwiseAND(63).cast("int")
    found = keys.select(slot.alias("slot"), F.expr("1L").alias("one"), bit.alias("bit")).groupBy(
        "slot").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    table = np.zeros(1 << _SLOT_BITS, np.uint64)
    table[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = table[keys >> np.uint64(64 - _SLOT_BITS)]
    return (bits >> (keys >> np.uint64(58 - _SLOT_BITS) & np.uint64(63)) & np.uint64(1)) > 0


def permuted(ids: np.ndarray) -> np.ndarray:
    """Rows of word ids with the first id hidden under a hash of the others; its own inverse."""
    key = np.zeros(len(ids), np.uint64)
    for column in ids.T[1:]:
        key = _mix(key + column + np.uint64(1))
    return np.column_stack([ids[:, 0] ^ key, ids[:, 1:]])


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sums of their counts."""
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    first = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1])
    return keys[first], np.add.reduceat(counts[order], first)


_LOW = np.uint64(64 - QUOTIENT_BITS)


def filter_rows(ids: np.ndarray, ranges: int) -> pa.RecordBatch:
    """The filter of these phrases, a row for each range of quotients.

    A row has the number of entries for each quotient of its range, and their remainders and counts
    in ascending order of keys.
    """
    keys, counts = _merged(permuted(ids), np.ones(len(ids), np.int64))
    width = (1 << QUOTIENT_BITS) // ranges
    runs = np.bincount(keys[:, 0] >> _LOW, minlength=1 << QUOTIENT_BITS)
    keys[:, 0] &= (np.uint64(1) << _LOW) - np.uint64(1)
    ends = np.concatenate([[0], np.cumsum(runs)])[::width]
    rows = [(k, runs[k * width:(k + 1) * width].astype("<u4").tobytes(),
             _packed(keys[a:b]), counts[a:b].astype("<u4").tobytes())
            for k, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if b > a]
    return pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True))],
                                      ["range", "runs", "remainders", "counts"])


def _packed(keys: np.ndarray) -> bytes:
    """Remainders without the bytes that the quotient stands for."""
    first = np.ascontiguousarray(keys[:, 0]).astype("<u8").view(np.uint8).reshape(-1, 8)
    return (first[:, :8 - QUOTIENT_BITS // 8].tobytes()
            + np.ascontiguousarray(keys[:, 1:]).astype("<u8").tobytes())


def filter_entries(part: int, ranges: int, runs: bytes, remainders: bytes,
                   counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of one row of a filter."""
    sizes, amounts = np.frombuffer(runs, "<u4"), np.frombuffer(counts, "<u4").astype(np.int64)
    kept = 8 - QUOTIENT_BITS // 8
    first = np.zeros((len(amounts), 8), np.uint8)
    first[:, :kept] = np.frombuffer(remainders, np.uint8, kept * len(amounts)).reshape(-1, kept)
    quotient = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    quotient += np.uint64(part * ((1 << QUOTIENT_BITS) // ranges))
    rest = np.frombuffer(remainders, "<u8", offset=kept * len(amounts)).reshape(len(amounts), -1)
    return np.column_stack([first.view("<u8")[:, 0] | quotient << _LOW, rest]), amounts


def phrase_counts(texts: DataFrame, words: int, seed: int, known: list[np.ndarray],
                  least: int) -> DataFrame:
    """``ids`` and ``a`` of the phrases of so many words that occur ``least`` times or more.

    ``known[k]`` is the bit table of the phrases of ``k + 1`` words that may do so.
    """
    session = texts.sparkSession
    tables = session.sparkContext.broadcast(known)
    partitions = int(session.conf.get("spark.sql.shuffle.partitions"))
    ranges = 1 << min(QUOTIENT_BITS, (4 * partitions).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds: dict[str, int] = {}
        for rows in steps(batches):
            ids, sizes = [], []
            for lang, text in zip(*(rows.column(c).to_pylist() for c in ("lang", "text")),
                                  strict=True):
                if lang not in seeds:
                    seeds[lang] = _lang_seed(lang, seed)
                found = pieces(text)
                sizes += map(len, found)
                ids.append(np.fromiter(map(word_id, chain.from_iterable(found), repeat(seeds[lang])),
                                       np.uint64))
            found = _phrases(np.concatenate(ids), np.array(sizes), words, tables.value)
            if len(found):
                yield filter_rows(found, ranges)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = [], None
        for batch in batches:
            for k, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if k != part and held:
                    yield frequent(held)
                    held = []
                part = k
                held.append(filter_entries(k, ranges, *row))
        if held:
            yield frequent(held)

    def frequent(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = _merged(*map(np.concatenate, zip(*held, strict=True)))
        often = counts >= least
        ids = permuted(keys[often])
        ends = np.arange(0, ids.size + 1, words, dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.ravel().view(np.int64))),
             pa.array(counts[often])], ["ids", "a"])

    return (
        texts.select("lang", "text")
        .mapInArrow(build, "range long, runs binary, remainders binary, counts binary")
        .repartition("range").sortWithinPartitions("range")
        .mapInArrow(merge, "ids array<long>, a long")
    )


def _phrases(ids: np.ndarray, sizes: np.ndarray, words: int, known: list[np.ndarray]) -> np.ndarray:
    """All phrases of so many words within pieces whose shorter phrases are all known."""
    starts = np.repeat(np.arange(len(sizes)), sizes)
    last = len(ids) - words + 1
    if last <= 0:
        return np.empty((0, words), np.uint64)
    inside = starts[:last] == starts[words - 1:]
    for shorter, table in enumerate(known, 1):
        length = len(ids) - shorter + 1
        keys = permuted(np.column_stack([ids[k:length + k] for k in range(shorter)]))[:, 0]
        fits = _marked(table, keys)
        for k in range(words - shorter + 1):
            inside &= fits[k:last + k]
    places = np.flatnonzero(inside)
    return np.column_stack([ids[places + k] for k in range(words)])


def _keys(phrases: DataFrame) -> DataFrame:
    """The permuted first id of each phrase, as the bit tables know them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                ids = rows.column("ids").flatten().to_numpy().view(np.uint64)
                keys = permuted(ids.reshape(rows.num_rows, -1))[:, 0]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    return phrases.select("ids").mapInArrow(run, "key long")


def scored(counts: DataFrame, swallowed_percent: int) -> DataFrame:
    """The phrases of two words or more with a, l, r and score, without those that mostly occur in a
    longer one. ``counts`` has ids and a of all frequent phrases, single words included."""
    phrases = counts.where(F.size("ids") > 1)
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = (
        cuts.withColumns({"first": F.slice("ids", 1, F.col("k")),
                          "rest": F.expr("slice(ids, k + 1, size(ids) - k)")})
        .join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
    )
    score = F.expr("2000000 * cast(a as decimal(20)) div (l + r)")
    best = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), n -> transform("
        "sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))"))
    inside = phrases.where(F.size("ids") > 2).select(inner.alias("ids"), F.col("a").alias("outer"))
    inside = inside.groupBy("ids").agg(F.max("outer").alias("outer"))
    swallowed = F.expr(f"100 * cast(outer as decimal(20)) >= {swallowed_percent} * cast(a as decimal(20))")
    return best.join(inside, "ids", "left").where(~F.coalesce(swallowed, F.lit(False))).select(
        "ids", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000, swallowed_percent: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` is how often a phrase occurs, ``l`` and ``r`` how often the parts of its weakest cut do,
    and ``n`` how many words the language has. The score is 2,000,000 * a / (l + r), rounded down.
    A phrase goes if a longer one holds ``swallowed_percent`` of its occurrences.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words, seed = with_ids(word_counts(texts))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    often = words.where(F.col("a") >= least)

    grow: Callable[[DataFrame], np.ndarray] = lambda found: bit_table(_keys(found))
    levels = [often.select(F.array("id").alias("ids"), "a")]
    known = [grow(levels[0])]
    for size in range(2, LONGEST + 1):
        levels.append(phrase_counts(texts, size, seed, known, least).checkpoint())
        known.append(grow(levels[-1]))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)

    found = scored(counts, swallowed_percent).select("*", F.posexplode("ids").alias("place", "id"))
    named = found.join(often.select("id", "lang", "word"), "id").groupBy(
        "ids", "lang", "a", "l", "r", "score").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))),
                                 lambda w: w["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among all documents."""
    return mine_phrases(read_documents(spark, sf_dir))
