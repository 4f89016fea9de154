"""MinHash near-dedup: documents whose sets of word shingles are nearly equal, by min-max hashing.

Each permutation of the shingles gives two values of a signature, its minimum and its maximum, so
half as many hashes give signatures of the same length. Bands of the signature put sets into
buckets; two sets that just reach the threshold share none with a chance of about 3 in 10 million.

A bucket may hold a third of all documents, so its pairs are never listed. First all members are
compared with one, the bucket's hub: the set that shares most places in buckets, which is mostly the
text that others were copied from. Members still apart are then compared by what they have more or
less than the hub. Two sets can only be linked if these differences meet in one of their first
shingles (counted in the same order), so a join on those finds every link that is left.

Links are confirmed on the whole sets, held as 64-bit hashes of shingles.

Defined cases: a null text and one without words have an empty set and are linked with nothing; a
text with fewer words than a shingle is one shingle; a null ``doc_id`` names no component unless all
of its ids are null; rows that repeat a ``doc_id`` are returned each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.components import connected_components
from retainly.llm.corpus import ids_and_texts, read_documents, steps
from retainly.session import checkpoint_dir

#: A signature has BANDS bands, each of the minima and maxima of BAND_PERMUTATIONS permutations.
BANDS = 32
BAND_PERMUTATIONS = 3

_ODD = np.random.Generator(np.random.PCG64(11)).integers(
    1, 1 << 63, BANDS * BAND_PERMUTATIONS + 64, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS, _MIXERS = _ODD[:BANDS * BAND_PERMUTATIONS], _ODD[BANDS * BAND_PERMUTATIONS:]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles, ignoring the case of A-Z."""
    words = text.encode().lower().split()
    size = min(shingle_words, len(words))
    if not size:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    sums = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        sums = _mix(sums + values[place:len(sums) + place] * _MIXERS[place % len(_MIXERS)])
    return np.unique(sums)


def band_values(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BANDS`` bucket names for each of the sets, none of which is empty."""
    shingles = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    bands = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        name = np.full(len(sets), band, np.uint64)
        for factor in _FACTORS[band * BAND_PERMUTATIONS:(band + 1) * BAND_PERMUTATIONS]:
            permuted = shingles * factor
            name = _mix(name ^ np.minimum.reduceat(permuted, starts)) * _MIXERS[0]
            name = _mix(name ^ np.maximum.reduceat(permuted, starts)) * _MIXERS[1]
        bands[:, band] = name
    return bands


def signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``set`` (a name that equal sets share; null for the empty one),
    ``n_shingles`` and ``bands`` of ``texts`` (doc_id, text, text_key)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            sets = [shingle_set(t, shingle_words) for t in rows.column("text").to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(sizes)
            bands = band_values([sets[i] for i in some]) if len(some) else np.empty((0, BANDS))
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"),
                 pa.array([_set_name(s) for s in sets], pa.int64()), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(bands.ravel().astype(np.uint64).view(np.int64)))],
                ["doc_id", "text_key", "set", "n_shingles", "bands"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text_key", "text").mapInArrow(
        run, f"doc_id {kind}, text_key long, set long, n_shingles long, bands array<long>")


def _set_name(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def shingle_table(texts: DataFrame, marked: DataFrame, wanted: DataFrame,
                  shingle_words: int) -> DataFrame:
    """``set`` and ``shingles`` of the ``wanted`` sets, read again from one text of each."""
    one = marked.join(wanted, "set", "left_semi").groupBy("set").agg(
        F.min("text_key").alias("text_key")).select("text_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            sets = [shingle_set(t, shingle_words) for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_name(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["set", "shingles"])

    return (
        texts.join(one.distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
        .select("text").mapInArrow(run, "set long, shingles array<long>")
        .groupBy("set").agg(F.first("shingles").alias("shingles"))
    )


def _most_apart(a: Column, b: Column, percent: int) -> Column:
    """How many shingles linked sets of these sizes may differ by, in both directions together.

    100 * common >= percent * union means (100 + percent) * common >= percent * (a + b).
    """
    least_common = F.ceil((a + b) * percent / (100 + percent))
    return a + b - 2 * least_common


def near_links(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a`` and ``b`` that join all sets of a bucket which a chain of true links joins.

    ``shared`` has set and bucket, for buckets of several sets; ``sets`` has set and shingles.
    """
    sizes = shared.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"))
    ranks = shared.join(sizes, "bucket").groupBy("set").agg(F.sum("members").alias("shares"))
    hubs = shared.join(ranks, "set").groupBy("bucket").agg(
        F.max(F.struct("shares", "set"))["set"].alias("hub"))
    stars = shared.join(hubs, "bucket").where("set <> hub").select("set", "hub").distinct()

    mine, theirs = F.col("shingles"), F.col("hub_shingles")
    more, less = F.array_except(mine, theirs), F.array_except(theirs, mine)
    compared = (
        stars.join(sets, "set").join(sets.toDF("hub", "hub_shingles"), "hub")
        .select("set", "hub", F.size(mine).cast("long").alias("n"),
                F.size(theirs).cast("long").alias("hub_n"),
                F.concat(F.array_sort(more), F.array_sort(less)).alias("apart"))
        .withColumn("linked", F.size("apart") <= _most_apart(F.col("n"), F.col("hub_n"), percent))
        # Sets of the sizes n and n * 100 / percent may differ by most; one more place must meet.
        .withColumn("reach", F.floor(F.col("n") * (100 - percent) / percent).cast("int") + 1)
        .select("set", "hub", "n", "linked", F.size("apart").alias("n_apart"),
                F.slice("apart", 1, F.col("reach")).alias("apart"))
        .checkpoint()
    )
    near_hub = compared.where("linked").select(F.col("set").alias("a"), F.col("hub").alias("b"))

    roots = connected_components(near_hub)
    named = compared.join(roots, F.col("set") == F.col("node"), "left").select(
        compared["*"], F.coalesce("root", "set").alias("root"))
    open_hubs = named.groupBy("hub").agg(
        F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    places = named.join(open_hubs.select("hub"), "hub", "left_semi").select(
        "hub", "set", "n", "n_apart", "root", F.posexplode("apart").alias("place", "shingle"))
    left, right = places.alias("l"), places.alias("r")
    skipped = F.col("l.place") + F.col("r.place")
    rest = F.abs((F.col("l.n_apart") - F.col("l.place")) - (F.col("r.n_apart") - F.col("r.place")))
    candidates = left.join(
        right, (F.col("l.hub") == F.col("r.hub")) & (F.col("l.shingle") == F.col("r.shingle"))
        & (F.col("l.root") < F.col("r.root"))
        & (skipped + rest <= _most_apart(F.col("l.n"), F.col("r.n"), percent))
    ).select(F.col("l.set").alias("a"), F.col("r.set").alias("b")).distinct()
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - common
    confirmed = (
        candidates.join(sets.toDF("a", "a_shingles"), "a").join(sets.toDF("b", "b_shingles"), "b")
        .where(100 * common.cast("long") >= percent * union.cast("long")).select("a", "b")
    )
    return near_hub.unionByName(confirmed)


def near_duplicate_sets(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id and kept.

    Documents are linked if the common part of their sets is ``percent`` or more of the union;
    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches.
    """
    checkpoint_dir(docs.sparkSession)
    texts = ids_and_texts(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    marked = signatures(texts, shingle_words).checkpoint()
    places = marked.where("set is not null").groupBy("set").agg(
        F.first("bands").alias("bands")).select("set", F.explode("bands").alias("bucket"))
    several = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = places.join(several, "bucket", "left_semi").checkpoint()
    sets = shingle_table(texts, marked, shared.select("set").distinct(), shingle_words).checkpoint()

    roots = connected_components(near_links(shared, sets, percent))
    named = marked.groupBy("set").agg(F.min("doc_id").alias("first")).join(
        roots, F.col("set") == F.col("node"), "left").select(
        "set", "first", F.coalesce("root", "set").alias("root"))
    smallest = named.where("set is not null").groupBy("root").agg(
        F.min("first").alias("component_id"))
    names = named.join(smallest, "root").select("set", "component_id")
    component = F.when(F.isnull("set"), F.col("doc_id")).otherwise(F.col("component_id"))
    return marked.join(names, "set", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def minhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document: 85 % common shingles of five words."""
    return near_duplicate_sets(read_documents(spark, sf_dir), percent=85)
