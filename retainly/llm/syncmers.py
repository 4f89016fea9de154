"""Document fingerprints from closed syncmers, with DataFrame functions only.

A run of ``LENGTH`` words is a closed syncmer if its word with the smallest hash starts or ends it.
Whether a run is chosen depends on nothing around it, so a passage yields the same anchors wherever
it stands, at the same distances from each other. The fingerprint holds the smallest hashes of a
text's anchors, and two fingerprints are as alike as the share of common hashes among the smallest
of both.

Words are what stands between white space. A run of more than ``LONGEST`` characters, as in languages
written without spaces, counts as a word for each character, so it has as many anchors. Empty words are put before the first one, so that the
shortest text has an anchor and the start of a text weighs a little more than its end.

Defined cases: a null text is empty, and all empty texts have one fingerprint; of rows that repeat a
``doc_id``, the order follows a hash of their text; rows without a ``doc_id`` come last; a single
document is followed by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.llm.corpus import ids_and_texts, read_documents

LENGTH = 3
SKETCH = 64
LONGEST = 20

_INK = r"[^\s\p{Z}\x85]"
_WORD = f"(?<!{_INK}){_INK}{{1,{LONGEST}}}(?!{_INK})|{_INK}"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column) -> Column:
    """The closed syncmers of a text: an array of ``place`` (their first word, from 0; negative
    where empty words precede the text) and ``hash``, in order."""
    words = F.concat(F.array(*[F.lit("")] * (LENGTH - 1)),
                     F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))

    def choose(hashes: Column) -> Column:
        def run(i: Column) -> list[Column]:
            return [F.get(hashes, i + k) for k in range(LENGTH)]

        starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size(hashes) - LENGTH, F.lit(0))),
                          lambda i: F.least(run(i)[0], run(i)[-1]) <= F.least(*run(i)))
        return F.transform(starts, lambda i: F.struct(
            (i - (LENGTH - 1)).alias("place"), F.hash(*run(i)).alias("hash")))

    return _with(F.transform(words, lambda word: F.hash(word)), choose)


def sketch(text: Column) -> Column:
    """The smallest distinct hashes of a text's anchors, in order."""
    return F.slice(F.sort_array(F.array_distinct(anchors(text)["hash"])), 1, SKETCH)


def as_text(hashes: Column) -> Column:
    """A sketch as a string of eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(
        hashes, lambda h: F.lower(F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of anchors that two texts have in common, from 0 to 1."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    common = F.array_intersect(F.array_intersect(a, b), smallest)
    return F.size(common) / F.size(smallest)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` of the document that follows by descending ``doc_id``; the first one
    follows the last.

    Documents are dealt to ranges of ids, and each range also gets the first document of the range
    that follows, so rows move once and no task sees more than its ranges.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.select(F.percentile_approx(
        -F.col("doc_id"), [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] or []
    bounds = sorted({*bounds})
    halvings = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    known = F.array(*map(F.lit, bounds))

    def narrow(low: Column, step: Column) -> Column:
        at = low + step
        return F.when((at <= len(bounds)) & (F.get(known, at - 1) < -F.col("doc_id")), at).otherwise(low)

    place = F.aggregate(F.array(*map(F.lit, halvings)), F.lit(0), narrow) if bounds else F.lit(0)
    placed = docs.withColumns({
        "range": F.when(F.col("doc_id").isNull(), len(bounds) + 1).otherwise(place),
        "tie": F.xxhash64("text"), "guest": F.lit(False)})
    firsts = placed.groupBy("range").agg(
        F.min(F.struct(-F.col("doc_id"), "tie")).alias("first"))
    everywhere = Window.partitionBy(F.lit(0)).orderBy("range")  # one row for each range
    before = F.coalesce(F.lag("range").over(everywhere), F.max("range").over(
        everywhere.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    guests = (
        placed.join(F.broadcast(firsts.select("range", "first.tie", before.alias("before"))),
                    ["range", "tie"])
        .withColumns({"range": F.col("before"), "guest": F.lit(True)}).drop("before")
    )
    order = Window.partitionBy("range").orderBy("guest", F.col("doc_id").desc_nulls_last(), "tie")
    return placed.unionByName(guests).withColumns(
        {f"next_{c}": F.lead(c).over(order) for c in columns}
    ).where("not guest").drop("range", "tie", "guest")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, whose last half is replaced by as much of
    the start of the next document; with their likeness, and that of the next document."""
    texts = ids_and_texts(docs, id_col, text_col).withColumn("sketch", sketch(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    return (
        with_next(texts, ["text", "sketch"])
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), "sketch", "next_sketch",
                edited.alias("edited"))
        .withColumn("edited_sketch", sketch(F.col("edited")))
        .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                as_text(F.col("sketch")).alias("fingerprint"),
                as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document beside those of its edited text and the next document."""
    return compare_with_edits(read_documents(spark, sf_dir))
