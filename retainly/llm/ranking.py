"""Ranked lexical search: the documents that best match the words of each query, without random access.

Every task turns its documents into lists, one for each term that a query uses, in descending order of
impact (what the term adds to a document's score). A query's lists are read in parallel from the top.
What was read of a document is the lower end of its score; the upper end adds, for every list that it
has not been met in, the impact next in that list. Reading goes on until no document that may rank
among the best, ties included, has a term left to be met, so ranks and scores are final. Scores that a
task has found already raise the bar for its next documents.

The collection's figures (documents, terms, documents with a term) are counted by Spark before. Queries
go in blocks of bounded size, each against all documents.

Defined cases: a null text has no terms, and neither a query nor a document without terms is in the
result; equal scores go by ascending ``doc_id``, null last; repeated queries and documents are ranked
each; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.llm.corpus import ids_and_texts, read_documents, steps
from retainly.session import checkpoint_dir

#: A block of queries ends with the query that reaches one of these.
BLOCK_QUERIES = 1000
BLOCK_BYTES = 4 << 20

_FIRST_READ = 64  # entries of each list; every further read goes four times as deep

#: Letters and digits, with A-Z in lower case, and all bytes of other characters; the rest ends a term.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order and with repeats."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The queries with terms as (id, how often each term occurs), in blocks of bounded size."""
    block, size = [], 0
    for query, text in queries.select(id_col, text_col).toLocalIterator():
        wanted = Counter(terms(text))
        if wanted:
            block.append((query, wanted))
            size += len(text)
        if len(block) == BLOCK_QUERIES or size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def postings(texts: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats), ``terms`` (those that have a number) and ``tf``, for
    every document with at least one term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            split = [terms(text) for text in rows.column("text").to_pylist()]
            n = np.array([*map(len, split)], np.int64)
            found = np.fromiter(map(numbers.get, chain.from_iterable(split), repeat(-1)), np.int64)
            pairs = np.repeat(np.arange(len(n)), n) * len(numbers) + found
            pairs, tf = np.unique(pairs[found >= 0], return_counts=True)
            owner, term = np.divmod(pairs, len(numbers))
            ends = pa.array(np.searchsorted(owner, np.arange(len(n) + 1)), pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, tf))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n), *lists],
                ["doc_id", "n", "terms", "tf"]).filter(pa.array(n > 0))

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n long, terms array<int>, tf array<int>")


def best_matches(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, top: int,
                 floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among the ``top`` and their scores, ties with the last included.

    A list has numbers of documents and impacts in descending order. Scores below ``floor`` are of no
    interest.
    """
    lower = np.zeros(documents, np.int64)
    before, depth = 0, _FIRST_READ
    while True:
        for docs, impacts in lists:
            lower[docs[before:depth]] += impacts[before:depth]
        following = [int(impacts[depth]) if len(impacts) > depth else 0 for _, impacts in lists]
        unmet = np.full(documents, sum(following))
        for (docs, _), impact in zip(lists, following, strict=True):
            if impact:
                unmet[docs[:depth]] -= impact
        least = floor
        if documents > top:
            least = max(floor, int(np.partition(lower, documents - top)[documents - top]))
        if not ((unmet > 0) & (lower + unmet >= least)).any():
            found = np.flatnonzero(lower >= least)
            return found, lower[found]
        before, depth = depth, 4 * depth


def _ranked(found: DataFrame, block: list[tuple], numbers: dict[bytes, int], weights: np.ndarray,
            documents: int, all_terms: int, top: int) -> DataFrame:
    """``query`` (its place in the block), ``doc_id`` and ``score`` of all that may be in the result."""
    wanted = [[(numbers[term], times) for term, times in query.items()] for _, query in block]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(wanted), top), np.int64)  # each query's best scores so far, ascending
        for rows in batches:
            if not rows.num_rows:
                continue
            rows = rows.take(pc.sort_indices(rows.column("doc_id")))  # so that ties go by place
            length = 100 - 25 + 25 * rows.column("n").to_numpy() * documents // all_terms
            owner = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows.column("terms")))
            term = rows.column("terms").flatten().to_numpy()
            tf = rows.column("tf").flatten().to_numpy().astype(np.int64)
            impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[owner]))
            order = np.lexsort((-impact, term))
            owner, impact = owner[order], impact[order]
            ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
            for place, query in enumerate(wanted):
                lists = [(owner[ends[t]:ends[t + 1]], impact[ends[t]:ends[t + 1]] * times)
                         for t, times in query if ends[t] < ends[t + 1]]
                docs, scores = best_matches(lists, rows.num_rows, top, max(1, int(best[place, 0])))
                if len(docs):
                    first = np.lexsort((docs, -scores))[:top]
                    docs, scores = docs[first], scores[first]
                    best[place] = np.sort(np.concatenate([best[place], scores]))[-top:]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(docs), place)), rows.column("doc_id").take(pa.array(docs)),
                         pa.array(scores)], ["query", "doc_id", "score"])

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.where(F.size("terms") > 0).mapInArrow(run, f"query long, doc_id {kind}, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id",
           text_col: str = "text", query_id_col: str = "item_id",
           query_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of each query: item_id, rank, doc_id and score."""
    session = docs.sparkSession
    checkpoint_dir(session)
    texts = ids_and_texts(docs, id_col, text_col)
    query_kind = queries.schema[query_id_col].dataType.simpleString()
    blocks = []
    for block in query_blocks(queries, query_id_col, query_text_col):
        numbers = {term: k for k, term in enumerate(sorted({t for _, query in block for t in query}))}
        found = postings(texts, numbers).checkpoint()
        n, all_terms = found.agg(F.count(F.lit(1)), F.sum("n")).first()
        weights = np.zeros(len(numbers), np.int64)
        for term, df in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
        ranked = _ranked(found, block, numbers, weights, n, all_terms or 1, top)
        place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = session.createDataFrame([(k, query) for k, (query, _) in enumerate(block)],
                                        f"query long, item_id {query_kind}")
        blocks.append(
            ranked.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
            .join(names, "query").select("item_id", "rank", "doc_id", "score"))
    if not blocks:
        kind = texts.schema["doc_id"].dataType.simpleString()
        return session.createDataFrame([], f"item_id {query_kind}, rank int, doc_id {kind}, score long")
    return reduce(DataFrame.unionByName, blocks)


def ranked_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return search(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
