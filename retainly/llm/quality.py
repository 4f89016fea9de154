"""Quality classifier: a linear-chain conditional random field labels every line good or bad.

The score of a line comes from its own features and those of the lines beside it; the chain adds how
often good and bad lines follow each other. Forward-backward marginals, weighted by the length of
their lines, make the share of good text in a document, and a logistic curve turns that share into
the chance that a reader would mark the document as good.

Only documents are labelled, so lines start with the label of their document; in the second fit,
lines of bad documents that look good in the first one count as good.

Defined cases: a null or empty text is one empty line and is scored as such; rows that repeat a
``doc_id`` are scored each; labels that are null are not learned from; without labels of both kinds
no classifier can be fitted, which raises a ValueError.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm.corpus import ids_and_texts, in_fold, read_documents, steps

_UPPER = string.ascii_uppercase.encode()
_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_DIGITS = string.digits.encode()
_SPACE = string.whitespace.encode()
_MARKS = b".,;:'\"()-?!"
FEATURES = 10

#: Longer documents are learned from in stretches of so many lines.
_TRAINING_LINES = 32


def line_features(line: bytes) -> tuple[float, ...]:
    """What a line looks like, as shares of its characters or words."""
    words = line.split()
    if not words:
        return (1.0,) + (0.0,) * (FEATURES - 1)
    size = len(line)
    letters = size - len(line.translate(None, _LETTERS))
    upper = size - len(line.translate(None, _UPPER))
    marks = size - len(line.translate(None, _MARKS))
    digits = size - len(line.translate(None, _DIGITS))
    signs = len(line.translate(None, _LETTERS + _DIGITS + _SPACE + _MARKS))
    count = len(words)
    return (
        0.0,
        upper / max(1, letters),
        5 * signs / size,
        5 * digits / size,
        5 * marks / size,
        sum(map(eq, words, words[1:])) / count,
        1 - len(set(words)) / count,
        sum(len(w) == 1 and not w.isalnum() for w in words) / count,
        min(size / count, 50) / 10,
        math.log1p(count) / 5,
    )


@dataclass(frozen=True)
class LineChain:
    """A fitted field: weights of a line's features, transitions (from, to), and the curve."""
    weights: np.ndarray
    transitions: np.ndarray
    curve: tuple[float, float] = (0.0, 0.0)

    def good_share(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The length-weighted mean of the chance that a line is good, for each document."""
        share = np.empty(len(documents))
        for some in _similar_lengths([len(lines) for lines, _ in documents]):
            x, lengths = _padded([documents[i][0] for i in some])
            good, _ = _marginals(x @ self.weights, lengths, self.transitions)
            for row, i in enumerate(some):
                weight = documents[i][1]
                share[i] = good[row, :len(weight)] @ weight / weight.sum()
        return share

    def score(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        slope, offset = self.curve
        return _sigmoid(slope * self.good_share(documents) + offset)


def document_lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines of a text; a line without length still weighs a little."""
    lines = text.encode().split(b"\n")
    return (np.array([line_features(line) for line in lines]),
            np.array([len(line) + 0.01 for line in lines]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _with_neighbours(lines: np.ndarray) -> np.ndarray:
    around = np.pad(lines, ((1, 1), (0, 0)))
    return np.hstack([lines, around[:-2], around[2:], np.ones((len(lines), 1))])


def _padded(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(lines) for lines in documents])
    x = np.zeros((len(documents), lengths.max(), 3 * FEATURES + 1))
    for row, lines in zip(x, documents, strict=True):
        row[:len(lines)] = _with_neighbours(lines)
    return x, lengths


def _similar_lengths(lengths: list[int], cells: int = 1 << 17) -> Iterator[list[int]]:
    """Indices of documents in groups that waste little when padded to the longest."""
    group: list[int] = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        longest = lengths[i]
        if group and (longest > 2 * lengths[group[0]] or longest * (len(group) + 1) > cells):
            yield group
            group = []
        group.append(i)
    if group:
        yield group


def _marginals(scores: np.ndarray, lengths: np.ndarray,
               transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded chains: the chance of good at each place, and the expected
    number of each transition."""
    count, width = scores.shape
    good = _sigmoid(scores)
    own = np.stack([1 - good, good], axis=2).transpose(1, 0, 2)  # place, chain, state
    step = np.exp(transitions - transitions.max())
    live = np.arange(width)[:, None] < lengths
    forward, backward = np.empty((width, count, 2)), np.ones((width, count, 2))
    forward[0] = own[0]
    for t in range(1, width):
        forward[t] = (forward[t - 1] @ step) * own[t]
        forward[t] /= forward[t].sum(axis=1, keepdims=True)
    for t in range(width - 2, -1, -1):
        before = (backward[t + 1] * own[t + 1]) @ step.T
        before /= before.sum(axis=1, keepdims=True)
        backward[t] = np.where(live[t + 1][:, None], before, 1.0)
    both = forward * backward
    pairs = forward[:-1, :, :, None] * step * (own[1:] * backward[1:])[:, :, None, :]
    pairs /= np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300)
    expected = (pairs * live[1:, :, None, None]).sum(axis=(0, 1))
    return (both[..., 1] / np.maximum(both.sum(axis=2), 1e-300)).T, expected


def _fit_chain(x: np.ndarray, lengths: np.ndarray, labels: np.ndarray,
               rounds: int = 150) -> LineChain:
    """Maximises the penalised conditional likelihood of the line labels with Adam."""
    live = np.arange(x.shape[1]) < lengths[:, None]
    pairs = live[:, 1:]
    before, after = labels[:, :-1][pairs].astype(int), labels[:, 1:][pairs].astype(int)
    seen = np.bincount(2 * before + after, minlength=4).reshape(2, 2)
    size, total = x.shape[2], live.sum()
    lines, scores = x[live], np.zeros(live.shape)
    theta = np.zeros(size + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        weights, transitions = theta[:size], theta[size:].reshape(2, 2)
        scores[live] = lines @ weights
        good, expected = _marginals(scores, lengths, transitions)
        slope = np.concatenate([(labels - good)[live] @ lines, (seen - expected).ravel()])
        slope = slope / total - 1e-4 * theta
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        theta += 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return LineChain(theta[:size], theta[size:].reshape(2, 2))


def _fit_curve(share: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Penalised logistic regression of the document's label on its share of good text."""
    x = np.stack([share, np.ones_like(share)], axis=1)
    theta = np.zeros(2)
    for _ in range(30):
        p = _sigmoid(x @ theta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        theta += np.linalg.solve(hessian, x.T @ (labels - p) - 0.01 * theta)
    return float(theta[0]), float(theta[1])


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> LineChain:
    """A field from documents (features and lengths of lines) marked good (1) or bad (0).

    Without documents of both labels nothing can be told apart: all texts then score the share of good
    ones, which is 1 if none is marked.
    """
    if len({*labels.tolist()}) < 2:
        share = min((labels.sum() + 1) / (len(labels) + 1), 1 - 1e-6)
        return LineChain(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), (0.0, float(np.log(share / (1 - share)))))
    parts = [(lines[k:k + _TRAINING_LINES], label) for (lines, _), label in
             zip(documents, labels, strict=True) for k in range(0, len(lines), _TRAINING_LINES)]
    x, lengths = _padded([lines for lines, _ in parts])
    marks = np.repeat(np.array([label for _, label in parts], float)[:, None], x.shape[1], axis=1)
    chain = _fit_chain(x, lengths, marks)
    good, _ = _marginals(x @ chain.weights, lengths, chain.transitions)
    chain = _fit_chain(x, lengths, np.maximum(marks, good > 0.5))
    return LineChain(chain.weights, chain.transitions, _fit_curve(chain.good_share(documents), labels))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_documents: int = 4000,
                folds: int = 4, held_out: int = 2) -> LineChain:
    """Learns from at most ``sample_documents`` labelled documents outside the held-out fold.

    They are those with the smallest hash of their id; of rows that repeat an id, the first text in
    byte order is used. Only features of their lines reach the caller.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & ~in_fold(F.col("doc_id"), folds, held_out))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            found = [document_lines(text) for text in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("quality"),
                 pa.array([x.astype("<f4").tobytes() for x, _ in found], pa.binary()),
                 pa.array([n.astype("<f4").tobytes() for _, n in found], pa.binary())],
                ["doc_id", "quality", "lines", "lengths"])

    texts = ids_and_texts(docs).join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(
        F.min("text").alias("text"))
    kinds = {name: texts.schema[name].dataType.simpleString() for name in ("doc_id", "quality")}
    rows = texts.select("doc_id", "quality", "text").mapInArrow(
        measure, f"doc_id {kinds['doc_id']}, quality {kinds['quality']}, lines binary, "
                 "lengths binary").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["lines"]))
    return fit([(np.frombuffer(row["lines"], "<f4").reshape(-1, FEATURES).astype(float),
                 np.frombuffer(row["lengths"], "<f4").astype(float)) for row in rows],
               np.array([row["quality"] for row in rows], float))


def score_quality(docs: DataFrame, chain: LineChain, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the chance that the document is good, for every whole text."""
    texts = ids_and_texts(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            found = [document_lines(text) for text in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(chain.score(found))], ["doc_id", "score"])

    return texts.mapInArrow(
        run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, chain: LineChain, least: float = 0.7,
              text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches, text_col):
            scores = chain.score([document_lines(text or "")
                                  for text in rows.column(text_col).to_pylist()])
            yield rows.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document; those of the held-out fold were not learned from."""
    docs = read_documents(spark, sf_dir)
    chain = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, chain).select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
