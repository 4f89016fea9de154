"""Language identification by cross-parsing.

A suffix automaton of sample text for each language knows every string in it. A text is parsed
against each automaton into the longest strings it has; the language that needs the fewest phrases,
normalised by the length of its sample, wins. Texts are parsed in blocks of fixed size, many blocks
at a time, so a long text costs as much for each byte as a short one.

Defined cases: the language is ``und``, with score 0, for a text that is null or has no letter; of
languages that tie, the first in alphabetical order wins; rows that repeat a ``doc_id`` are answered
each; without any labelled text every answer is ``und``.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.llm.corpus import ids_and_texts, in_fold, read_documents, steps

UNKNOWN = "und"
BLOCK = 512

#: Bytes that are no letters in any language count as one kind of gap.
_GAPS = np.isin(np.arange(256), [b for b in range(128)
                                 if b not in string.ascii_lowercase.encode()])


def letters_of(text: str) -> np.ndarray:
    """The bytes of the lower-case text, each run of signs, digits and spaces as one zero."""
    found = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    found = np.where(_GAPS[found], 0, found).astype(np.uint8)
    return found[np.concatenate([[True], (found[1:] > 0) | (found[:-1] > 0)])]


class SuffixAutomaton:
    """Every substring of ``text`` is a path from state 0; ``moves[state, symbol]`` is 0 where no
    substring goes on."""

    def __init__(self, text: list[int], symbols: int):
        moves: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            new, p = len(moves), last
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            while p >= 0 and c not in moves[p]:
                moves[p][c] = new
                p = link[p]
            if p >= 0:
                q = moves[p][c]
                if length[p] + 1 != length[q]:
                    copy = len(moves)
                    moves.append(dict(moves[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    link[q] = copy
                    while p >= 0 and moves[p].get(c) == q:
                        moves[p][c] = copy
                        p = link[p]
                    q = copy
                link[new] = q
            last = new
        self.moves = np.zeros((len(moves), symbols), np.int32)
        for state, ways in enumerate(moves):
            for c, to in ways.items():
                self.moves[state, c] = to

    def phrases(self, columns: list[np.ndarray]) -> np.ndarray:
        """The number of longest matches that each text needs; an unknown symbol is one of its own.

        ``columns[j]`` has the symbol at place ``j`` of each text that is so long, longest first.
        """
        symbols, flat = self.moves.shape[1], self.moves.ravel()
        state = np.zeros(len(columns[0]), np.int64)
        count = np.zeros(len(state), np.int64)
        for column in columns:
            here = state[:len(column)]
            to = flat[here * symbols + column]
            ended = to == 0
            count[:len(column)] += ended | (here == 0)
            state[:len(column)] = np.where(ended, flat[column], to)
        return count


class LanguageModel:
    """The automata of all languages over the bytes that their samples use."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        texts = {language: letters_of(text) for language, text in sorted(samples)}
        used = sorted({0}.union(*(np.unique(t).tolist() for t in texts.values())))
        self._symbol = np.full(256, len(used), np.int64)  # a byte of no sample
        self._symbol[used] = np.arange(len(used))
        self.languages = [*texts]
        self._automata = [SuffixAutomaton(self._symbol[t].tolist(), len(used) + 1)
                          for t in texts.values()]
        self._bits = np.array([np.log2(len(t) + 1) for t in texts.values()])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        out = [(UNKNOWN, 0.0)] * len(texts)
        if not known or not self.languages:
            return out
        symbols = [self._symbol[letters_of(texts[i])] for i in known]
        blocks = [(k, s[a:a + BLOCK]) for k, s in enumerate(symbols)
                  for a in range(0, len(s), BLOCK)]
        blocks.sort(key=lambda block: -len(block[1]))
        owner = np.array([k for k, _ in blocks])
        sizes = np.array([len(s) for _, s in blocks])
        grid = np.zeros((BLOCK, len(blocks)), np.int64)
        for at, (_, s) in enumerate(blocks):
            grid[:len(s), at] = s
        columns = [row[:np.count_nonzero(sizes > j)] for j, row in enumerate(grid[:sizes[0]])]
        cost = np.stack([bits * np.bincount(owner, a.phrases(columns), len(known))
                         for a, bits in zip(self._automata, self._bits, strict=True)])
        best = cost.argmin(axis=0)
        chance = 1 / np.exp2(np.maximum(cost.min(axis=0) - cost, -1000)).sum(axis=0)
        for i, k, p in zip(known, best.tolist(), chance.tolist(), strict=True):
            out[i] = (self.languages[k], p)
        return out


@lru_cache(maxsize=2)  # a worker process builds the automata once
def _model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    return LanguageModel(samples)


def language_samples(docs: DataFrame, folds: int = 5, held_out: int = 0,
                     sample_documents: int = 100, sample_chars: int = 800,
                     ) -> tuple[tuple[str, str], ...]:
    """Sample text of each language in ``docs.lang``, from documents outside the held-out fold.

    At most ``sample_documents`` for each language give ``sample_chars`` characters each,
    from a place that follows from the hash, as many texts may open with the same lines. They are those with the smallest hash of id and text, so rare languages give all they have. Rows
    that repeat both count once; rows without an id can't be told from held-out ones and give none.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                        & F.col("text").rlike(r"\p{L}") & ~in_fold(F.col("doc_id"), folds, held_out)
                        ).withColumn("place", F.xxhash64("doc_id", "text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = usable.select("lang", "place").distinct().withColumn("rank", rank).where(
        F.col("rank") <= sample_documents)
    rows = (
        usable.join(F.broadcast(chosen), ["lang", "place"])
        .select("lang", "place", "doc_id", F.expr(
            f"substring(text, 1 + cast(pmod(place, greatest(length(text) - {sample_chars - 1}, 1)) as int), "
            f"{sample_chars})").alias("text"))
        .distinct().collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["doc_id"], r["text"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    return tuple((language, "\n".join(some)) for language, some in texts.items())


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...],
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text."""
    texts = ids_and_texts(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches):
            languages, scores = zip(*_model(samples).predict(rows.column("text").to_pylist()),
                                    strict=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(languages), pa.array(scores)],
                ["doc_id", "lang_pred", "score"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
                                 "lang_pred string, score double")


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; those of the held-out fold were not learned from."""
    docs = read_documents(spark, sf_dir)
    return identify_languages(docs, language_samples(docs)).select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "lang_pred", "score")
