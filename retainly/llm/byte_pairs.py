"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

Every distinct piece of text is encoded once. Pieces of similar length form the rows of a matrix and
take each step together: a tree above each row holds the lowest (rank, place) among its adjacent
pairs, so its root names the leftmost pair that merges first. A merge changes three leaves, each
mended on its path to the root, and goes on until no pair in the row merges.

Defined cases: a null text is empty and has no ids; special tokens of the vocabulary that a text
spells out become their own ids and decode to the same text; truncation and padding never apply.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from retainly.llm.corpus import ids_and_texts, read_documents, steps, tokenizer_json
from retainly.llm.encoding import Encode, WordwiseEncoder, splits_at_spaces

#: The split rule of byte-level vocabularies: contractions, words, numbers, signs, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Matrix cells that are worked on at once.
_CELLS = 1 << 17

#: Bytes of text encoded at once, and distinct words that a worker process remembers.
_STEP_BYTES = 2 << 20
_WORDS = 250_000


def byte_letters() -> list[str]:
    """The letter that a byte-level vocabulary writes for each byte.

    Visible Latin-1 characters stand for themselves; the others follow from code point 256.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class BytePairs:
    """The merges of a byte-level vocabulary in the format of the tokenizers library."""

    def __init__(self, vocabulary_json: str):
        rules = json.loads(vocabulary_json)
        if rules["model"]["type"] != "BPE" or not splits_at_spaces(vocabulary_json):
            raise ValueError("a byte-level BPE vocabulary without a normaliser is needed")
        letters = byte_letters()
        value = {letter: b for b, letter in enumerate(letters)}
        vocab: dict[str, int] = rules["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in rules.get("added_tokens", [])}
        self.tokens = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.tokens[i] = bytes(value[c] for c in token if c in value)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self._byte_ids = np.array([vocab[letter] for letter in letters], np.int64)

        pairs = [m.split(" ") if isinstance(m, str) else m for m in rules["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self._none = len(pairs)

        self._split = regex.compile(SPLIT)
        longest_first = sorted(self.special, key=len, reverse=True)
        self._specials = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") \
            if self.special else None

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self._pieces(text) for text in texts]
        known = self._encode_pieces(set().union(*cut)) if cut else {}
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")

    def _pieces(self, text: str) -> list[str]:
        if self._specials and any(token in text for token in self.special):
            parts = self._specials.split(text)
            return [piece for part in parts for piece in
                    ([part] if part in self.special else self._split.findall(part))]
        return self._split.findall(text)

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        out = {p: self.special[p].to_bytes(4, "little") for p in pieces & self.special.keys()}
        rows = sorted(((p.encode(), p) for p in pieces if p not in out), key=lambda x: len(x[0]))
        start = 0
        while start < len(rows):
            width = 1 << max(1, len(rows[start][0]) - 1).bit_length()
            stop = start + 1
            while (stop < len(rows) and len(rows[stop][0]) <= width
                   and (stop - start) * width < _CELLS):
                stop += 1
            some = rows[start:stop]
            out.update(zip((p for _, p in some), self._merge([b for b, _ in some], width),
                           strict=True))
            start = stop
        return out

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; one above all ranks where it has none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), self._none - 1)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0),
                        self._ranks[at], self._none)

    def _merge(self, rows: list[bytes], width: int) -> list[bytes]:
        sizes = np.array([len(r) for r in rows])
        ids = np.full((len(rows), width + 1), -1, np.int64)  # the last place stands for the end
        ids[np.arange(width + 1) < sizes[:, None]] = \
            self._byte_ids[np.frombuffer(b"".join(rows), np.uint8)]
        following = np.tile(np.arange(1, width + 2), (len(rows), 1))
        before = np.tile(np.arange(-1, width), (len(rows), 1))

        none = self._none * width
        tree = np.full((len(rows), 2 * width), none, np.int64)
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(ranks < self._none, ranks * width + np.arange(width), none)
        level = width
        while level > 1:
            tree[:, level // 2:level] = tree[:, level:2 * level].reshape(
                len(rows), level // 2, 2).min(axis=2)
            level //= 2

        row = np.flatnonzero(tree[:, 1] < none)
        while len(row):
            rank, place = np.divmod(tree[row, 1], width)
            gone = following[row, place]
            after = np.minimum(following[row, gone], width)
            ids[row, place] = self._merged[rank]
            ids[row, gone] = -1
            following[row, place] = after
            before[row, after] = place
            self._set(tree, row, gone, np.full(len(row), none))
            self._set(tree, row, place, self._leaf(ids[row, place], ids[row, after], place, width))
            left = before[row, place]
            some = left >= 0
            at, left = row[some], left[some]
            self._set(tree, at, left, self._leaf(ids[at, left], ids[at, place[some]], left, width))
            row = row[tree[row, 1] < none]

        kept = ids >= 0
        flat = ids[kept].astype("<u4").tobytes()
        ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]) * 4
        return [flat[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray,
              width: int) -> np.ndarray:
        ranks = self._pair_ranks(left, right)
        return np.where(ranks < self._none, ranks * width + place, self._none * width)

    @staticmethod
    def _set(tree: np.ndarray, row: np.ndarray, place: np.ndarray, value: np.ndarray) -> None:
        """Sets one leaf in each of the rows and mends the minima above it."""
        node = place + tree.shape[1] // 2
        tree[row, node] = value
        for _ in range((tree.shape[1] // 2).bit_length() - 1):
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])


@lru_cache(maxsize=2)  # a worker process keeps its words from task to task
def _encoder(vocabulary_json: str) -> tuple[BytePairs, Encode]:
    pairs = BytePairs(vocabulary_json)
    return pairs, WordwiseEncoder(
        pairs.encode, lambda words: pairs.encode([" " + word for word in words]),
        most_words=_WORDS)


def encode_documents(docs: DataFrame, vocabulary_json: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in steps(batches, most=_STEP_BYTES):
            ids = _encoder(vocabulary_json)[1](rows.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = ids_and_texts(docs, id_col, text_col)
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
                                    "ids binary")


def decode_documents(encoded: DataFrame, vocabulary_json: str) -> DataFrame:
    """Digests of every document of ``encode_documents`` and of the text that its ids decode to:
    doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _encoder(vocabulary_json)[0]
        decimal = [str(i) for i in range(len(pairs.tokens))]
        for rows in steps(batches, "ids", _STEP_BYTES):
            out = []
            for packed in rows.column("ids").to_pylist():
                ids = array("I", packed)
                listed = ",".join(map(decimal.__getitem__, ids))
                out.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                            hashlib.sha256(pairs.decode(ids).encode()).hexdigest()))
            sizes, listed, decoded = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(listed),
                 pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(
        decode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    vocabulary = tokenizer_json()
    return decode_documents(encode_documents(read_documents(spark, sf_dir), vocabulary), vocabulary)
