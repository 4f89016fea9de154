"""Encoding whole texts quickly by looking up their space-separated words.

The split rule of byte-level tokenizers always starts a new piece at a single space that stands
between two visible characters. So such words can be encoded one by one, each distinct one once,
and the ids of a text are those of its words in a row.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts to their ids, each as the bytes of little-endian unsigned 32-bit integers.
Encode = Callable[[Sequence[str]], list[bytes]]

_WORD_START = re.compile(r"(?<=\S)(?= \S)")


class WordwiseEncoder:
    """Turns texts into ids (little-endian unsigned 32-bit) through a bounded memory of words.

    ``encode`` maps a list of strings to their ids as bytes; ``encode_words`` does so for words
    that follow a space. Texts in which white space stands beside a space are cut only where a cut
    is safe, and are encoded without the memory.
    """

    def __init__(self, encode: Encode, encode_words: Encode, most_words: int = 500_000):
        self._encode = encode
        self._encode_words = encode_words
        self._most = most_words
        self._words: dict[str, bytes | None] = {}

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        starts = split.offsets.to_numpy()
        places = split.values.dictionary_encode()
        found = places.dictionary.to_pylist()
        which = places.indices.to_numpy().copy()
        if len(self._words) > self._most:
            self._words.clear()
        words = self._words
        new = [w for w in found if w not in words]
        clean = [w for w in new if w and w == w.strip()]
        words.update(dict.fromkeys(new))
        words.update(zip(clean, self._encode_words(clean), strict=True))
        known = [words[w] for w in found]
        firsts = [found[i] for i in which[starts[:-1]].tolist()]

        odd = np.array([ids is None for ids in known] + [False] * len(texts))
        which[starts[:-1]] = np.arange(len(known), len(known) + len(texts))
        unsafe = np.add.reduceat(odd[which], starts[:-1]) > 0
        ids = pa.array(known + self._encode(firsts), pa.large_binary()).take(pa.array(which))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[starts].tolist()
        flat = memoryview(ids.buffers()[2] or b"")
        out = [bytes(flat[a:b]) for a, b in pairwise(ends)]
        for i, first in enumerate(firsts):
            if unsafe[i] or (first != first.rstrip() and len(first) < len(texts[i])):
                out[i] = b"".join(self._encode(_WORD_START.split(texts[i])))
        return out


@lru_cache(maxsize=2)  # a worker process keeps its words from task to task
def library_encoder(tokenizer_json: str) -> Encode:
    """An encoder of the tokenizers library, without added special tokens or truncation.

    Byte-level vocabularies go word by word; any other encodes whole texts.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    if not splits_at_spaces(tokenizer_json):
        return encode
    opens = np.zeros(tokenizer.get_vocab_size() + 1, bool)
    opens[[i for token, i in tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True

    def encode_words(words: Sequence[str]) -> list[bytes]:
        """Many words as one text: each has one space, so a token that opens with it opens a word."""
        out: list[bytes] = []
        for k in range(0, len(words), 5000):
            ids = np.frombuffer(encode([" " + " ".join(words[k:k + 5000])])[0], "<u4")
            cuts = [*(np.flatnonzero(opens[ids]) * 4).tolist(), ids.nbytes]
            flat = ids.tobytes()
            out += [flat[a:b] for a, b in pairwise(cuts)]
        return out

    return WordwiseEncoder(encode, encode_words)


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Whether the vocabulary has the byte-level split rule and changes no text before it."""
    rules = json.loads(tokenizer_json)
    split = rules.get("pre_tokenizer") or {}
    return (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
            and split.get("use_regex", True) and not rules.get("normalizer"))
