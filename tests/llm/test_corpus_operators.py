"""Each corpus operator against a plain version of its rule, on small rows built here.

All texts are made up for the tests; some repeat on purpose.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from retainly.llm import (byte_pairs, exact_dedup, language, packing, quality, simhash, substrings,
                          suffixes, syncmers, token_files)
from retainly.llm.corpus import tokenizer_json

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row int, score string"


def _words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(1, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    shared, twice = _words(1, 130), _words(2, 15)
    texts = [None, "", " \n ", "a", "Ünï  日本語 🙂\tx", shared, shared, shared.upper(),
             _words(3, 40) + " " + shared + " " + _words(4, 30),
             shared + _words(5, 60), f"{twice} {_words(6, 9)} {twice}", twice,
             f"{twice} x {twice}", "ab " * 700, _words(7, 3000), "z" * 900,
             "x <|endoftext|> y<|endoftext|>", shared[:400], shared[:399], shared.replace(" ", "  ")]
    texts += [_words(100 + i, 20 + i) for i in range(40)]
    texts += [_words(100 + i, 20 + i) + " end" for i in range(0, 40, 7)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows in several partitions, with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 7, "b") for i, t in rows], SCHEMA).repartition(
        5, "doc_id").persist()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_json()


@pytest.fixture(scope="module")
def expected_ids(rows, vocabulary) -> dict[int, list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_token_once(docs, vocabulary, expected_ids):
    placed = packing.pack_documents(docs, vocabulary, capacity=512).collect()
    sequences: dict[int, list] = {}
    found: dict[int, int] = Counter()
    for p in placed:
        ids = [*expected_ids[p["doc_id"]], 0]
        assert p["ids_crc32"] == _crc(ids[p["start"]:p["start"] + p["length"]])
        assert len(ids) > 512 or p["piece"] == 0
        found[p["doc_id"]] += p["length"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert found == {i: len(ids) + 1 for i, ids in expected_ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512


def test_open_sequences_close_the_fullest_first():
    open_ = packing.OpenSequences(capacity=10, most_open=2)
    assert open_.add(("a",), 7) is None and open_.add(("b",), 6) is None
    assert open_.add(("c",), 5) == [(("a",), 0)]
    assert open_.add(("d",), 4) == [(("b",), 0), (("d",), 6)]
    assert [*open_.close()] == [[(("c",), 0)]]


def test_token_files_read_back_as_written(spark, docs, vocabulary, expected_ids, tmp_path):
    files = token_files.write_token_files(docs, vocabulary, str(tmp_path / "ids"), end_id=2)
    got = sorted(token_files.read_token_files(spark, files).collect())
    start, expected = 0, []
    for i, ids in sorted(expected_ids.items()):
        expected.append((i, start, len(ids) + 1, _crc([*ids, 2])))
        start += len(ids) + 1
    assert [tuple(r) for r in got] == expected


def test_byte_pairs_equal_the_library_and_round_trip(rows, docs, vocabulary, expected_ids):
    encoded = byte_pairs.encode_documents(docs, vocabulary)
    assert {r["doc_id"]: array("I", r["ids"]).tolist() for r in encoded.collect()} == expected_ids
    texts = dict(rows)
    for r in byte_pairs.decode_documents(encoded, vocabulary).collect():
        assert r["n_tokens"] == len(expected_ids[r["doc_id"]])
        assert r["decoded_sha256"] == hashlib.sha256(
            (texts[r["doc_id"]] or "").encode()).hexdigest()


@pytest.mark.parametrize("share", [0.001, 0.05])
def test_exact_copies(rows, docs, share):
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault("".join(WORDS.findall(t or "")), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    got = exact_dedup.mark_exact_copies(docs, frequent_share=share).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == expected


def test_near_links_connect_what_lies_within_three_bits(spark):
    pick = random.Random(5)
    values = {0}
    for _ in range(12):
        value = pick.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for bit in pick.sample(range(64), pick.choice([1, 2, 3, 3, 4])):
                value ^= 1 << bit
    values = sorted(values)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "bits long"))
    back = dict(zip(signed, values, strict=True))
    got = {v: v for v in values}
    for r in simhash.connected_components(links).collect():
        got[back[r["node"]]] = back[r["root"]]
    names = {(find(v), got[v]) for v in values}
    assert len(names) == len({a for a, _ in names}) == len({b for _, b in names})


def test_fingerprint_is_the_majority_of_shingle_hashes(rows, docs):
    def plain(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{plain(t):016x}" for i, t in rows}
    assert got[6]["component_id"] == got[7]["component_id"] == 5


def test_repeated_passages(rows, docs):
    seen: set[tuple] = set()
    got = {r["doc_id"]: r for r in substrings.remove_repeated_passages(docs).collect()}
    for i, text in rows:
        words = WORDS.findall(text or "")
        windows = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen.update(windows)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i]["kept"], got[i]["n_words"], got[i]["n_removed"]) == (
            kept, len(words), len(gone)), i


def test_repeated_strings(rows, docs):
    texts = {i: (t or "").encode() for i, t in rows}
    count = Counter(t[k:k + 400] for t in texts.values() for k in range(len(t) - 399))
    for r in suffixes.remove_repeated_strings(docs, carry=["row"]).collect():
        text = texts[r["doc_id"]]
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - 399):
            if count[text[k:k + 400]] > 1:
                gone[k + 1:k + 401] = True
        assert r["kept"] == bytes(b for b, g in zip(text, gone[1:], strict=False) if not g)
        assert r["n_removed"] == gone.sum() and r["n_spans"] == (gone[1:] > gone[:-1]).sum()
        assert r["carried"]["row"] == 7


def test_fingerprints_of_edited_texts(rows, docs):
    got = {r["doc_id"]: r for r in syncmers.compare_with_edits(docs).collect()}
    order = [(i, t or "") for i, t in reversed(rows)]
    for k, (i, text) in enumerate(order):
        following, half = order[(k + 1) % len(order)][1], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_next"] <= 1 and got[i]["n_chars"] == len(text)
    assert got[5]["fingerprint"] == got[6]["fingerprint"] and got[6]["near_next"] == 1
    assert got[14]["near_edited"] > 0.2 > got[14]["near_next"]


def test_fingerprints_without_spaces(spark):
    han = ["".join(random.Random(i).choices([chr(c) for c in range(0x4E00, 0x5200)], k=2000))
           for i in range(2)]
    texts = [*han, *(_words(i, 600).replace(" ", sign) for i, sign in enumerate("\t\n\u3000"))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for r in syncmers.compare_with_edits(docs).collect():
        assert r["near_edited"] > 0.15 > r["near_next"], r["doc_id"]


def test_quality_learns_from_lines(spark):
    good = [_words(i, 12).capitalize() + ".\n" + _words(i + 500, 9) for i in range(60)]
    bad = [_words(i + 900, 5) + "\n" + " ".join(w.upper() + "$$$" for w in _words(i, 14).split())
           for i in range(60)]
    texts = good + bad + [None, "", "x" * 50_000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(5, None)],
                                   "doc_id long, quality int")
    chain = quality.fit_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, chain).collect()}
    assert all((scores[i] >= 0.7) == (i < 60) for i in range(120))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    assert {r["doc_id"] for r in quality.keep_good(docs, chain).collect()} >= set(range(60))


def test_phrases_are_longest_matches():
    text, sample = "abcabdxcab", "abdabcab"
    automaton = language.SuffixAutomaton([ord(c) - 96 for c in sample], 26)
    phrases, k = 0, 0
    while k < len(text):
        size = 1
        while k + size < len(text) and text[k:k + size + 1] in sample:
            size += 1
        phrases, k = phrases + 1, k + size
    columns = [np.array([ord(c) - 96]) for c in text]
    assert automaton.phrases(columns).tolist() == [phrases] == [4]


def test_languages_held_out(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}

    def text(seed, alphabet):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(alphabet, k=5)) for _ in range(30))

    rows = [(i, text(i, letters[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(90, None, "aa"), (91, "12 --", "bb"), (92, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(
        docs, language.language_samples(docs)).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[:80])
    assert {got[i]["lang_pred"] for i in (90, 91, 92)} == {"und"}


def test_numbers_and_signs_have_no_language():
    model = language.LanguageModel((("aa", "some words"), ("bb", "other text")))
    assert [lang for lang, _ in model.predict(["½", "Ⅷ 12", "_ 3 ²", "é", "猫", "x"])][:3] == ["und"] * 3
    assert "und" not in [lang for lang, _ in model.predict(["é", "猫", "x"])]


def test_one_row_of_equal_texts_stays(spark):
    rows = [(1, "x y"), (1, "xy"), (1, "x y"), (None, "zz"), (None, "z z"), (2, "w")]
    found = exact_dedup.mark_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = found.where("kept").groupBy("text_sha256").count().collect()
    assert [r["count"] for r in kept] == [1, 1, 1]


def test_language_samples_are_bounded(spark):
    rows = [(None, f"nameless {i}", "aa") for i in range(300)]
    rows += [(1, f"often {i}", "aa") for i in range(300)] + [(2, "stored again", "bb")] * 300
    rows += [(i, f"once {i}", "aa") for i in range(10, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = dict(language.language_samples(docs, folds=1, held_out=1, sample_documents=20))
    assert samples["bb"] == "stored again"
    assert len(samples["aa"].split("\n")) == 20 and "nameless" not in samples["aa"]


def test_empty_tables(spark, docs, vocabulary, tmp_path):
    none = docs.where("false")
    for result in (
        packing.pack_documents(none, vocabulary), exact_dedup.mark_exact_copies(none),
        simhash.near_duplicates(none), substrings.remove_repeated_passages(none),
        suffixes.remove_repeated_strings(none), syncmers.compare_with_edits(none),
        byte_pairs.encode_documents(none, vocabulary), language.identify_languages(none, ()),
        token_files.read_token_files(spark, token_files.write_token_files(
            none, vocabulary, str(tmp_path / "none"))),
    ):
        assert result.where(F.lit(True)).count() == 0


def test_missing_and_repeated_ids(spark, vocabulary, tmp_path):
    text = _words(9, 120)
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (3, "other"), (None, None)],
                                 "doc_id long, text string")
    for result in (
        packing.pack_documents(docs, vocabulary), exact_dedup.mark_exact_copies(docs),
        simhash.near_duplicates(docs), substrings.remove_repeated_passages(docs),
        suffixes.remove_repeated_strings(docs), syncmers.compare_with_edits(docs),
        byte_pairs.encode_documents(docs, vocabulary),
        token_files.read_token_files(spark, token_files.write_token_files(
            docs, vocabulary, str(tmp_path / "ids"))),
    ):
        assert Counter(r["doc_id"] for r in result.collect()) == {None: 2, 3: 3}
