"""The stages of the corpus pipeline on rows with missing and repeated ids.

All texts are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def _text(seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(120))


def test_one_row_of_each_group_stays_whole(spark, tmp_path):
    twice, unnamed, shared, alone, named = map(_text, range(5))
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (2, shared), (3, shared),
            (3, alone), (None, named), (9, named), (4, twice.capitalize()), (None, unnamed.capitalize())]
    docs = spark.createDataFrame([(i, t, len(t), "en") for i, t in rows],
                                 "doc_id long, text string, n_chars long, lang string")
    docs = docs.withColumn("row_key", F.monotonically_increasing_id())
    for k, stage in enumerate([corpus_pipeline.without_exact_copies,
                               corpus_pipeline.without_near_copies,
                               corpus_pipeline.without_repeated_strings]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
    assert Counter((r["doc_id"], r["text"]) for r in docs.collect()) == Counter(
        [(1, twice), (None, unnamed), (2, shared), (3, alone), (9, named)])
    assert docs.columns == ["doc_id", "text", "n_chars", "lang"]


def test_all_stages_on_small_and_empty_tables(spark, tmp_path):
    rows = [(i, f"{_text(i)}\n{_text(i + 100)}", 9, "mine") for i in range(8)]
    schema = "doc_id long, text string, n_chars long, row_key string"
    for name, some in (("some", rows), ("none", [])):
        spark.createDataFrame(some, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
            f"{tmp_path}/{name}/labels.parquet")
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert {r["doc_id"] for r in packed.collect()} == {r[0] for r in some}
    good = corpus_pipeline.good_documents(spark, spark.createDataFrame(rows, schema), f"{tmp_path}/some")
    assert {r["row_key"] for r in good.collect()} == {"mine"} and good.columns[-1] == "row_key_"
