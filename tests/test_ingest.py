"""Loading delivered extracts: encodings, header matching, statuses, merge and first rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retainly import config
from retainly.operators import ingest
from retainly.sources import extracts

from .helpers import STANDARD_HEADER, files_frame, header, rows_frame, subscriber


@pytest.fixture(scope="module")
def delivered(spark):
    reordered = list(reversed(STANDARD_HEADER))
    files = files_frame(spark, [
        ("b_20240102_000001.csv", None, 3,
         header([n.upper() for n in reordered] + ["备注"], "gbk")),
        ("a_20240101_000000.csv", "east", 2, header(STANDARD_HEADER, bom=True)),
        ("c_20240103_000002.csv", None, 1, b""),
        ("d_20240104_000003.csv", None, 4,
         header([n for n in STANDARD_HEADER if n != "Churn"] + ["Résumé"], "latin-1")),
        ("e_20240105_000004.csv", "late", 5,
         header([" tenure " if n == "tenure" else n for n in STANDARD_HEADER]
                + ["Monthly_Charges"])),
    ])
    rows = rows_frame(spark, [
        subscriber("a_20240101_000000.csv", 2, "1111-AAAAA", tenure="3"),
        subscriber("a_20240101_000000.csv", 3, "2222-BBBBB", TotalCharges=" "),
        subscriber("a_20240101_000000.csv", 3, "2222-BBBBB", TotalCharges=" "),  # copy
        subscriber("a_20240101_000000.csv", 4, None, Churn="NA"),
        subscriber("a_20240101_000000.csv", 5, "0000-ZZZZZ"),
        subscriber("b_20240102_000001.csv", 2, "1111-AAAAA", tenure="40"),
        subscriber("b_20240102_000001.csv", 3, "1111-AAAAA ", remark="x"),
        subscriber("b_20240102_000001.csv", 4, None, MonthlyCharges="N/A"),
        subscriber("b_20240102_000001.csv", 5, "0000-ZZZZZ"),
        subscriber("b_20240102_000001.csv", 6, "0000-ZZZZZ"),
        subscriber("d_20240104_000003.csv", 2, "3333-CCCCC", Churn=None),
        subscriber("e_20240105_000004.csv", 2, "4444-DDDDD", Churn="true"),
        subscriber("e_20240105_000004.csv", 3, "2222-BBBBB"),
    ])
    return files, rows


def test_detect_encoding(delivered):
    files, _ = delivered
    got = {r["src_file"]: (r["encoding"], r["has_bom"], r["header"][:10])
           for r in extracts.detect_encoding(files).collect()}
    assert got["a_20240101_000000.csv"] == ("utf-8", True, "customerID")
    assert got["b_20240102_000001.csv"][0] == "gbk"
    assert got["c_20240103_000002.csv"] == ("utf-8", False, "")
    assert got["d_20240104_000003.csv"][0] == "latin-1"


def test_normalize_headers(delivered):
    files, _ = delivered
    names = extracts.normalize_headers(files).collect()
    by_file = {}
    for r in names:
        by_file.setdefault(r["src_file"], {})[r["position"]] = (r["raw_name"], r["standard_name"],
                                                                r["has_churn"])
    b = by_file["b_20240102_000001.csv"]
    assert b[0] == ("CHURNREASON", "churnReason", True)
    assert b[len(STANDARD_HEADER)] == ("备注", "remark", True)
    d = by_file["d_20240104_000003.csv"]
    assert all(not v[2] for v in d.values())
    assert d[len(STANDARD_HEADER) - 1][1] == "remark"
    e = by_file["e_20240105_000004.csv"]
    assert (" tenure ", "tenure", True) in e.values()
    assert ("Monthly_Charges", "MonthlyCharges", True) in e.values()
    assert "c_20240103_000002.csv" not in by_file


def test_scan_many_statuses_and_counts(delivered):
    files, rows = delivered
    got = {r["src_file"]: (r["load_order"], r["status"], r["rows_loaded"])
           for r in ingest.scan_many(files, rows).collect()}
    assert got == {
        "a_20240101_000000.csv": (1, "loaded", 4),
        "b_20240102_000001.csv": (2, "loaded", 5),
        "c_20240103_000002.csv": (3, "empty", 0),
        "d_20240104_000003.csv": (4, "no_churn", 0),
        "e_20240105_000004.csv": (5, "loaded", 2),
    }


def test_scan_many_fails_without_loadable_file(spark):
    files = files_frame(spark, [("x.csv", None, 1, b"")])
    rows = rows_frame(spark, [])
    with pytest.raises(ValueError):
        ingest.scan_many(files, rows)
    with pytest.raises(ValueError):
        ingest.snapshot(files, rows).collect()


def test_snapshot_keeps_first_row_per_exact_key(delivered):
    files, rows = delivered
    snap = {r[config.KEY]: r for r in ingest.snapshot(files, rows).collect()}
    assert set(snap) == {"1111-AAAAA", "1111-AAAAA ", "2222-BBBBB", None, "0000-ZZZZZ",
                         "4444-DDDDD"}
    assert snap["1111-AAAAA"]["tenure"] == "3"
    assert snap["1111-AAAAA"][config.SOURCE] == "east"
    assert snap["1111-AAAAA "][config.SOURCE] == "b_20240102_000001"
    assert snap["2222-BBBBB"]["TotalCharges"] == " "
    assert snap[None]["Churn"] is None
    assert snap["4444-DDDDD"][config.SOURCE] == "late"
    assert list(ingest.snapshot(files, rows).columns) == config.SNAPSHOT_COLUMNS


def test_a_snapshot_of_some_columns_has_the_same_rows(delivered):
    files, rows = delivered
    few = ingest.snapshot(files, rows, columns=[config.KEY, "Churn", config.SOURCE])
    whole = ingest.snapshot(files, rows).select(few.columns)
    assert few.exceptAll(whole).isEmpty() and whole.exceptAll(few).isEmpty()
    assert few.columns == [config.KEY, "Churn", config.SOURCE]


def test_dedup_counts_and_source_counts(delivered):
    files, rows = delivered
    got = {r[config.KEY]: (r["src_file"], r["line_no"], r["duplicates_removed"])
           for r in ingest.dedup_first(files, rows).collect()}
    assert got["0000-ZZZZZ"] == ("a_20240101_000000.csv", 5, 2)
    assert got["2222-BBBBB"] == ("a_20240101_000000.csv", 3, 1)
    assert got[None] == ("a_20240101_000000.csv", 4, 1)
    counts = {r[config.SOURCE]: (r["rows"], r["duplicates_removed"])
              for r in ingest.source_counts(files, rows).collect()}
    assert counts == {"east": (4, 5), "b_20240102_000001": (1, 5), "late": (1, 5)}


def test_surrogate_keys_follow_file_and_line_order(delivered):
    files, rows = delivered
    keys = {(r["src_file"], r["line_no"]): r[config.KEY]
            for r in ingest.surrogate_key(files, rows).collect()}
    assert keys[("a_20240101_000000.csv", 4)] == "CUST-TEST-00000"
    assert keys[("b_20240102_000001.csv", 4)] == "CUST-TEST-00001"
    assert keys[("b_20240102_000001.csv", 3)] == "1111-AAAAA "
    assert len(keys) == 11


def test_union_columns_first_seen(delivered):
    files, _ = delivered
    cols = [r["column_name"] for r in ingest.union_columns(files).orderBy("position").collect()]
    assert cols[:3] == ["customerID", "gender", "SeniorCitizen"]
    assert cols[-1] == "remark"
    assert len(cols) == len(STANDARD_HEADER) + 1


def test_null_tokens_and_churn_rate(spark, delivered):
    files, rows = delivered
    snap = ingest.snapshot(files, rows)
    rate = ingest.churn_rate(snap).collect()[0]
    assert (rate["rows"], rate["churners"]) == (6, 1)
    by_source = {r[config.SOURCE]: (r["rows"], r["labelled"], r["churners"])
                 for r in ingest.churn_rate_by_source(snap).collect()}
    assert by_source["east"] == (4, 3, 0)
    assert by_source["late"] == (1, 1, 1)
    tokens = spark.createDataFrame([(t,) for t in config.NULL_TOKENS + [" ", "#VALUE!"]], "v string")
    out = [r[0] for r in tokens.select(ingest.null_tokens(F.col("v"))).collect()]
    assert out[:len(config.NULL_TOKENS)] == [None] * len(config.NULL_TOKENS)
    assert out[-2:] == [" ", "#VALUE!"]
