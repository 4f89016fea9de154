"""Loading a folder of CSV files. All rows are made up for the test."""

from __future__ import annotations

import pytest

from retainly import config
from retainly.plans import snapshot_jobs

FILES = {
    "a_20240101_000001.csv": ("﻿customer ID,CHURN,Monthly-Charges,remark\n"
                              'K1,Yes, 70.5 ,"one, two\nthree ""four"""\nK2,No,NA,\n', "utf-8"),
    "b_20240102_000002.csv": ("备注,churn,customerID,city\n旧,No,K1,北京\n新,Yes,K3,上海\n", "gbk"),
    "c_20240103_000003.csv": ("Churn,customerID,Résumé\nNo,K4,déjà vu\nNo,K5\n", "latin-1"),
    "d_20240104_000004.csv": ("customerID,city\nK9,x\n", "utf-8"),
    "e_20240105_000005.csv": ("", "utf-8"),
}


def test_files_of_different_encodings_and_columns(spark, tmp_path):
    for name, (text, encoding) in FILES.items():
        (tmp_path / name).write_bytes(text.encode(encoding))
    tags = spark.createDataFrame([("a_20240101_000001.csv", "north")], "src_file string, source_tag string")
    rows = {r[config.KEY]: r for r in snapshot_jobs.load_csv_folder(spark, str(tmp_path), tags).collect()}
    assert set(rows) == {"K1", "K2", "K3", "K4", "K5"}
    found = {k: (r["Churn"], r["MonthlyCharges"], r["city"], r["remark"], r["_source"]) for k, r in rows.items()}
    assert found == {
        "K1": ("Yes", " 70.5 ", None, 'one, two\nthree "four"', "north"),
        "K2": ("No", None, None, None, "north"),
        "K3": ("Yes", None, "上海", "新", "b_20240102_000002"),
        "K4": ("No", None, None, "déjà vu", "c_20240103_000003"),
        "K5": ("No", None, None, None, "c_20240103_000003"),
    }


def test_a_folder_without_usable_files_fails(spark, tmp_path):
    (tmp_path / "only.csv").write_text("customerID,city\nK9,x\n")
    tags = spark.createDataFrame([], "src_file string, source_tag string")
    with pytest.raises(ValueError):
        snapshot_jobs.load_csv_folder(spark, str(tmp_path), tags)
