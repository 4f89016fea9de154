"""Builders of small input tables for the tests."""

from __future__ import annotations

import datetime as dt

from retainly import config

ROW_COLUMNS = ["src_file", "line_no"] + config.STANDARD_COLUMNS + [config.REMARK]
FILE_SCHEMA = ("src_file string, source_tag string, exported_at timestamp, "
               "delivered_at timestamp, header_raw binary")
ROW_SCHEMA = ", ".join(["src_file string", "line_no bigint"]
                       + [f"{c} string" for c in config.STANDARD_COLUMNS + [config.REMARK]])


def header(names, encoding="utf-8", bom=False) -> bytes:
    raw = ",".join(names).encode(encoding)
    return (b"\xef\xbb\xbf" + raw) if bom else raw


def files_frame(spark, files):
    """files: list of (src_file, source_tag, delivered day, header bytes)."""
    rows = [(f, tag, dt.datetime(2024, 2, day), dt.datetime(2024, 2, day, 12), hdr)
            for f, tag, day, hdr in files]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def subscriber(src_file, line_no, key, **values):
    """One subscriber row; unspecified columns are plausible defaults."""
    base = {
        "gender": "Male", "SeniorCitizen": "0", "Partner": "No", "Dependents": "No",
        "tenure": "12", "PhoneService": "Yes", "MultipleLines": "No",
        "InternetService": "DSL", "OnlineSecurity": "No", "OnlineBackup": "No",
        "DeviceProtection": "No", "TechSupport": "No", "StreamingTV": "No",
        "StreamingMovies": "No", "Contract": "Month-to-month", "PaperlessBilling": "Yes",
        "PaymentMethod": "Electronic check", "MonthlyCharges": "70.5", "TotalCharges": "846",
        "Churn": "No", "customerName": None, "phone": None, "email": None, "province": None,
        "city": None, "district": None, "address": None, "churnReason": None, "remark": None,
    }
    base.update(values)
    return tuple([src_file, line_no, key] + [base[c] for c in ROW_COLUMNS[3:]])


def rows_frame(spark, rows):
    return spark.createDataFrame(rows, ROW_SCHEMA)


STANDARD_HEADER = config.STANDARD_COLUMNS
