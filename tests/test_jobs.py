"""Whole jobs on the small delivered tables: laws that must hold whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from retainly import config
from retainly.plans import (report_jobs, snapshot_jobs)


def _sorted_rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_written_snapshot_reads_back_exactly(spark, small_dir):
    back = snapshot_jobs.write_table(spark, small_dir)
    snap = snapshot_jobs.ingest_extracts(spark, small_dir).drop(config.SOURCE)
    assert back.columns == snap.columns
    assert _sorted_rows(back, back.columns) == _sorted_rows(snap, snap.columns)


def test_report_ranks_tiers_and_keys(spark, small_dir):
    rep = report_jobs.warning_report(spark, small_dir)
    rows = rep.collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert len({r[config.KEY] for r in rows}) == len(rows)
    by_rank = sorted(rows, key=lambda r: r["rank"])
    assert all(a["churn_proba"] >= b["churn_proba"] for a, b in zip(by_rank, by_rank[1:]))
    assert all(r["churnReason"] for r in rows)
    summary = {r["risk_level"]: r["count"] for r in report_jobs.risk_summary(spark, small_dir).collect()}
    assert summary["ALL"] == len(rows) == sum(summary[t] for t in config.TIERS)


def test_new_records_scored_once_each(spark, small_dir):
    scored = report_jobs.score_new_records(spark, small_dir)
    arrivals = spark.read.parquet(f"{small_dir}/arrivals.parquet")
    assert scored.count() == arrivals.select("arrival_id").distinct().count()
    row = scored.filter(F.size("churn_reasons") != 5).count()
    assert row == 0
