"""Drift, lift, survival, spellings, histories and plan coverage on small rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from retainly import config
from retainly.operators import monitoring

from .helpers import STANDARD_HEADER, files_frame, header, rows_frame, subscriber


def _day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def test_score_drift_compares_the_two_latest_runs(spark):
    rows = [("a", "m", _day(1), 0.9), ("a", "m", _day(2), 0.2), ("a", "m", _day(3), 0.6),
            ("a", "m", _day(3), 0.6),  # stored twice
            ("b", "m", _day(2), 0.5), ("b", "m", _day(3), 0.1),
            ("c", "m", _day(3), 0.7), ("d", "m", _day(1), 0.7), ("a", "single", _day(1), 0.5)]
    got = monitoring.score_drift(spark.createDataFrame(
        rows, "customerID string, model string, run_ts timestamp, churn_proba double")).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["previous_run"], r["latest_run"]) == (_day(2), _day(3))
    assert (r["customers"], r["only_one_run"], r["tier_up"], r["tier_down"]) == (2, 1, 1, 1)
    assert r["mean_change"] == pytest.approx(0.0)
    assert (r["mean_abs_change"], r["max_abs_change"]) == pytest.approx((0.4, 0.4))


def test_lift_by_decile_matches_a_plain_count(spark):
    scored = [("m", f"c{i:02}", (i * 7 % 23) / 23, int(i % 3 == 0)) for i in range(23)]
    scored += [("quiet", "x", 0.5, 0)]
    got = {(r["model"], r["decile"]): r for r in monitoring.lift_by_decile(spark.createDataFrame(
        scored, "model string, customerID string, churn_proba double, label int")).collect()}
    ranked = sorted((s for s in scored if s[0] == "m"), key=lambda s: (-s[2], s[1]))
    churners, so_far = sum(s[3] for s in ranked), 0
    for decile in range(1, 11):
        some = [s for r, s in enumerate(ranked, 1) if -(-10 * r // 23) == decile]
        so_far += sum(s[3] for s in some)
        row = got["m", decile]
        assert (row["customers"], row["churners"]) == (len(some), sum(s[3] for s in some))
        assert row["captured"] == pytest.approx(so_far / churners)
        assert row["lift"] == pytest.approx(row["churners"] / len(some) / (churners / 23))
    assert got["quiet", 10]["lift"] is None and got["quiet", 10]["captured"] is None


def test_survival_never_counts_those_who_left_before(spark):
    rows = [("One year", 1.0, 1.0), ("One year", 1.0, 0.0), ("One year", 5.0, 0.0),
            ("One year", 9.0, 1.0), (None, 1.0, 1.0), ("Two year", None, 1.0)]
    got = monitoring.survival_by_contract(spark.createDataFrame(
        rows, "Contract string, tenure double, label double")).orderBy("tenure").collect()
    assert [(r["tenure"], r["at_risk"], r["churned"], r["survival"]) for r in got] == [
        (1.0, 4, 1, 0.75), (5.0, 2, 0, 0.75), (9.0, 1, 1, 0.0)]


def test_spellings_are_replaced_by_the_commonest(spark):
    snap = rows_frame(spark, [
        subscriber("f", 1, "A", Contract="One year"), subscriber("f", 2, "B", Contract="One year"),
        subscriber("f", 3, "C", Contract="one year "), subscriber("f", 4, None, Contract="ONE YEAR"),
        subscriber("f", 5, "D", Contract=None)]).select(*config.STANDARD_COLUMNS)
    canonical = monitoring.canonical_values(snap)
    found = {r["value"]: (r["canonical"], r["rows"])
             for r in canonical.where("column = 'Contract'").collect()}
    assert found == {"One year": ("One year", 2), "one year ": ("One year", 1),
                     "ONE YEAR": ("One year", 1)}
    repaired = monitoring.harmonized(snap, canonical)
    assert {r[config.KEY]: r["Contract"] for r in repaired.collect()} == {
        "A": "One year", "B": "One year", "C": "One year", None: "One year", "D": None}
    assert repaired.columns == snap.columns


def test_history_starts_a_version_where_a_tracked_value_changes(spark):
    names = ["a.csv", "b.csv", "c.csv", "d.csv"]
    files = files_frame(spark, [(n, None, 9 - i, header(STANDARD_HEADER))
                                for i, n in enumerate(names)])
    exported = spark.createDataFrame([(n, _day(i + 1)) for i, n in enumerate(names)],
                                     "src_file string, exported_at timestamp")
    files = files.drop("exported_at").join(exported, "src_file")
    rows = rows_frame(spark, [
        subscriber("a.csv", 2, "A", Contract="One year"),
        subscriber("a.csv", 3, "A", Contract="Two year"),  # not the first of its file
        subscriber("b.csv", 2, "A", Contract="one year "),
        subscriber("c.csv", 2, "A", Contract="Two year"),
        subscriber("d.csv", 2, "A", Contract="One year"),
        subscriber("a.csv", 4, None)])
    got = monitoring.subscriber_history(files, rows).orderBy("version").collect()
    assert [(r["version"], r["Contract"], r["valid_from"], r["valid_to"], r["extracts"])
            for r in got] == [(1, "One year", _day(1), _day(3), 2), (2, "Two year", _day(3), _day(4), 1),
                              (3, "One year", _day(4), None, 1)]


def test_plan_coverage_counts_each_first_request_once(spark):
    # Replies made up for the test.
    reply = json.dumps({"choices": [{"message": {"content": "a plan"}}]})
    responses = spark.createDataFrame(
        [(1, "A", _day(1), 429, None), (2, "A", _day(1), 200, reply), (3, "A", _day(2), 200, reply),
         (4, "B", _day(2), None, None), (5, "other", _day(1), 200, reply)],
        "response_id long, customerID string, requested_at timestamp, status int, body string")
    targets = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "customerID string")
    got = {(r["request_day"].day, r["status"]): tuple(r)[2:]
           for r in monitoring.plan_coverage(targets, responses).collect()}
    assert got == {(1, 429): (1, 0, 1, 0, 0.0), (1, 200): (1, 1, 1, 1, 0.25),
                   (2, 200): (1, 1, 1, 1, 0.25), (2, None): (1, 0, 1, 0, 0.0)}
