"""Confusion counts, class-1 metrics, exact AUC and ROC points against brute force."""

from __future__ import annotations

import random

import pytest

from retainly.operators import evaluation


@pytest.fixture(scope="module")
def scored(spark):
    rnd = random.Random(11)
    rows = []
    for model in ("m1", "m2"):
        for i in range(400):
            label = 1 if rnd.random() < 0.3 else 0
            score = round(min(max(rnd.gauss(0.3 + 0.3 * label, 0.2), 0.0), 1.0), 2)
            rows.append((model, label, score))
    rows.append(("m3", 0, 0.2))
    return spark.createDataFrame(rows, "model string, label int, score double"), rows


def _brute_auc(pairs):
    pos = [s for l, s in pairs if l == 1]
    neg = [s for l, s in pairs if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_exact(scored):
    df, rows = scored
    got = {r["model"]: r["auc"] for r in evaluation.roc_auc(df, ["model"]).collect()}
    for m in ("m1", "m2", "m3"):
        exp = _brute_auc([(l, s) for mm, l, s in rows if mm == m])
        assert (got[m] is None) if exp is None else abs(got[m] - exp) < 1e-12


def test_metrics_and_confusion(scored):
    df, rows = scored
    m = {r["model"]: r for r in evaluation.binary_metrics(df, ["model"]).collect()}
    cells = {(r["model"], r["actual"], r["predicted"]): r["count"]
             for r in evaluation.confusion_matrix(df, ["model"]).collect()}
    for model in ("m1", "m2"):
        data = [(l, s) for mm, l, s in rows if mm == model]
        tp = sum(1 for l, s in data if l == 1 and s > 0.5)
        fp = sum(1 for l, s in data if l == 0 and s > 0.5)
        fn = sum(1 for l, s in data if l == 1 and s <= 0.5)
        tn = len(data) - tp - fp - fn
        assert cells[(model, 1, 1)] == tp and cells[(model, 0, 0)] == tn
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        assert abs(m[model]["f1"] - (2 * p * r / (p + r) if p + r else 0.0)) < 1e-12
        assert abs(m[model]["accuracy"] - (tp + tn) / len(data)) < 1e-12
    assert cells[("m3", 1, 1)] == 0 and m["m3"]["precision"] == 0.0


def _brute_roc(data):
    thresholds = sorted({s for _, s in data}, reverse=True)
    tps = [sum(1 for l, s in data if l == 1 and s >= t) for t in thresholds]
    fps = [sum(1 for l, s in data if l == 0 and s >= t) for t in thresholds]
    keep = [0] + [i for i in range(1, len(tps) - 1)
                  if (fps[i + 1] - 2 * fps[i] + fps[i - 1]) or (tps[i + 1] - 2 * tps[i] + tps[i - 1])]
    keep += [len(tps) - 1] if len(tps) > 1 else []
    P = sum(1 for l, _ in data if l == 1)
    N = len(data) - P
    pts = [(None, 0.0, 0.0)] + [(thresholds[i], fps[i] / N, tps[i] / P) for i in keep]
    return pts


def test_roc_curve_points(scored):
    df, rows = scored
    got = {}
    for r in evaluation.roc_curve(df.filter("model != 'm3'"), ["model"]).collect():
        got.setdefault(r["model"], []).append((r["point"], r["threshold"], r["fpr"], r["tpr"]))
    for model in ("m1", "m2"):
        pts = [p[1:] for p in sorted(got[model])]
        exp = _brute_roc([(l, s) for mm, l, s in rows if mm == model])
        assert len(pts) == len(exp)
        for a, b in zip(pts, exp):
            assert a[0] == b[0] and abs(a[1] - b[1]) < 1e-12 and abs(a[2] - b[2]) < 1e-12
        assert [p[0] for p in sorted(got[model])] == list(range(len(exp)))


def test_classification_report_rows(scored):
    df, _ = scored
    rep = {(r["model"], r["entry"]): r for r in
           evaluation.classification_report(df, ["model"]).collect()}
    one, zero = rep[("m1", "1")], rep[("m1", "0")]
    macro = rep[("m1", "macro avg")]
    assert abs(macro["f1"] - (one["f1"] + zero["f1"]) / 2) < 1e-12
    assert rep[("m1", "accuracy")]["precision"] is None
    assert rep[("m1", "weighted avg")]["support"] == one["support"] + zero["support"]
