"""Reference SQL (DuckDB dialect) for the evaluation and weights jobs, used as checks."""

from __future__ import annotations

_TEST = """
WITH p AS (SELECT DISTINCT customerID, model, run_ts, split, churn_proba, label
           FROM predictions WHERE split = 'test')
"""

_COUNTS = """
c AS (SELECT model, run_ts, count(*) AS rows,
             count(*) FILTER (WHERE churn_proba > 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE churn_proba > 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE churn_proba <= 0.5 AND label = 1) AS fn,
             count(*) FILTER (WHERE churn_proba <= 0.5 AND label = 0) AS tn
      FROM p GROUP BY model, run_ts)
"""

BINARY_METRICS_SQL = _TEST + "," + _COUNTS + """,
m AS (SELECT *, (tp + tn) / rows AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, run_ts, rows, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

CONFUSION_MATRIX_SQL = _TEST + "," + _COUNTS + """
SELECT model, run_ts, 0 AS actual, 0 AS predicted, tn AS count FROM c UNION ALL
SELECT model, run_ts, 0, 1, fp FROM c UNION ALL
SELECT model, run_ts, 1, 0, fn FROM c UNION ALL
SELECT model, run_ts, 1, 1, tp FROM c
"""

_AUC = """
r AS (SELECT model, run_ts, {extra} label,
             rank() OVER (PARTITION BY model, run_ts {extra_part} ORDER BY churn_proba) AS lo,
             count(*) OVER (PARTITION BY model, run_ts {extra_part}, churn_proba) AS ties
      FROM p),
a AS (SELECT model, run_ts, {extra} count(*) FILTER (WHERE label = 1) AS npos,
             count(*) FILTER (WHERE label = 0) AS nneg,
             sum(CASE WHEN label = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum
      FROM r GROUP BY model, run_ts {extra_part})
"""

ROC_AUC_SQL = _TEST + "," + _AUC.format(extra="", extra_part="") + """
SELECT model, run_ts, CASE WHEN npos = 0 OR nneg = 0 THEN NULL
       ELSE (rank_sum - npos * (npos + 1) / 2.0) / (npos * nneg) END AS auc
FROM a
"""

METRICS_BY_SPLIT_SQL = """
WITH p AS (SELECT DISTINCT customerID, model, run_ts, split, churn_proba, label FROM predictions),
""" + _AUC.format(extra="split,", extra_part=", split") + """,
c AS (SELECT model, run_ts, split, count(*) AS rows,
             count(*) FILTER (WHERE churn_proba > 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE churn_proba > 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE churn_proba <= 0.5 AND label = 1) AS fn,
             count(*) FILTER (WHERE churn_proba <= 0.5 AND label = 0) AS tn
      FROM p GROUP BY model, run_ts, split),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS pr,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS re FROM c)
SELECT m.model, m.run_ts, m.split, rows, (tp + tn) / rows AS accuracy,
       CASE WHEN pr + re = 0 THEN 0 ELSE 2 * pr * re / (pr + re) END AS f1,
       CASE WHEN npos = 0 OR nneg = 0 THEN NULL
            ELSE (rank_sum - npos * (npos + 1) / 2.0) / (npos * nneg) END AS auc
FROM m JOIN a ON m.model = a.model AND m.run_ts = a.run_ts AND m.split = a.split
"""

FEATURE_IMPORTANCE_SQL = """
WITH w AS (SELECT DISTINCT model, position, feature, display_name,
                  coalesce(importance, abs(coefficient)) AS imp FROM model_weights)
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY imp DESC, position) AS INTEGER)
         AS rank, feature, display_name, imp AS importance
FROM w WHERE imp IS NOT NULL
"""

TOP_FEATURES_SQL = """
WITH w AS (SELECT DISTINCT position, feature, display_name, importance FROM model_weights
           WHERE model = 'random_forest' AND importance IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY importance DESC, position) AS INTEGER) AS rank,
             feature, display_name, importance FROM w)
SELECT * FROM r WHERE rank <= 15
"""

GLOBAL_RISK_FACTORS_SQL = """
WITH w AS (SELECT DISTINCT model, position, display_name, importance FROM model_weights
           WHERE importance IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY importance DESC, position) AS k
      FROM w)
SELECT model, string_agg(display_name, ' | ' ORDER BY k) AS top_risk_factors
FROM r WHERE k <= 5 GROUP BY model
"""

GLOBAL_RANK_SQL = """
WITH s AS (SELECT DISTINCT customerID, churn_proba FROM predictions
           WHERE model = 'random_forest'
             AND run_ts = (SELECT max(run_ts) FROM predictions WHERE model = 'random_forest')),
r AS (SELECT customerID, round_even(churn_proba, 4) AS churn_proba FROM s)
SELECT row_number() OVER (ORDER BY churn_proba DESC, customerID) AS rank, customerID, churn_proba
FROM r
"""
