"""Reference SQL (DuckDB dialect) for the snapshot jobs, used as independent checks.

A header's bytes cast to text in DuckDB keep ASCII and escape other bytes, which is enough to
find the Churn column: its name is ASCII in every encoding the extracts use.
"""

from __future__ import annotations

from .. import config

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in config.NULL_TOKENS)
_VALUE_COLUMNS = config.STANDARD_COLUMNS + [config.REMARK]
_CLEAN_CELLS = ", ".join(
    f'CASE WHEN r."{c}" IN ({_TOKENS}) THEN NULL ELSE r."{c}" END AS "{c}"'
    for c in _VALUE_COLUMNS)

# Loaded rows (copies dropped, null tokens applied, source tag attached) and the snapshot.
SNAPSHOT_CTES = f"""
WITH files AS (
  SELECT src_file,
         coalesce(source_tag, regexp_replace(src_file, '\\.csv$', '')) AS _source,
         octet_length(header_raw) AS nbytes,
         list_contains(list_transform(string_split(CAST(header_raw AS VARCHAR), ','),
                       lambda x: lower(regexp_replace(x, '[\\s_-]', '', 'g'))), 'churn') AS has_churn
  FROM extract_files),
loadable AS (SELECT src_file, _source FROM files WHERE nbytes > 0 AND has_churn),
loaded AS (
  SELECT DISTINCT r.src_file, r.line_no, {_CLEAN_CELLS}, l._source
  FROM subscriber_rows r JOIN loadable l ON r.src_file = l.src_file),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY src_file, line_no) AS rn,
         count(*) OVER (PARTITION BY customerID) AS group_rows
  FROM loaded),
snapshot AS (SELECT * EXCLUDE (rn, group_rows) FROM ranked WHERE rn = 1)
"""

CHURN_RATE_SQL = SNAPSHOT_CTES + """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE lower(Churn) IN ('yes', '1', 'true')) AS churners,
       count(*) FILTER (WHERE lower(Churn) IN ('yes', '1', 'true')) / count(*) AS churn_rate
FROM snapshot
"""

CHURN_RATE_BY_SOURCE_SQL = SNAPSHOT_CTES + """
SELECT _source, count(*) AS rows, count(Churn) AS labelled,
       count(*) FILTER (WHERE lower(Churn) IN ('yes', '1', 'true')) AS churners,
       CASE WHEN count(Churn) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE lower(Churn) IN ('yes', '1', 'true')) / count(Churn) END
         AS churn_rate
FROM snapshot GROUP BY _source
"""

SOURCE_COUNTS_SQL = SNAPSHOT_CTES + """
SELECT _source, count(*) AS rows,
       (SELECT count(*) FROM loaded) - (SELECT count(*) FROM snapshot) AS duplicates_removed
FROM snapshot GROUP BY _source
"""

DEDUP_FIRST_SQL = SNAPSHOT_CTES + """
SELECT customerID, src_file, line_no, group_rows - 1 AS duplicates_removed
FROM ranked WHERE rn = 1
"""

SCAN_MANY_SQL = """
WITH files AS (
  SELECT src_file, octet_length(header_raw) AS nbytes,
         list_contains(list_transform(string_split(CAST(header_raw AS VARCHAR), ','),
                       lambda x: lower(regexp_replace(x, '[\\s_-]', '', 'g'))), 'churn') AS has_churn
  FROM extract_files),
counts AS (SELECT src_file, count(*) AS n
           FROM (SELECT DISTINCT src_file, line_no FROM subscriber_rows) GROUP BY src_file)
SELECT f.src_file, CAST(row_number() OVER (ORDER BY f.src_file) AS INTEGER) AS load_order,
       CASE WHEN coalesce(nbytes, 0) = 0 THEN 'empty' WHEN NOT has_churn THEN 'no_churn'
            ELSE 'loaded' END AS status,
       CASE WHEN coalesce(nbytes, 0) > 0 AND has_churn THEN coalesce(c.n, 0) ELSE 0 END
         AS rows_loaded
FROM files f LEFT JOIN counts c ON f.src_file = c.src_file
"""

TAG_SOURCE_SQL = """
SELECT src_file, coalesce(source_tag, regexp_replace(src_file, '\\.csv$', '')) AS _source
FROM extract_files
"""

_NUMBER = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _parse(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN CAST({t} AS DOUBLE) END"


COERCE_NUMERIC_SQL = SNAPSHOT_CTES + "SELECT customerID, " + ", ".join(
    f'{_parse(c)} AS "{c}"' for c in config.NUMERIC_FEATURES) + \
    f", (TotalCharges IS NOT NULL AND ({_parse('TotalCharges')}) IS NULL) AS invalid_TotalCharges" \
    " FROM snapshot"

IMPUTE_MEDIAN_SQL = SNAPSHOT_CTES + ", coerced AS (SELECT " + ", ".join(
    f'{_parse(c)} AS "{c}"' for c in config.NUMERIC_FEATURES) + " FROM snapshot)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing, "
        f"median(\"{c}\") AS fill FROM coerced" for c in config.NUMERIC_FEATURES)

IMPUTE_MODE_SQL = SNAPSHOT_CTES + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column",
       (SELECT count(*) FROM snapshot WHERE "{c}" IS NULL) AS missing,
       (SELECT "{c}" FROM snapshot WHERE "{c}" IS NOT NULL GROUP BY "{c}"
        ORDER BY count(*) DESC, "{c}" LIMIT 1) AS fill""" for c in config.TEXT_FEATURES)

SPEND_WEIGHT_SQL = SNAPSHOT_CTES + f""", clean AS (
  SELECT customerID, coalesce({_parse('MonthlyCharges')},
         (SELECT median({_parse('MonthlyCharges')}) FROM snapshot)) AS MonthlyCharges
  FROM snapshot)
SELECT customerID, MonthlyCharges,
       CAST(CASE WHEN MonthlyCharges > 100 THEN '1.3' WHEN MonthlyCharges > 70 THEN '1.2'
            WHEN MonthlyCharges > 50 THEN '1.1' ELSE '1.0' END AS DOUBLE) AS monthly_weight
FROM clean
"""

REASON_WEIGHT_SQL = SNAPSHOT_CTES + "SELECT customerID, churnReason, CAST(1.0 AS DOUBLE)" + "".join(
    f" + CASE WHEN contains(coalesce(churnReason, ''), '{w}') THEN CAST('{b}' AS DOUBLE)"
    " ELSE CAST(0 AS DOUBLE) END"
    for w, b in config.REASON_KEYWORDS) + " AS reason_weight FROM snapshot"


# The clean snapshot: numeric features coerced, then gaps filled with the exact median of a
# numeric feature or the most frequent text of a text feature (ties to the smallest).
_MEDIANS = ", ".join(f'median("{c}") AS "{c}"' for c in config.NUMERIC_FEATURES)
_MODES = ", ".join(
    f'(SELECT "{c}" FROM coerced WHERE "{c}" IS NOT NULL GROUP BY "{c}" '
    f'ORDER BY count(*) DESC, "{c}" LIMIT 1) AS "{c}"' for c in config.TEXT_FEATURES)
_FILLED = ", ".join(
    f'coalesce(c."{x}", {"m" if x in config.NUMERIC_FEATURES else "o"}."{x}") AS "{x}"'
    for x in config.FEATURES)
CLEAN_CTES = SNAPSHOT_CTES + ", coerced AS (SELECT * REPLACE (" + ", ".join(
    f'{_parse(c)} AS "{c}"' for c in config.NUMERIC_FEATURES) + ") FROM snapshot),\n" + \
    f"medians AS (SELECT {_MEDIANS} FROM coerced),\nmodes AS (SELECT {_MODES}),\n" + \
    f"clean AS (SELECT c.* REPLACE ({_FILLED}) FROM coerced c, medians m, modes o),\n" + \
    "labelled AS (SELECT customerID, CAST(CASE WHEN lower(Churn) IN ('yes', '1', 'true') " \
    "THEN 1 ELSE 0 END AS DOUBLE) AS label, " + ", ".join(f'"{c}"' for c in config.FEATURES) + \
    " FROM clean WHERE Churn IS NOT NULL),\n" + \
    "positioned AS (SELECT customerID, label, row_number() OVER (PARTITION BY label ORDER BY " \
    "md5('42:' || coalesce(customerID, '')), customerID NULLS FIRST) AS r, " \
    "count(*) OVER (PARTITION BY label) AS n FROM labelled),\n" + \
    "split AS (SELECT customerID, label, CASE WHEN r <= CAST(0.2 AS DOUBLE) * n THEN 'test' " \
    "WHEN r <= CAST(0.3 AS DOUBLE) * n THEN 'validation' ELSE 'train' END AS split " \
    "FROM positioned)\n"

FEATURES_AND_LABEL_SQL = CLEAN_CTES + "SELECT * FROM labelled"

STRATIFIED_SPLIT_SQL = CLEAN_CTES + "SELECT customerID, label, split FROM split"

STRATIFIED_FOLDS_SQL = CLEAN_CTES + """
SELECT customerID, label, CAST((row_number() OVER (PARTITION BY label ORDER BY
       md5('42:' || coalesce(customerID, '')), customerID NULLS FIRST) - 1) % 5 AS INTEGER) AS fold
FROM split WHERE split = 'train'
"""

CLASS_WEIGHTS_SQL = CLEAN_CTES + """
SELECT customerID, label,
       (count(*) OVER ()) / (2.0 * count(*) OVER (PARTITION BY label)) AS weight
FROM split WHERE split = 'train'
"""

CHURN_DISTRIBUTION_SQL = CLEAN_CTES + """
SELECT label, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM labelled GROUP BY label
"""

CHURN_BY_CATEGORY_SQL = CLEAN_CTES + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", "{c}" AS value, count(*) AS customers,
       avg(label) AS churn_rate FROM labelled WHERE "{c}" IS NOT NULL GROUP BY "{c}" """
    for c in ["Contract", "InternetService", "PaymentMethod", "gender"])

_CORR_COLUMNS = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
CORRELATION_MATRIX_SQL = CLEAN_CTES + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count(*) FILTER (WHERE "{a}" IS NOT NULL AND "{b}" IS NOT NULL) >= 2
             AND var_pop("{a}") FILTER (WHERE "{b}" IS NOT NULL) > 0
             AND var_pop("{b}") FILTER (WHERE "{a}" IS NOT NULL) > 0
            THEN corr("{a}", "{b}") END AS corr FROM clean"""
    for i, a in enumerate(_CORR_COLUMNS) for b in _CORR_COLUMNS[:i])

ENCODE_BINARY_SQL = CLEAN_CTES + "SELECT customerID, " + ", ".join(
    f"""CAST(CASE WHEN "{c}" IN ('Yes', 'Male') THEN 1 ELSE 0 END AS DOUBLE) AS "{c}" """
    for c in config.BINARY_FEATURES) + " FROM clean"

MASK_PHONE_SQL = CLEAN_CTES + """
SELECT customerID, CASE WHEN phone IS NULL THEN NULL
       ELSE substring(phone, 1, 3) || '****' || right(phone, 4) END AS phone_masked
FROM clean
"""

OBSERVED_REASONS_SQL = CLEAN_CTES + """, fired AS (
  SELECT customerID, label, list_filter([
      CASE WHEN Contract = 'Month-to-month' THEN 'contract_expiring' END,
      CASE WHEN MonthlyCharges > 80 THEN 'charge_too_high' END,
      CASE WHEN InternetService = 'Fiber optic' THEN 'network_unstable' END,
      CASE WHEN TechSupport = 'No' THEN 'no_tech_support' END,
      CASE WHEN OnlineSecurity = 'No' AND InternetService <> 'No' THEN 'no_security' END,
      CASE WHEN DeviceProtection = 'No' AND InternetService <> 'No' THEN 'no_protection' END],
      lambda x: x IS NOT NULL) AS codes
  FROM labelled)
SELECT customerID, label,
       CASE WHEN label <> 1 THEN CAST([] AS VARCHAR[])
            WHEN len(codes) = 0 THEN ['other'] ELSE codes[1:3] END AS reason_codes
FROM fired
"""
