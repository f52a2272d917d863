"""DuckDB SQL stating what the governance jobs return, over the raw tables as views.

The name-pattern list is rendered from the same constants the Spark job uses,
so these statements test the selection rules, not the list.
"""

from __future__ import annotations

from creditlake.functions.patterns import ISO_DATE, PLACEHOLDER_SECRETS, ROW_LEVEL_ONLY, SERVICE_TOKEN, VALUE_PATTERNS
from creditlake.operators.catalog import pattern_table

_PATTERNS = ",\n  ".join(
    f"({rank}, '{p}', {'NULL' if cat is None else repr(cat)})" for rank, p, cat in pattern_table())
_ROW_LEVEL = ", ".join(f"'{p}'" for p in ROW_LEVEL_ONLY)

_CAPTURE = "SELECT * FROM column_catalog WHERE captured_on = DATE '2025-06-30'"

#: Catalog rows of the observed capture with their name classification.
CLASSIFIED = f"""
c AS ({_CAPTURE}),
pat(rnk, pattern, category) AS (VALUES
  {_PATTERNS}),
m AS (SELECT c.env, c.table_name, c.column_name, p.rnk, p.pattern, p.category
      FROM c JOIN pat p ON contains(lower(c.column_name), p.pattern)
      AND NOT (coalesce(c.is_aggregate, false) AND p.pattern IN ({_ROW_LEVEL}))),
best AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY env, table_name, column_name
                                                    ORDER BY rnk, length(pattern) DESC, pattern) = 1),
classified AS (
  SELECT c.*, CASE WHEN b.rnk = 0 THEN 'pii' WHEN b.rnk = 1 THEN 'confidential'
                   WHEN b.pattern = 'customer_id' THEN 'pii' END AS by_name,
         b.category, b.pattern AS matched_pattern, coalesce(b.rnk = 2, false) AS quasi_identifier
  FROM c LEFT JOIN best b ON b.env = c.env AND b.table_name = c.table_name AND b.column_name = c.column_name)
"""

CLASSIFY_COLUMNS = "WITH " + CLASSIFIED + """
SELECT env, table_name, column_name, by_name AS classification, category, matched_pattern, quasi_identifier
FROM classified"""

CLASSIFICATION_AUDIT = "WITH " + CLASSIFIED + """
SELECT env, table_name, column_name, 'unlabelled_mart_column' AS finding, 'CRITICAL' AS severity
FROM classified WHERE layer = 'mart' AND classification IS NULL
UNION ALL
SELECT env, table_name, column_name, 'pii_below_pii', 'CRITICAL'
FROM classified WHERE by_name = 'pii' AND coalesce(classification, '') <> 'pii'"""

UNMASKED_PII_EXPOSURE = f"""
SELECT env, table_name, column_name, masking_required, mask_applied FROM ({_CAPTURE})
WHERE env = 'prod' AND layer = 'mart' AND classification = 'pii'
  AND (NOT coalesce(masking_required, false) OR NOT coalesce(mask_applied, false))"""

CLASSIFICATION_REVIEW = CLASSIFICATION_AUDIT + """
UNION ALL
SELECT env, table_name, column_name, 'unmasked_pii', 'CRITICAL' FROM classified
WHERE env = 'prod' AND layer = 'mart' AND classification = 'pii'
  AND (NOT coalesce(masking_required, false) OR NOT coalesce(mask_applied, false))"""

INHERIT_CLASSIFICATION = f"""
WITH RECURSIVE c AS ({_CAPTURE}),
lvl AS (SELECT *, CASE classification WHEN 'pii' THEN 4 WHEN 'confidential' THEN 3 WHEN 'internal' THEN 2
                  WHEN 'public' THEN 1 ELSE 0 END AS level FROM c),
walk(env, table_name, column_name, anc_table, anc_column, level, depth) AS (
  SELECT env, table_name, column_name, upstream_table, upstream_column, level, 0 FROM lvl
  UNION ALL
  SELECT w.env, w.table_name, w.column_name, u.upstream_table, u.upstream_column, u.level, w.depth + 1
  FROM walk w JOIN lvl u ON u.env = w.env AND u.table_name = w.anc_table AND u.column_name = w.anc_column
  WHERE w.depth < 64)
SELECT l.env, l.table_name, l.column_name, l.classification AS recorded_classification,
       CASE max(w.level) WHEN 4 THEN 'pii' WHEN 3 THEN 'confidential' WHEN 2 THEN 'internal' WHEN 1 THEN 'public'
       END AS effective_classification
FROM lvl l JOIN walk w ON w.env = l.env AND w.table_name = l.table_name AND w.column_name = l.column_name
GROUP BY l.env, l.table_name, l.column_name, l.classification"""

_DRIFT = """
d AS (SELECT * FROM column_catalog WHERE captured_on = DATE '2025-06-29'),
o AS (SELECT * FROM column_catalog WHERE captured_on = DATE '2025-06-30'),
t AS (SELECT DISTINCT env, table_name FROM d INTERSECT SELECT DISTINCT env, table_name FROM o),
dd AS (SELECT d.* FROM d JOIN t ON t.env = d.env AND t.table_name = d.table_name),
oo AS (SELECT o.* FROM o JOIN t ON t.env = o.env AND t.table_name = o.table_name),
dropped AS (SELECT * FROM dd WHERE NOT EXISTS (SELECT 1 FROM oo WHERE oo.env = dd.env
            AND oo.table_name = dd.table_name AND oo.column_name = dd.column_name)),
added AS (SELECT * FROM oo WHERE NOT EXISTS (SELECT 1 FROM dd WHERE dd.env = oo.env
          AND dd.table_name = oo.table_name AND dd.column_name = oo.column_name)),
ren AS (SELECT dr.env, dr.table_name, dr.column_name, ad.column_name AS new_column_name, dr.data_type AS old_type,
               ad.data_type AS new_type
        FROM dropped dr JOIN added ad ON dr.env = ad.env AND dr.table_name = ad.table_name
         AND dr.ordinal = ad.ordinal AND dr.data_type = ad.data_type),
drift AS (
  SELECT dd.env, dd.table_name, 'retyped' AS change, dd.column_name, CAST(NULL AS VARCHAR) AS new_column_name,
         dd.data_type AS old_type, oo.data_type AS new_type
  FROM dd JOIN oo ON oo.env = dd.env AND oo.table_name = dd.table_name AND oo.column_name = dd.column_name
  WHERE dd.data_type <> oo.data_type
  UNION ALL SELECT env, table_name, 'renamed', column_name, new_column_name, old_type, new_type FROM ren
  UNION ALL SELECT env, table_name, 'dropped', column_name, NULL, data_type, NULL FROM dropped x
   WHERE NOT EXISTS (SELECT 1 FROM ren WHERE ren.env = x.env AND ren.table_name = x.table_name
                     AND ren.column_name = x.column_name)
  UNION ALL SELECT env, table_name, 'added', column_name, column_name, NULL, data_type FROM added x
   WHERE NOT EXISTS (SELECT 1 FROM ren WHERE ren.env = x.env AND ren.table_name = x.table_name
                     AND ren.new_column_name = x.column_name))
"""

SCHEMA_DRIFT = "WITH " + _DRIFT + "SELECT * FROM drift"

BREAKING_CHANGES = "WITH " + _DRIFT + """,
newer AS (SELECT env, table_name, bool_or(access = 'public') AS public,
                 max(coalesce(model_version, 0)) AS new_version, max(deprecation_date) AS deprecation_date
          FROM o GROUP BY 1, 2),
older AS (SELECT env, table_name, max(coalesce(model_version, 0)) AS old_version FROM d GROUP BY 1, 2),
exposed AS (SELECT n.env, n.table_name FROM newer n LEFT JOIN older p ON p.env = n.env AND p.table_name = n.table_name
            WHERE coalesce(n.public, false)
              AND NOT (n.new_version > coalesce(p.old_version, 0) AND n.deprecation_date IS NOT NULL))
SELECT x.env, x.table_name, x.column_name, x.change, 'CRITICAL' AS severity
FROM drift x JOIN exposed e ON e.env = x.env AND e.table_name = x.table_name
WHERE x.change IN ('dropped', 'renamed', 'retyped')"""

ATTESTATION = f"""
WITH m AS (SELECT * FROM ({_CAPTURE}) WHERE layer = 'mart'),
t AS (SELECT env, table_name, bool_and(classification IS NOT NULL) AS labelled,
             avg(CASE WHEN coalesce(has_check, false) THEN 1.0 ELSE 0.0 END) AS share,
             bool_or(access = 'public') AS public, bool_or(model_version IS NOT NULL) AS versioned
      FROM m GROUP BY 1, 2)
SELECT env, table_name, 'contract' AS check_name, 'N/A' AS result FROM t
UNION ALL SELECT env, table_name, 'classification', CASE WHEN labelled THEN 'PASS' ELSE 'FAIL' END FROM t
UNION ALL SELECT env, table_name, 'test_coverage', CASE WHEN share >= 0.8 THEN 'PASS' ELSE 'FAIL' END FROM t
UNION ALL SELECT env, table_name, 'freshness', 'N/A' FROM t
UNION ALL SELECT env, table_name, 'versioning',
  CASE WHEN NOT coalesce(public, false) THEN 'N/A' WHEN coalesce(versioned, false) THEN 'PASS' ELSE 'FAIL' END FROM t"""

_PLACEHOLDERS = " OR ".join(f"contains(notes, '{p}')" for p in PLACEHOLDER_SECRETS)
SECRET_SCAN = f"""
SELECT DISTINCT customer_id, 'service_token' AS secret_kind FROM customer_contacts
WHERE regexp_matches(notes, '{SERVICE_TOKEN}')
UNION
SELECT DISTINCT customer_id, 'placeholder' FROM customer_contacts WHERE {_PLACEHOLDERS}"""

QUASI_IDENTIFIER_RISK = """
SELECT gender, nationality, CAST(year(date_of_birth) AS INTEGER) AS birth_year, count(*) AS row_count
FROM customer_contacts GROUP BY 1, 2, 3 HAVING count(*) < 5"""

_SCANNED = ("full_name", "email", "phone", "dni", "iban", "home_address", "gender", "nationality", "ip_address",
            "notes")


def _scan_value(column: str, kind: str) -> str:
    if kind == "phone":
        return f"regexp_replace({column}, '{ISO_DATE}', '', 'g')"
    return column


PII_VALUE_SCAN = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{k}' AS pii_type, "
    f"count(*) FILTER (WHERE regexp_matches({_scan_value(c, k)}, '{rx}')) AS match_count, "
    f"count({c}) AS non_null_count FROM customer_contacts"
    for c in _SCANNED for k, rx in VALUE_PATTERNS.items())


def _last_four(c: str) -> str:
    digits = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN length({digits}) <= 4 THEN '********' "
            f"ELSE '****' || right({digits}, 4) END")


APPLY_MASKING = f"""
SELECT customer_id,
  CASE WHEN full_name IS NOT NULL THEN array_to_string(list_transform(list_filter(
       string_split_regex(trim(full_name), '\\s+'), lambda w: length(w) > 0), lambda w: substring(w, 1, 1)), ' ') END
       AS full_name,
  CASE WHEN email IS NOT NULL THEN sha256(email) END AS email,
  {_last_four('phone')} AS phone,
  CASE WHEN dni IS NOT NULL THEN '********' END AS dni,
  {_last_four('iban')} AS iban,
  CASE WHEN home_address IS NULL THEN NULL
       WHEN length(regexp_extract(home_address, '^.*, (.*)$', 1)) > 0
        AND NOT regexp_matches(regexp_extract(home_address, '^.*, (.*)$', 1), '[0-9]')
       THEN regexp_extract(home_address, '^.*, (.*)$', 1) ELSE '********' END AS home_address,
  CAST(NULL AS DATE) AS date_of_birth, gender, nationality,
  CASE WHEN ip_address IS NOT NULL THEN '********' END AS ip_address, notes
FROM customer_contacts"""

DEV_ENVIRONMENT_COPY = """
SELECT * REPLACE (sha256('dev-copy|' || loan_id) AS loan_id, sha256('dev-copy|' || customer_id) AS customer_id,
                  sha256('dev-copy|' || account_id) AS account_id)
FROM loans"""

CHANGE_IMPACT = "WITH RECURSIVE " + _DRIFT + """,
changed AS (SELECT env, table_name FROM drift
            UNION (SELECT env, table_name FROM d EXCEPT SELECT env, table_name FROM o)
            UNION (SELECT env, table_name FROM o EXCEPT SELECT env, table_name FROM d)),
uses AS (SELECT DISTINCT env, table_name, upstream_table FROM o WHERE upstream_table IS NOT NULL),
reached AS (SELECT env, table_name, 0 AS hops FROM changed
            UNION SELECT u.env, u.table_name, r.hops + 1 FROM uses u JOIN reached r ON r.env = u.env AND r.table_name = u.upstream_table
            WHERE r.hops < 50)
SELECT r.env, r.table_name, min(r.hops) AS hops,
       (SELECT count(*) FROM o x WHERE x.env = r.env AND x.table_name = r.table_name AND x.upstream_table IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM o y WHERE y.env = x.env AND y.table_name = x.upstream_table AND y.column_name = x.upstream_column)) AS broken_columns
FROM reached r WHERE (r.env, r.table_name) IN (SELECT (env, table_name) FROM o) GROUP BY r.env, r.table_name"""
