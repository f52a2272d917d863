"""DuckDB SQL stating what the quality jobs return, over the raw tables as views."""

from __future__ import annotations

from creditlake.plans.checks import ACCEPTED


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHECK_NOT_NULL = "SELECT * FROM loans WHERE customer_id IS NULL"

CHECK_UNIQUE = """
SELECT payment_id, count(*) AS row_count FROM loan_payments
WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1"""

CHECK_RELATIONSHIPS = """
SELECT loan_id, count(*) AS row_count FROM loan_payments p
WHERE loan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = p.loan_id)
GROUP BY loan_id"""

CHECK_ACCEPTED_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, {c} AS value, count(*) AS row_count FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_in(vals)}) GROUP BY {c}"
    for t, c, vals in ACCEPTED)

CHECK_EXPRESSION = "SELECT * FROM loan_payments WHERE NOT coalesce(amount_paid <= amount_due, false)"

_ACC = dict(((t, c), vals) for t, c, vals in ACCEPTED)

CHECK_SUITE = f"""
WITH r AS (
  SELECT 'loans' AS table_name, 'loan_id_not_null' AS check_name, 'error' AS severity,
         (SELECT count(*) FROM loans WHERE loan_id IS NULL) AS failures
  UNION ALL SELECT 'loans', 'loan_id_unique', 'error',
         (SELECT count(*) FROM (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'loans', 'customer_id_relationships', 'warn',
         (SELECT count(*) FROM loans l WHERE customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.customer_id))
  UNION ALL SELECT 'loans', 'loan_status_accepted', 'error',
         (SELECT count(*) FROM loans WHERE loan_status IS NOT NULL
          AND loan_status NOT IN ({_in(_ACC[("loans", "loan_status")])}))
  UNION ALL SELECT 'loans', 'product_type_accepted', 'warn',
         (SELECT count(*) FROM loans WHERE product_type IS NOT NULL
          AND product_type NOT IN ({_in(_ACC[("loans", "product_type")])}))
  UNION ALL SELECT 'loan_payments', 'payment_id_unique', 'error',
         (SELECT count(*) FROM (SELECT payment_id FROM loan_payments WHERE payment_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'loan_payments', 'loan_id_relationships', 'warn',
         (SELECT count(*) FROM loan_payments p WHERE loan_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = p.loan_id))
  UNION ALL SELECT 'loan_payments', 'amount_paid_le_due', 'warn',
         (SELECT count(*) FROM loan_payments WHERE NOT coalesce(amount_paid <= amount_due, false))
  UNION ALL SELECT 'customers', 'customer_id_unique', 'error',
         (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'customers', 'segment_accepted', 'warn',
         (SELECT count(*) FROM customers WHERE segment IS NOT NULL
          AND segment NOT IN ({_in(_ACC[("customers", "segment")])}))
  UNION ALL SELECT 'customers', 'branch_id_relationships', 'warn',
         (SELECT count(*) FROM customers c WHERE branch_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_id = c.branch_id))),
s AS (SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
      FROM r)
SELECT table_name, check_name, severity, failures, status, bool_or(status = 'fail') OVER () AS blocking FROM s"""

SOURCE_FRESHNESS = """
WITH n AS (
  SELECT 'loans' AS source_name, max(loaded_at) AS newest_loaded_at FROM loans
  UNION ALL SELECT 'loan_payments', max(loaded_at) FROM loan_payments
  UNION ALL SELECT 'customers', max(loaded_at) FROM customers),
a AS (SELECT *, date_diff('microsecond', newest_loaded_at, TIMESTAMPTZ '2025-06-30 06:00:00+00') / 3600000000.0
                AS age_hours FROM n)
SELECT source_name, newest_loaded_at, age_hours,
       CASE WHEN newest_loaded_at IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM a"""

CONTRACT_ENFORCE = """
WITH k AS (SELECT loan_id, count(*) AS n FROM loans WHERE loan_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
c AS (SELECT
  (SELECT count(*) FROM loans WHERE loan_id IS NULL OR customer_id IS NULL OR product_type IS NULL
                                 OR loan_status IS NULL OR origination_date IS NULL) AS null_required_rows,
  (SELECT coalesce(sum(n), 0) FROM k) AS duplicate_key_rows)
SELECT 'loans' AS table_name, true AS schema_matches, null_required_rows, duplicate_key_rows,
       null_required_rows = 0 AND duplicate_key_rows = 0 AS accepted
FROM c"""

SOURCE_SCAN = "SELECT * FROM loans"
