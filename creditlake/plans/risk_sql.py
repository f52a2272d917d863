"""DuckDB SQL stating what the loan-risk jobs return, over the raw tables as views.

Used as an independent test of the Spark jobs: the same rules written as
plain SQL. Reporting date 2025-06-30; month-end history July 2024 - June 2025.
"""

from __future__ import annotations

#: Staged loans, payments and customers, the non-orphan loans and the daily snapshot, as CTEs.
STAGED = """
l_rows AS (SELECT DISTINCT * FROM loans WHERE loan_id IS NOT NULL),
l_last AS (SELECT *, count(*) OVER (PARTITION BY loan_id) AS n_latest
           FROM (SELECT * FROM l_rows QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY loan_id))),
stg_loans AS (
  SELECT loan_id, customer_id, account_id, lower(trim(product_type)) AS product_type, origination_date,
         maturity_date, original_amount, outstanding_balance, interest_rate, collateral_value,
         lower(trim(loan_status)) AS loan_status, upper(trim(risk_rating)) AS risk_rating, loaded_at
  FROM l_last
  WHERE n_latest = 1
    AND lower(trim(product_type)) IN ('mortgage', 'consumer', 'business', 'credit_line')
    AND lower(trim(loan_status)) IN ('active', 'closed', 'defaulted', 'restructured')),
p_rows AS (SELECT DISTINCT * FROM loan_payments WHERE payment_id IS NOT NULL),
p_last AS (SELECT *, count(*) OVER (PARTITION BY payment_id) AS n_latest
           FROM (SELECT * FROM p_rows QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY payment_id))),
stg_payments AS (
  SELECT payment_id, loan_id, due_date, payment_date, amount_due, amount_paid, principal_component,
         interest_component, days_past_due, lower(trim(payment_status)) AS payment_status, loaded_at
  FROM p_last
  WHERE n_latest = 1 AND lower(trim(payment_status)) IN ('paid', 'partial', 'unpaid', 'written_off')),
c_rows AS (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL),
c_last AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_latest
           FROM (SELECT * FROM c_rows QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY customer_id))),
stg_customers AS (
  SELECT customer_id, lower(trim(customer_type)) AS customer_type, lower(trim(segment)) AS segment, branch_id,
         upper(trim(country)) AS country, registration_date, is_active, loaded_at
  FROM c_last
  WHERE n_latest = 1 AND lower(trim(customer_type)) IN ('individual', 'business')
    AND (segment IS NULL OR lower(trim(segment)) IN ('retail', 'premium', 'private_banking', 'sme', 'corporate'))),
kept AS (SELECT * FROM stg_loans WHERE customer_id IN (SELECT customer_id FROM stg_customers)),
overdue AS (SELECT * FROM stg_payments
            WHERE payment_status IN ('unpaid', 'partial') AND due_date <= DATE '2025-06-30'),
worst AS (SELECT loan_id, max(greatest(coalesce(days_past_due, 0), 0)) AS d FROM overdue GROUP BY loan_id),
snap AS (
  SELECT DATE '2025-06-30' AS snapshot_date, l.loan_id, l.customer_id, l.product_type, l.loan_status,
         c.segment, c.branch_id, b.region, l.outstanding_balance,
         CAST(coalesce(w.d, 0) AS INTEGER) AS max_days_past_due,
         CASE WHEN coalesce(w.d, 0) = 0 THEN 'current' WHEN w.d <= 30 THEN '1_30' WHEN w.d <= 60 THEN '31_60'
              WHEN w.d <= 90 THEN '61_90' ELSE 'over_90' END AS delinquency_bucket
  FROM kept l
  LEFT JOIN worst w ON w.loan_id = l.loan_id
  LEFT JOIN stg_customers c ON c.customer_id = l.customer_id
  LEFT JOIN branches b ON b.branch_id = c.branch_id
  WHERE l.loan_status IN ('active', 'restructured')),
prov AS (
  SELECT s.loan_id, s.product_type, s.delinquency_bucket,
         coalesce(o.stage, d.stage) AS stage, coalesce(o.rate, d.rate) AS provision_rate, s.outstanding_balance,
         s.outstanding_balance * coalesce(o.rate, d.rate) AS provision_amount
  FROM snap s
  LEFT JOIN provision_rates o ON o.delinquency_bucket = s.delinquency_bucket AND o.product_type = s.product_type
  LEFT JOIN provision_rates d ON d.delinquency_bucket = s.delinquency_bucket AND d.product_type IS NULL),
fact AS (
  SELECT p.payment_id, p.loan_id, l.customer_id, l.product_type, p.due_date, p.payment_date, p.amount_due,
         p.amount_paid, p.principal_component, p.interest_component, p.days_past_due, p.payment_status,
         CASE WHEN greatest(coalesce(p.days_past_due, 0), 0) = 0 THEN 'current'
              WHEN p.days_past_due <= 30 THEN '1_30' WHEN p.days_past_due <= 60 THEN '31_60'
              WHEN p.days_past_due <= 90 THEN '61_90' ELSE 'over_90' END AS delinquency_bucket,
         p.loaded_at
  FROM stg_payments p JOIN kept l ON l.loan_id = p.loan_id)
"""

#: Month-end snapshots reconstructed from today's state (the history the trend reports read).
HISTORY = """,
dates AS (SELECT last_day(DATE '2024-07-01' + to_months(CAST(range AS INTEGER))) AS d FROM range(12)),
act AS (SELECT * FROM kept WHERE loan_status IN ('active', 'restructured')),
inst AS (SELECT * FROM stg_payments
         WHERE loan_id IN (SELECT loan_id FROM act) AND payment_status <> 'written_off'),
grid AS (SELECT d.d AS snapshot_date, a.* FROM act a JOIN dates d ON a.origination_date <= d.d),
open_at AS (
  SELECT g.loan_id, g.snapshot_date, min(i.due_date) AS first_due
  FROM grid g JOIN inst i ON i.loan_id = g.loan_id AND i.due_date <= g.snapshot_date
   AND (i.payment_status IN ('unpaid', 'partial') OR i.payment_date IS NULL OR i.payment_date > g.snapshot_date)
  GROUP BY 1, 2),
back AS (
  SELECT g.loan_id, g.snapshot_date, sum(i.principal_component) AS s
  FROM grid g JOIN inst i ON i.loan_id = g.loan_id AND i.payment_status = 'paid'
   AND i.payment_date > g.snapshot_date
  GROUP BY 1, 2),
hist AS (
  SELECT g.snapshot_date, g.loan_id, g.customer_id, g.product_type, g.loan_status, c.segment, c.branch_id,
         b.region, CAST(g.outstanding_balance + coalesce(k.s, 0) AS DECIMAL(18, 2)) AS outstanding_balance,
         CAST(coalesce(date_diff('day', o.first_due, g.snapshot_date), 0) AS INTEGER) AS max_days_past_due
  FROM grid g
  LEFT JOIN open_at o ON o.loan_id = g.loan_id AND o.snapshot_date = g.snapshot_date
  LEFT JOIN back k ON k.loan_id = g.loan_id AND k.snapshot_date = g.snapshot_date
  LEFT JOIN stg_customers c ON c.customer_id = g.customer_id
  LEFT JOIN branches b ON b.branch_id = c.branch_id),
history AS (
  SELECT *, CASE WHEN max_days_past_due = 0 THEN 'current' WHEN max_days_past_due <= 30 THEN '1_30'
                 WHEN max_days_past_due <= 60 THEN '31_60' WHEN max_days_past_due <= 90 THEN '61_90'
                 ELSE 'over_90' END AS delinquency_bucket
  FROM hist)
"""

_LOAN_COLUMNS = ("loan_id, customer_id, account_id, product_type, origination_date, maturity_date, original_amount, "
                 "outstanding_balance, interest_rate, collateral_value, loan_status, risk_rating, loaded_at")
_SNAPSHOT_COLUMNS = ("snapshot_date, loan_id, customer_id, product_type, loan_status, segment, branch_id, region, "
                     "outstanding_balance, max_days_past_due, delinquency_bucket")


def statement(body: str, history: bool = False, loaded_before: str | None = None) -> str:
    """A full statement: the staging CTEs (and the month-end history), then ``body``.

    ``loaded_before`` (a TIMESTAMPTZ literal) restricts every loaded source to
    rows that had arrived by then.
    """
    ctes = STAGED + (HISTORY if history else "")
    if loaded_before is not None:
        for t in ("loans", "loan_payments", "customers"):
            ctes = ctes.replace(f"FROM {t} WHERE", f"FROM (SELECT * FROM {t} WHERE loaded_at < {loaded_before}) WHERE")
    return "WITH " + ctes + "\n" + body


STAGING_LOANS = statement("SELECT * FROM stg_loans")
STAGING_LOAN_PAYMENTS = statement("SELECT * FROM stg_payments")
STAGING_CUSTOMERS = statement("SELECT * FROM stg_customers")
PROVISION_SEED_LOAD = "SELECT delinquency_bucket, product_type, stage, rate FROM provision_rates"

ORPHAN_RECORDS = statement("""
SELECT 'payment_without_loan' AS record_type, payment_id AS record_id, loan_id AS missing_key
FROM stg_payments p WHERE NOT EXISTS (SELECT 1 FROM stg_loans l WHERE l.loan_id = p.loan_id)
UNION ALL
SELECT 'loan_without_customer', loan_id, customer_id
FROM stg_loans l WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = l.customer_id)""")

EXCLUDE_ORPHANS = statement("SELECT * FROM kept")
ACTIVE_PORTFOLIO = statement("SELECT * FROM kept WHERE loan_status IN ('active', 'restructured')")
OVERDUE_INSTALLMENTS = statement("SELECT * FROM overdue")

INT_LOAN_DELINQUENCY_BANDS = statement("""
SELECT l.loan_id, CAST(coalesce(w.d, 0) AS INTEGER) AS max_days_past_due,
       CASE WHEN coalesce(w.d, 0) = 0 THEN 'current' WHEN w.d <= 30 THEN '1_30' WHEN w.d <= 60 THEN '31_60'
            WHEN w.d <= 90 THEN '61_90' ELSE 'over_90' END AS delinquency_bucket
FROM kept l LEFT JOIN worst w ON w.loan_id = l.loan_id""")

FCT_LOAN_DAILY_SNAPSHOT = statement("SELECT * FROM snap")
FCT_LOAN_PAYMENT = statement("SELECT * FROM fact")

DIM_LOAN = statement("""
SELECT loan_id, product_type, origination_date, maturity_date, original_amount, collateral_value, ltv,
       CASE WHEN ltv IS NULL THEN 'unknown' WHEN ltv <= 0.6 THEN 'up_to_60' WHEN ltv <= 0.8 THEN '60_80'
            WHEN ltv <= 1.0 THEN '80_100' ELSE 'over_100' END AS ltv_band,
       CASE WHEN collateral_value > 0 AND product_type = 'mortgage' THEN 'real_estate'
            WHEN collateral_value > 0 THEN 'other' ELSE 'none' END AS collateral_type
FROM (SELECT *, CASE WHEN collateral_value <> 0 THEN CAST(original_amount AS DOUBLE) / CAST(collateral_value AS DOUBLE)
                END AS ltv FROM kept)""")

DIM_CUSTOMER = statement("""
SELECT c.customer_id, c.customer_type, c.segment, c.branch_id, b.region, b.zone, r.risk_rating,
       CAST(coalesce(r.n, 0) AS BIGINT) AS loan_count
FROM stg_customers c
LEFT JOIN branches b ON b.branch_id = c.branch_id
LEFT JOIN (SELECT customer_id, max(risk_rating) AS risk_rating, count(*) AS n FROM stg_loans GROUP BY 1) r
  ON r.customer_id = c.customer_id""")

DIM_BRANCH = "SELECT branch_id, branch_name, region, zone, is_active FROM branches"

NPL_RATIO = statement("""
, g AS (
  SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS dimension_value,
         coalesce(sum(CASE WHEN delinquency_bucket = 'over_90' THEN outstanding_balance END), 0) AS npl_balance,
         sum(outstanding_balance) AS active_balance FROM snap
  UNION ALL
  SELECT 'segment', segment, coalesce(sum(CASE WHEN delinquency_bucket = 'over_90' THEN outstanding_balance END), 0),
         sum(outstanding_balance) FROM snap GROUP BY segment
  UNION ALL
  SELECT 'product_type', product_type,
         coalesce(sum(CASE WHEN delinquency_bucket = 'over_90' THEN outstanding_balance END), 0),
         sum(outstanding_balance) FROM snap GROUP BY product_type
  UNION ALL
  SELECT 'branch_id', branch_id, coalesce(sum(CASE WHEN delinquency_bucket = 'over_90' THEN outstanding_balance END), 0),
         sum(outstanding_balance) FROM snap GROUP BY branch_id)
SELECT dimension, dimension_value, npl_balance, active_balance,
       CASE WHEN active_balance <> 0 THEN CAST(npl_balance AS DOUBLE) / CAST(active_balance AS DOUBLE) END AS npl_ratio
FROM g""")

TOTAL_EXPOSURE_EAD = statement("""
SELECT product_type, segment, sum(outstanding_balance) AS exposure, count(*) AS loan_count
FROM snap GROUP BY product_type, segment""")

LOAN_PROVISIONS = statement("SELECT * FROM prov")

PROVISION_BY_BUCKET = statement("""
SELECT delinquency_bucket, stage, count(*) AS loan_count, sum(outstanding_balance) AS exposure,
       sum(provision_amount) AS provision_amount
FROM prov GROUP BY delinquency_bucket, stage""")

PROVISION_COVERAGE_RATIO = statement("""
SELECT delinquency_bucket, product_type, sum(provision_amount) AS provision_amount,
       sum(outstanding_balance) AS exposure,
       CASE WHEN sum(outstanding_balance) <> 0
            THEN CAST(sum(provision_amount) AS DOUBLE) / CAST(sum(outstanding_balance) AS DOUBLE) END AS coverage_ratio
FROM prov WHERE outstanding_balance IS NOT NULL GROUP BY delinquency_bucket, product_type""")

LOANS_AT_RISK_COUNT = statement("""
SELECT delinquency_bucket, branch_id, count(*) AS loan_count
FROM snap WHERE delinquency_bucket IN ('31_60', '61_90') GROUP BY delinquency_bucket, branch_id""")

LOANS_AT_RISK_BALANCE = statement("""
SELECT delinquency_bucket, branch_id, sum(outstanding_balance) AS at_risk_balance
FROM snap WHERE delinquency_bucket IN ('31_60', '61_90') GROUP BY delinquency_bucket, branch_id""")

RECOVERY_RATE = statement("""
SELECT delinquency_bucket, CAST(date_trunc('month', due_date) AS DATE) AS due_month,
       sum(amount_due) AS amount_due_sum, sum(amount_paid) AS amount_paid_sum,
       CASE WHEN sum(amount_due) <> 0 THEN CAST(sum(amount_paid) AS DOUBLE) / CAST(sum(amount_due) AS DOUBLE)
       END AS recovery_rate
FROM fact WHERE days_past_due > 0 AND due_date <= DATE '2025-06-30' GROUP BY 1, 2""")

LTV_DISTRIBUTION = statement("""
, dl AS (
  SELECT loan_id, original_amount,
         CASE WHEN ltv IS NULL THEN 'unknown' WHEN ltv <= 0.6 THEN 'up_to_60' WHEN ltv <= 0.8 THEN '60_80'
              WHEN ltv <= 1.0 THEN '80_100' ELSE 'over_100' END AS ltv_band
  FROM (SELECT *, CASE WHEN collateral_value <> 0
                       THEN CAST(original_amount AS DOUBLE) / CAST(collateral_value AS DOUBLE) END AS ltv FROM kept)),
  m AS (SELECT dl.* FROM snap s JOIN dl ON dl.loan_id = s.loan_id WHERE s.product_type = 'mortgage')
SELECT ltv_band, count(*) AS loan_count, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM m) AS share,
       sum(original_amount) AS original_amount_sum
FROM m GROUP BY ltv_band""")

LGD_PROXY = statement("""
SELECT s.loan_id, s.product_type, s.outstanding_balance, r.lgd_rate, s.outstanding_balance * r.lgd_rate AS expected_loss
FROM snap s LEFT JOIN lgd_rates r ON r.product_type = s.product_type""")

SNAPSHOT_BACKFILL = statement(f"SELECT {_SNAPSHOT_COLUMNS} FROM history", history=True)

NPL_TREND = statement("""
, monthly AS (
  SELECT snapshot_date AS month_end,
         coalesce(sum(CASE WHEN delinquency_bucket = 'over_90' THEN outstanding_balance END), 0) AS npl_balance,
         sum(outstanding_balance) AS active_balance
  FROM history GROUP BY snapshot_date),
  r AS (SELECT *, CASE WHEN active_balance <> 0 THEN CAST(npl_balance AS DOUBLE) / CAST(active_balance AS DOUBLE)
                  END AS npl_ratio,
               year(month_end) * 12 + month(month_end) AS month_no FROM monthly),
  slope AS (SELECT regr_slope(npl_ratio, CAST(month_no AS DOUBLE)) AS b FROM r)
SELECT month_end, npl_balance, active_balance, npl_ratio,
       npl_ratio - lag(npl_ratio) OVER (ORDER BY month_end) AS change_from_prior,
       CASE WHEN (SELECT b FROM slope) > 0 THEN 'rising' WHEN (SELECT b FROM slope) < 0 THEN 'falling'
            ELSE 'flat' END AS direction
FROM r""", history=True)

BRANCH_NPL_RANKING = statement("""
, b AS (
  SELECT branch_id, max(region) AS region,
         coalesce(sum(CASE WHEN delinquency_bucket = 'over_90' THEN outstanding_balance END), 0) AS npl_balance,
         sum(outstanding_balance) AS active_balance
  FROM snap WHERE branch_id IS NOT NULL GROUP BY branch_id),
  r AS (SELECT *, CASE WHEN active_balance <> 0 THEN CAST(npl_balance AS DOUBLE) / CAST(active_balance AS DOUBLE)
                  END AS npl_ratio FROM b)
SELECT branch_id, region, npl_balance, active_balance, npl_ratio,
       CAST(rank() OVER (ORDER BY npl_ratio DESC) AS INTEGER) AS npl_rank
FROM r WHERE npl_ratio IS NOT NULL""")

TOP_LOANS_AT_RISK = statement("""
SELECT CAST(row_number() OVER (ORDER BY outstanding_balance DESC, loan_id) AS INTEGER) AS rank_no, loan_id,
       customer_id, branch_id, product_type, delinquency_bucket, max_days_past_due, outstanding_balance
FROM snap WHERE delinquency_bucket IN ('31_60', '61_90') AND outstanding_balance IS NOT NULL
QUALIFY rank_no <= 100""")

LOAN_PAYMENT_HISTORY = statement("""
SELECT loan_id, CAST(row_number() OVER (PARTITION BY loan_id ORDER BY due_date, payment_id) AS INTEGER)
       AS installment_number, payment_id, due_date, payment_date, amount_due, amount_paid, days_past_due, payment_status
FROM fact WHERE loan_id IN ('LN100000000000', 'LN100000000001', 'LN100000000002')""")

LOAN_EVOLUTION = statement("""
SELECT loan_id, snapshot_date, outstanding_balance, delinquency_bucket,
       lag(delinquency_bucket) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS previous_bucket,
       CAST(max(max_days_past_due) OVER (PARTITION BY loan_id ORDER BY snapshot_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS worst_days_past_due_to_date
FROM history WHERE loan_id IN ('LN100000000000', 'LN100000000001', 'LN100000000002')""", history=True)

METRIC_QUERY = statement("""
, rows AS (
  SELECT h.*, h.outstanding_balance * coalesce(o.rate, d.rate) AS provision_amount
  FROM history h
  LEFT JOIN provision_rates o ON o.delinquency_bucket = h.delinquency_bucket AND o.product_type = h.product_type
  LEFT JOIN provision_rates d ON d.delinquency_bucket = h.delinquency_bucket AND d.product_type IS NULL
  WHERE h.snapshot_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND h.product_type = 'mortgage')
SELECT snapshot_date AS month_end, segment, sum(outstanding_balance) AS exposure,
       CASE WHEN sum(outstanding_balance) <> 0 THEN
            CAST(coalesce(sum(CASE WHEN delinquency_bucket = 'over_90' THEN outstanding_balance END), 0) AS DOUBLE)
            / CAST(sum(outstanding_balance) AS DOUBLE) END AS npl_ratio,
       CASE WHEN sum(outstanding_balance) <> 0 THEN
            CAST(sum(provision_amount) AS DOUBLE) / CAST(sum(outstanding_balance) AS DOUBLE) END
            AS provision_coverage_ratio
FROM rows GROUP BY snapshot_date, segment""", history=True)

METRIC_DRIFT = statement("""
, r AS (
  SELECT l.loan_status, l.outstanding_balance, c.segment,
         CASE WHEN coalesce(w.d, 0) > 90 THEN 1 ELSE 0 END AS npl
  FROM kept l LEFT JOIN worst w ON w.loan_id = l.loan_id
  LEFT JOIN stg_customers c ON c.customer_id = l.customer_id
  WHERE l.loan_status IN ('active', 'restructured', 'defaulted')),
  g AS (
  SELECT segment,
         coalesce(sum(CASE WHEN loan_status <> 'defaulted' AND npl = 1 THEN outstanding_balance END), 0) AS c_npl,
         sum(CASE WHEN loan_status <> 'defaulted' THEN outstanding_balance END) AS c_all,
         coalesce(sum(CASE WHEN npl = 1 THEN outstanding_balance END), 0) AS t_npl,
         sum(outstanding_balance) AS t_all
  FROM r GROUP BY segment),
  v AS (SELECT segment,
               CASE WHEN c_all <> 0 THEN CAST(c_npl AS DOUBLE) / CAST(c_all AS DOUBLE) END AS canonical_value,
               CASE WHEN t_all <> 0 THEN CAST(t_npl AS DOUBLE) / CAST(t_all AS DOUBLE) END AS candidate_value
        FROM g)
SELECT segment, canonical_value, candidate_value, candidate_value - canonical_value AS difference
FROM v
WHERE abs(candidate_value - canonical_value) > 1e-6 OR ((canonical_value IS NULL) <> (candidate_value IS NULL))""")

NIGHTLY_RISK_BUILD = FCT_LOAN_DAILY_SNAPSHOT
DAILY_SNAPSHOT_INCREMENTAL = FCT_LOAN_DAILY_SNAPSHOT
PAYMENT_FACT_MERGE = FCT_LOAN_PAYMENT
TABLE_MATERIALIZE = DIM_CUSTOMER

ROLL_RATE_MATRIX = statement("""
, steps AS (SELECT d AS month_end, lead(d) OVER (ORDER BY d) AS next_month_end FROM dates),
moves AS (
  SELECT s.month_end, s.next_month_end, h.delinquency_bucket AS from_bucket,
         coalesce(n.delinquency_bucket, 'exited') AS to_bucket, h.outstanding_balance AS b
  FROM history h JOIN steps s ON h.snapshot_date = s.month_end AND s.next_month_end IS NOT NULL
  LEFT JOIN history n ON n.loan_id = h.loan_id AND n.snapshot_date = s.next_month_end),
counted AS (
  SELECT month_end, next_month_end, from_bucket, to_bucket, count(*) AS loan_count, sum(b) AS from_balance
  FROM moves GROUP BY ALL)
SELECT *,
  CAST(loan_count AS DOUBLE) / CAST(sum(loan_count) OVER w AS DOUBLE) AS roll_rate,
  CASE WHEN sum(from_balance) OVER w <> 0
       THEN CAST(from_balance AS DOUBLE) / CAST(sum(from_balance) OVER w AS DOUBLE) END AS balance_roll_rate
FROM counted WINDOW w AS (PARTITION BY month_end, from_bucket)""", history=True)

VINTAGE_NPL = statement("""
, cohorts AS (
  SELECT CAST(date_trunc('quarter', k.origination_date) AS DATE) AS cohort_quarter, h.snapshot_date AS month_end,
         h.outstanding_balance AS b, h.delinquency_bucket
  FROM history h JOIN kept k ON k.loan_id = h.loan_id),
g AS (
  SELECT cohort_quarter, month_end, count(*) AS loan_count, sum(b) AS balance,
         coalesce(sum(CASE WHEN delinquency_bucket = 'over_90' THEN b END), 0) AS npl_balance
  FROM cohorts GROUP BY ALL)
SELECT cohort_quarter, month_end,
       CAST(date_diff('month', cohort_quarter, month_end) AS INTEGER) AS months_on_book,
       loan_count, balance, npl_balance,
       CASE WHEN balance <> 0 THEN CAST(npl_balance AS DOUBLE) / CAST(balance AS DOUBLE) END AS npl_ratio
FROM g""", history=True)

EXPOSURE_CONCENTRATION = statement("""
, per AS (
  SELECT 'customer_id' AS dimension, customer_id AS v, sum(outstanding_balance) AS e FROM snap GROUP BY 1, 2
  UNION ALL SELECT 'branch_id', branch_id, sum(outstanding_balance) FROM snap GROUP BY 1, 2
  UNION ALL SELECT 'region', region, sum(outstanding_balance) FROM snap GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY e DESC NULLS LAST) AS n FROM per),
g AS (
  SELECT dimension, count(*) AS groups, sum(e) AS total_exposure,
         sum(CAST(e AS DOUBLE) * CAST(e AS DOUBLE)) AS squares,
         max(e) AS largest, sum(CASE WHEN n <= 10 THEN e END) AS top
  FROM ranked GROUP BY dimension)
SELECT dimension, groups, total_exposure,
       CASE WHEN total_exposure <> 0 THEN CAST(largest AS DOUBLE) / CAST(total_exposure AS DOUBLE) END
         AS largest_share,
       CASE WHEN total_exposure <> 0 THEN CAST(top AS DOUBLE) / CAST(total_exposure AS DOUBLE) END AS top10_share,
       CASE WHEN total_exposure <> 0 THEN squares / (CAST(total_exposure AS DOUBLE) * CAST(total_exposure AS DOUBLE))
       END AS hhi
FROM g""")

RISK_COMMITTEE_REPORT = statement("""
, priced AS (
  SELECT h.*, h.outstanding_balance * coalesce(o.rate, d.rate) AS provision
  FROM history h
  LEFT JOIN provision_rates o ON o.delinquency_bucket = h.delinquency_bucket AND o.product_type = h.product_type
  LEFT JOIN provision_rates d ON d.delinquency_bucket = h.delinquency_bucket AND d.product_type IS NULL),
rows_of_both AS (
  SELECT snapshot_date AS month_end, segment, product_type, branch_id, outstanding_balance AS bal,
         CASE WHEN delinquency_bucket = 'over_90' THEN outstanding_balance END AS npl, provision,
         delinquency_bucket IN ('31_60', '61_90') AS at_risk, NULL AS paid, NULL AS due
  FROM priced
  UNION ALL
  SELECT last_day(f.due_date), c.segment, f.product_type, c.branch_id, NULL, NULL, NULL, false, f.amount_paid, f.amount_due
  FROM fact f LEFT JOIN stg_customers c USING (customer_id)
  WHERE f.days_past_due > 0 AND last_day(f.due_date) BETWEEN DATE '2024-07-31' AND DATE '2025-06-30'),
by_dimension AS (
  SELECT month_end, 'all' AS dimension, NULL AS dimension_value, * EXCLUDE (month_end) FROM rows_of_both
  UNION ALL SELECT month_end, 'segment', segment, * EXCLUDE (month_end) FROM rows_of_both
  UNION ALL SELECT month_end, 'product_type', product_type, * EXCLUDE (month_end) FROM rows_of_both
  UNION ALL SELECT month_end, 'branch_id', branch_id, * EXCLUDE (month_end) FROM rows_of_both)
SELECT month_end, dimension, dimension_value, coalesce(sum(bal), 0) AS total_exposure_ead,
       CAST(coalesce(sum(npl), 0) AS DOUBLE) / nullif(CAST(sum(bal) AS DOUBLE), 0) AS npl_ratio,
       CAST(coalesce(sum(provision), 0) AS DOUBLE) / nullif(CAST(sum(bal) AS DOUBLE), 0) AS provision_coverage_ratio,
       count_if(at_risk) AS loans_at_risk_count, coalesce(sum(CASE WHEN at_risk THEN bal END), 0) AS loans_at_risk_balance,
       CAST(coalesce(sum(paid), 0) AS DOUBLE) / nullif(CAST(sum(due) AS DOUBLE), 0) AS recovery_rate
FROM by_dimension GROUP BY month_end, dimension, dimension_value""", history=True)

REALIZED_LGD = statement("""
, defaults AS (
  SELECT loan_id, effective_date AS defaulted_on, outstanding_balance AS exposure FROM loan_status_history
  WHERE lower(trim(loan_status)) = 'defaulted'
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY effective_date, change_id) = 1),
chosen AS (
  SELECT k.loan_id, k.product_type, d.defaulted_on, d.exposure FROM kept k JOIN defaults d USING (loan_id)
  WHERE d.defaulted_on <= DATE '2025-06-30' AND d.exposure > 0),
money AS (
  SELECT loan_id, payment_date AS paid_on, amount_paid AS amount FROM stg_payments
  UNION ALL SELECT loan_id, recovery_date, amount FROM (SELECT DISTINCT * FROM loan_recoveries)),
collected AS (
  SELECT c.loan_id, sum(m.amount) AS recovered FROM chosen c JOIN money m USING (loan_id)
  WHERE m.paid_on BETWEEN c.defaulted_on AND DATE '2025-06-30' GROUP BY c.loan_id)
SELECT c.product_type, CAST(date_trunc('quarter', c.defaulted_on) AS DATE) AS default_quarter, count(*) AS loan_count,
       sum(c.exposure) AS exposure, coalesce(sum(x.recovered), 0) AS recovered,
       1 - CAST(coalesce(sum(x.recovered), 0) AS DOUBLE) / CAST(sum(c.exposure) AS DOUBLE) AS realized_lgd, max(l.lgd_rate) AS proxy_lgd
FROM chosen c LEFT JOIN collected x USING (loan_id) LEFT JOIN lgd_rates l ON l.product_type = c.product_type
GROUP BY 1, 2""")

#: Month-end snapshots and late installments with the sums of the six library metrics, by all their dimensions.
_LIBRARY_ROWS = """
, priced AS (
  SELECT h.*, h.outstanding_balance * coalesce(o.rate, d.rate) AS provision
  FROM history h
  LEFT JOIN provision_rates o ON o.delinquency_bucket = h.delinquency_bucket AND o.product_type = h.product_type
  LEFT JOIN provision_rates d ON d.delinquency_bucket = h.delinquency_bucket AND d.product_type IS NULL),
rows_of_both AS (
  SELECT snapshot_date AS month_end, segment, product_type, branch_id, delinquency_bucket, outstanding_balance AS bal, provision, NULL AS paid, NULL AS due, true AS booked
  FROM priced
  UNION ALL
  SELECT last_day(f.due_date), c.segment, f.product_type, c.branch_id, f.delinquency_bucket, NULL, NULL, f.amount_paid, f.amount_due, false
  FROM fact f LEFT JOIN stg_customers c USING (customer_id)
  WHERE f.days_past_due > 0 AND last_day(f.due_date) BETWEEN DATE '2024-07-31' AND DATE '2025-06-30')
"""

SELF_SERVICE_METRICS = statement(_LIBRARY_ROWS + """
SELECT month_end,
       concat_ws(',', CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(product_type) = 0 THEN 'product_type' END,
                 CASE WHEN grouping(branch_id) = 0 THEN 'branch_id' END, CASE WHEN grouping(delinquency_bucket) = 0 THEN 'delinquency_bucket' END) AS sliced_by,
       segment, product_type, branch_id, delinquency_bucket, coalesce(sum(bal), 0) AS total_exposure_ead,
       CAST(coalesce(sum(CASE WHEN delinquency_bucket = 'over_90' THEN bal END), 0) AS DOUBLE) / nullif(CAST(sum(bal) AS DOUBLE), 0) AS npl_ratio,
       CAST(coalesce(sum(provision), 0) AS DOUBLE) / nullif(CAST(sum(bal) AS DOUBLE), 0) AS provision_coverage_ratio,
       count_if(booked AND delinquency_bucket IN ('31_60', '61_90')) AS loans_at_risk_count,
       coalesce(sum(CASE WHEN delinquency_bucket IN ('31_60', '61_90') THEN bal END), 0) AS loans_at_risk_balance,
       CAST(coalesce(sum(paid), 0) AS DOUBLE) / nullif(CAST(sum(due) AS DOUBLE), 0) AS recovery_rate
FROM (SELECT * EXCLUDE (delinquency_bucket), delinquency_bucket FROM rows_of_both)
GROUP BY month_end, CUBE (segment, product_type, branch_id, delinquency_bucket)""", history=True)

METRIC_LIBRARY_AUDIT = statement("""
, l AS (
  SELECT k.*, c.segment, k.loan_status IN ('active', 'restructured') AS act, coalesce(w.d, 0) AS d
  FROM kept k JOIN stg_customers c USING (customer_id) LEFT JOIN worst w USING (loan_id)),
b AS (
  SELECT l.*, CASE WHEN d = 0 THEN 'current' WHEN d <= 30 THEN '1_30' WHEN d <= 60 THEN '31_60' WHEN d <= 90 THEN '61_90' ELSE 'over_90' END AS bucket FROM l),
r AS (
  SELECT b.*, b.outstanding_balance * coalesce(o.rate, e.rate) AS provision
  FROM b LEFT JOIN provision_rates o ON o.delinquency_bucket = b.bucket AND o.product_type = b.product_type
  LEFT JOIN provision_rates e ON e.delinquency_bucket = b.bucket AND e.product_type IS NULL),
loan_values AS (
  SELECT segment,
    sum(outstanding_balance) FILTER (act) AS ead, sum(outstanding_balance) FILTER (act OR loan_status = 'defaulted') AS ead_team,
    CAST(sum(CASE WHEN bucket = 'over_90' THEN outstanding_balance ELSE 0 END) FILTER (act) AS DOUBLE) / nullif(sum(outstanding_balance) FILTER (act), 0) AS npl,
    CAST(count(*) FILTER (act AND bucket = 'over_90') AS DOUBLE) / nullif(count(*) FILTER (act), 0) AS npl_team,
    CAST(sum(provision) FILTER (act) AS DOUBLE) / nullif(sum(outstanding_balance) FILTER (act), 0) AS cover,
    CAST(sum(provision) FILTER (act) AS DOUBLE) / nullif(sum(original_amount) FILTER (act AND outstanding_balance IS NOT NULL), 0) AS cover_team,
    count(*) FILTER (act AND bucket IN ('31_60', '61_90')) AS risk, count(*) FILTER (act AND bucket IN ('1_30', '31_60', '61_90')) AS risk_team
  FROM r GROUP BY segment),
late AS (
  SELECT c.segment, CAST(sum(amount_paid) AS DOUBLE) / nullif(sum(amount_due), 0) AS rate,
         CAST(sum(CASE WHEN amount_paid > amount_due THEN amount_due ELSE amount_paid END) AS DOUBLE) / nullif(sum(amount_due), 0) AS rate_team
  FROM fact f JOIN stg_customers c USING (customer_id) WHERE f.days_past_due > 0 AND f.due_date <= DATE '2025-06-30' GROUP BY c.segment),
v AS (
  SELECT 'total_exposure_ead' AS metric, segment, CAST(ead AS DOUBLE) AS canonical_value, CAST(ead_team AS DOUBLE) AS candidate_value FROM loan_values
  UNION ALL SELECT 'npl_ratio', segment, npl, npl_team FROM loan_values
  UNION ALL SELECT 'provision_coverage_ratio', segment, cover, cover_team FROM loan_values
  UNION ALL SELECT 'loans_at_risk_count', segment, risk, risk_team FROM loan_values
  UNION ALL SELECT 'recovery_rate', g.segment, rate, rate_team FROM loan_values g LEFT JOIN late ON late.segment IS NOT DISTINCT FROM g.segment)
SELECT *, coalesce(abs(candidate_value - canonical_value) > 1e-6 * abs(canonical_value) OR (canonical_value IS NULL) <> (candidate_value IS NULL), false) AS drifts
FROM v""")

_ACTIVE_TODAY = "act AS (SELECT * FROM kept WHERE loan_status IN ('active', 'restructured')),"
_ACTIVE_OR_DEFAULTED_THEN = """then_defaulted AS (
  SELECT loan_id, d FROM (
    SELECT DISTINCT h.loan_id, dates.d, h.effective_date, h.change_id, lower(trim(h.loan_status)) AS status
    FROM loan_status_history h JOIN dates ON h.effective_date <= dates.d)
  QUALIFY row_number() OVER (PARTITION BY loan_id, d ORDER BY effective_date DESC, change_id DESC) = 1 AND status = 'defaulted'),
act AS (SELECT * FROM kept WHERE loan_status IN ('active', 'restructured') OR loan_id IN (SELECT loan_id FROM then_defaulted)),"""

STAGE_MIGRATION = statement("""
, book AS (
  SELECT h.snapshot_date AS d, h.loan_id, h.product_type, h.outstanding_balance,
         CASE WHEN t.loan_id IS NOT NULL THEN 'over_90' ELSE h.delinquency_bucket END AS bucket
  FROM history h LEFT JOIN then_defaulted t ON t.loan_id = h.loan_id AND t.d = h.snapshot_date
  WHERE t.loan_id IS NOT NULL OR h.loan_status IN ('active', 'restructured')),
staged_book AS (
  SELECT b.d, b.loan_id, coalesce(o.stage, e.stage) AS stage, coalesce(b.outstanding_balance * coalesce(o.rate, e.rate), 0) AS provision
  FROM book b LEFT JOIN provision_rates o ON o.delinquency_bucket = b.bucket AND o.product_type = b.product_type
  LEFT JOIN provision_rates e ON e.delinquency_bucket = b.bucket AND e.product_type IS NULL),
earlier AS (SELECT last_day(d + INTERVAL 1 DAY) AS d, loan_id, stage, provision FROM staged_book WHERE d < DATE '2025-06-30'),
later AS (SELECT * FROM staged_book WHERE d > DATE '2024-07-31')
SELECT coalesce(a.d, b.d) AS month_end, b.stage AS from_stage, a.stage AS to_stage, count(*) AS loan_count,
       coalesce(sum(b.provision), 0) AS provision_before, coalesce(sum(a.provision), 0) AS provision_after,
       coalesce(sum(a.provision), 0) - coalesce(sum(b.provision), 0) AS provision_change
FROM later a FULL JOIN earlier b ON a.loan_id = b.loan_id AND a.d = b.d
GROUP BY ALL""", history=True).replace(_ACTIVE_TODAY, _ACTIVE_OR_DEFAULTED_THEN)

REGULATORY_BASE_DATA = statement("""
, owed AS (SELECT * FROM kept WHERE loan_status IN ('active', 'restructured', 'defaulted')),
late AS (SELECT loan_id, sum(amount_due - coalesce(amount_paid, 0)) AS s FROM overdue GROUP BY loan_id)
SELECT o.customer_id, o.product_type, any_value(c.customer_type) AS customer_type, any_value(c.country) AS country, count(*) AS loan_count,
       coalesce(sum(outstanding_balance), 0) AS drawn_amount,
       coalesce(sum(outstanding_balance) FILTER (loan_status = 'restructured'), 0) AS restructured_amount,
       coalesce(sum(outstanding_balance) FILTER (loan_status = 'defaulted'), 0) AS defaulted_amount,
       coalesce(sum(late.s), 0) AS overdue_amount, coalesce(sum(collateral_value), 0) AS collateral_value, max(coalesce(w.d, 0)) AS max_days_past_due
FROM owed o JOIN stg_customers c USING (customer_id) LEFT JOIN late USING (loan_id) LEFT JOIN worst w USING (loan_id)
GROUP BY o.customer_id, o.product_type""")

SOURCE_TO_REPORT_RECONCILIATION = statement("""
, delivered AS (
  SELECT 'loans' AS table_name, l.loan_id AS key, CAST(l.loaded_at AS DATE) AS load_date, l.outstanding_balance AS amount,
         row_number() OVER (PARTITION BY l) AS turn, l.loaded_at < max(l.loaded_at) OVER (PARTITION BY l.loan_id) AND l.loan_id IS NOT NULL AS older
  FROM loans l
  UNION ALL
  SELECT 'loan_payments', p.payment_id, CAST(p.loaded_at AS DATE), p.amount_due, row_number() OVER (PARTITION BY p),
         p.loaded_at < max(p.loaded_at) OVER (PARTITION BY p.payment_id) AND p.payment_id IS NOT NULL
  FROM loan_payments p),
judged AS (
  SELECT table_name, load_date, amount, CASE
    WHEN turn > 1 THEN 'repeated' WHEN older THEN 'superseded'
    WHEN table_name = 'loans' THEN CASE
      WHEN key IS NULL OR key NOT IN (SELECT loan_id FROM stg_loans) THEN 'rejected' WHEN key NOT IN (SELECT loan_id FROM kept) THEN 'orphan'
      WHEN key NOT IN (SELECT loan_id FROM snap) THEN 'inactive' ELSE 'reported' END
    WHEN key IS NULL OR key NOT IN (SELECT payment_id FROM stg_payments) THEN 'rejected'
    WHEN key NOT IN (SELECT payment_id FROM fact) THEN 'orphan' ELSE 'reported' END AS outcome
  FROM delivered)
SELECT table_name, load_date, outcome, count(*) AS row_count, coalesce(sum(amount), 0) AS amount FROM judged GROUP BY ALL""")

#: Day by day, then runs of equal days.
LOAN_STATE_TIMELINE = statement("""
, changes AS (
  SELECT loan_id, effective_date, arg_max(lower(trim(loan_status)), change_id) AS status
  FROM loan_status_history WHERE effective_date <= DATE '2025-06-30' AND loan_id IN (SELECT loan_id FROM kept) GROUP BY ALL),
days AS (
  SELECT loan_id, CAST(unnest(generate_series(first, DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT loan_id, min(effective_date) AS first FROM changes GROUP BY loan_id)),
open_days AS (
  SELECT loan_id, d, min(due_date) AS first_due FROM (
    SELECT loan_id, due_date, unnest(generate_series(due_date, least(DATE '2025-06-30', closed), INTERVAL 1 DAY)) AS d FROM (
      SELECT loan_id, due_date, max(CASE WHEN payment_status = 'paid' AND payment_date IS NOT NULL THEN payment_date - 1 ELSE DATE '2025-06-30' END) AS closed
      FROM stg_payments WHERE payment_status <> 'written_off' GROUP BY loan_id, due_date))
  GROUP BY loan_id, d),
states AS (
  SELECT y.loan_id, y.d, c.status, coalesce(date_diff('day', o.first_due, y.d), 0) AS late
  FROM days y ASOF JOIN changes c ON c.loan_id = y.loan_id AND y.d >= c.effective_date LEFT JOIN open_days o ON o.loan_id = y.loan_id AND o.d = y.d),
bucketed AS (
  SELECT loan_id, d, status, CASE WHEN late = 0 THEN 'current' WHEN late <= 30 THEN '1_30' WHEN late <= 60 THEN '31_60' WHEN late <= 90 THEN '61_90' ELSE 'over_90' END AS bucket
  FROM states),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY loan_id, status, bucket ORDER BY d) AS INTEGER) AS run FROM bucketed)
SELECT loan_id, min(d) AS valid_from, max(d) AS valid_to, status AS loan_status, bucket AS delinquency_bucket
FROM runs GROUP BY loan_id, status, bucket, run""")
