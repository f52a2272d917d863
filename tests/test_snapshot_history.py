"""Month-end history on rows built here, and how often it reads the installments."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

from creditlake.operators import snapshots, staging
from creditlake.plans.book import LoanBook, month_end_history
from creditlake.sources.schemas import LOAN_PAYMENTS

DATES = [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)]


def _state(payments, date):
    """Delay and principal added back at ``date``, straight from the rule."""
    delay, added = 0, 0
    for due, paid, principal, status in payments:
        if status == "written_off":
            continue
        settled_by = paid if status == "paid" else None
        if due <= date and (settled_by is None or settled_by > date):
            delay = max(delay, (date - due).days)
        if settled_by is not None and settled_by > date:
            added += principal
    return delay, added


def test_history_matches_the_rule_around_every_date(spark):
    days = [d + dt.timedelta(days=k) for d in DATES for k in (-1, 0, 1)]
    cases = list(itertools.product(days, [None, *days], ["paid", "partial", "unpaid", "written_off"]))
    per_loan = {f"L{i}": [(due, paid, Decimal(j + 1), status) for j, (due, paid, status) in enumerate(cases[i::40])] for i in range(40)} | {"none": []}
    per_loan |= {f"single{i}": [(due, paid, Decimal(5), status)] for i, (due, paid, status) in enumerate(cases)}
    payments = spark.createDataFrame([(loan, *p) for loan, ps in per_loan.items() for p in ps] + [(None, DATES[0], None, Decimal(1), "unpaid")],
                                     "loan_id string, due_date date, payment_date date, principal_component decimal(18,2), payment_status string")
    born = {loan: DATES[i % 2] for i, loan in enumerate(per_loan)}
    loans = spark.createDataFrame([(loan, "C", "consumer", "active", Decimal(100), born[loan]) for loan in per_loan],
                                  "loan_id string, customer_id string, product_type string, loan_status string, outstanding_balance decimal(18,2), origination_date date")
    customers = spark.createDataFrame([("C", "retail", "B")], "customer_id string, segment string, branch_id string")
    branches = spark.createDataFrame([("B", "north")], "branch_id string, region string")
    got = {(r.loan_id, r.snapshot_date): (r.max_days_past_due, r.outstanding_balance - 100)
           for r in snapshots.snapshot_backfill(loans, payments, customers, branches, DATES).collect()}
    assert got == {(loan, d): _state(ps, d) for loan, ps in per_loan.items() for d in DATES if d >= born[loan]}


def test_history_stages_the_installments_once(spark, sf001):
    plan = LoanBook(spark, sf001).backfill(month_end_history())._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().mkString("\n").count("payment_id") == 1


def test_columns_left_out_of_staging_still_tell_rows_apart(spark):
    def row(key, due, status="paid"):
        given = {"payment_id": key, "loan_id": "L", "amount_due": Decimal(due), "payment_status": status, "loaded_at": dt.datetime(2025, 6, 1)}
        return tuple(given.get(name) for name in LOAN_PAYMENTS.fieldNames())

    raw = spark.createDataFrame([row("in conflict", 1), row("in conflict", 2), row("repeated", 3), row("repeated", 3), row("refused", 4, "?"), row(None, 5)],
                                LOAN_PAYMENTS)
    staged = staging.stage_loan_payments(raw, ["payment_id", "payment_status"])
    assert [tuple(r) for r in staged.rows.collect()] == [("repeated", "paid")]
    assert sorted(r.reason for r in staged.quarantine.collect()) == ["conflicting_latest_rows", "null_payment_id", "unknown_payment_status"]
