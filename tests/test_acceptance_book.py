"""A hand-computed lending book: thirteen consumer loans whose buckets, exposure, NPL and provisions are known.

Every loan has a balance of 100.00. The book is written to Parquet in a scratch
folder and read by the same jobs that read a real book, so staging, orphan
handling, the snapshot and the metrics are all exercised end to end.
"""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditlake.plans import risk
from creditlake.plans.book import AS_OF

D = decimal.Decimal
LOADED = dt.datetime(2025, 6, 30, 1, 0, tzinfo=dt.timezone.utc)
DUE = AS_OF - dt.timedelta(days=10)
NOT_YET_DUE = AS_OF + dt.timedelta(days=20)

#: (loan, status, installments as (status, days past due, due date)), and the bucket each loan must land in.
BOOK = [
    ("L01", "active", [], "current"),
    ("L02", "active", [("paid", 120, DUE), ("unpaid", 0, NOT_YET_DUE)], "current"),
    ("L03", "active", [("unpaid", 1, DUE)], "1_30"),
    ("L04", "active", [("unpaid", 30, DUE)], "1_30"),
    ("L05", "active", [("partial", 31, DUE)], "31_60"),
    ("L06", "active", [("unpaid", 60, DUE)], "31_60"),
    ("L07", "active", [("unpaid", 61, DUE), ("written_off", 200, DUE)], "61_90"),
    ("L08", "active", [("unpaid", 90, DUE)], "61_90"),
    ("L09", "active", [("unpaid", 91, DUE), ("unpaid", 5, DUE)], "over_90"),
    ("L10", "restructured", [("unpaid", 150, DUE)], "over_90"),
    ("L11", "defaulted", [("unpaid", 300, DUE)], None),
    ("L12", "closed", [("paid", 0, DUE)], None),
]

#: Provision rates of the worked example, one default row per bucket.
RATES = [("current", 1, "0.005"), ("1_30", 1, "0.02"), ("31_60", 2, "0.10"), ("61_90", 2, "0.25"),
         ("over_90", 3, "0.60")]


def _money(v) -> D:
    return D(v).quantize(D("0.01"))


def _write(folder: str, name: str, schema: pa.Schema, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def book() -> str:
    folder = tempfile.mkdtemp(prefix="acceptance-book-", dir="/tmp")
    ts = pa.timestamp("us", tz="UTC")
    money = pa.decimal128(18, 2)
    loans = [dict(loan_id=lid, customer_id="C1", account_id=f"A{lid}", product_type="consumer",
                  origination_date=dt.date(2024, 1, 1), maturity_date=dt.date(2029, 1, 1),
                  original_amount=_money(500), outstanding_balance=_money(100), interest_rate=D("0.050000"),
                  collateral_value=None, loan_status=status, risk_rating="B", loaded_at=LOADED)
             for lid, status, _, _ in BOOK]
    loans.append(dict(loans[0], loan_id="L13", customer_id="C_UNKNOWN", account_id="AL13"))
    _write(folder, "loans", pa.schema([
        ("loan_id", pa.string()), ("customer_id", pa.string()), ("account_id", pa.string()),
        ("product_type", pa.string()), ("origination_date", pa.date32()), ("maturity_date", pa.date32()),
        ("original_amount", money), ("outstanding_balance", money), ("interest_rate", pa.decimal128(9, 6)),
        ("collateral_value", money), ("loan_status", pa.string()), ("risk_rating", pa.string()),
        ("loaded_at", ts)]), loans)

    payments = []
    for lid, _, installments, _ in BOOK:
        for n, (status, days, due) in enumerate(installments):
            paid = status == "paid"
            payments.append(dict(payment_id=f"P{lid}{n}", loan_id=lid, due_date=due,
                                 payment_date=due + dt.timedelta(days=days) if paid else None,
                                 amount_due=_money(10), amount_paid=_money(10 if paid else 0),
                                 principal_component=_money(8), interest_component=_money(2),
                                 days_past_due=days, payment_status=status, loaded_at=LOADED))
    payments.append(dict(payments[2], payment_id="PL13", loan_id="L13", days_past_due=100))
    payments.append(dict(payments[2], payment_id="PNOLOAN", loan_id="L_UNKNOWN", days_past_due=100))
    _write(folder, "loan_payments", pa.schema([
        ("payment_id", pa.string()), ("loan_id", pa.string()), ("due_date", pa.date32()),
        ("payment_date", pa.date32()), ("amount_due", money), ("amount_paid", money),
        ("principal_component", money), ("interest_component", money), ("days_past_due", pa.int32()),
        ("payment_status", pa.string()), ("loaded_at", ts)]), payments)

    _write(folder, "customers", pa.schema([
        ("customer_id", pa.string()), ("customer_type", pa.string()), ("segment", pa.string()),
        ("branch_id", pa.string()), ("country", pa.string()), ("registration_date", pa.date32()),
        ("is_active", pa.bool_()), ("loaded_at", ts)]),
        [dict(customer_id="C1", customer_type="individual", segment="retail", branch_id="B1", country="ES",
              registration_date=dt.date(2020, 1, 1), is_active=True, loaded_at=LOADED)])
    _write(folder, "branches", pa.schema([
        ("branch_id", pa.string()), ("branch_name", pa.string()), ("region", pa.string()), ("zone", pa.string()),
        ("is_active", pa.bool_())]),
        [dict(branch_id="B1", branch_name="Central", region="centro", zone="Z1", is_active=True)])
    _write(folder, "provision_rates", pa.schema([
        ("delinquency_bucket", pa.string()), ("product_type", pa.string()), ("stage", pa.int32()),
        ("rate", pa.decimal128(9, 6))]),
        [dict(delinquency_bucket=b, product_type=None, stage=s, rate=D(r)) for b, s, r in RATES])
    _write(folder, "lgd_rates", pa.schema([("product_type", pa.string()), ("lgd_rate", pa.decimal128(9, 6))]),
           [dict(product_type="consumer", lgd_rate=D("0.580000"))])
    return folder


def test_each_loan_lands_in_its_bucket_and_excluded_loans_are_absent(spark, book):
    got = {r["loan_id"]: r["delinquency_bucket"] for r in risk.fct_loan_daily_snapshot(spark, book).collect()}
    assert got == {lid: bucket for lid, _, _, bucket in BOOK if bucket is not None}


def test_exposure_and_npl_ratio(spark, book):
    overall = risk.npl_ratio(spark, book).filter("dimension = 'all'").collect()
    assert len(overall) == 1
    assert overall[0]["active_balance"] == D("1000.00")
    assert overall[0]["npl_balance"] == D("200.00")
    assert overall[0]["npl_ratio"] == pytest.approx(0.2)
    exposure = risk.total_exposure_ead(spark, book).collect()
    assert sum(r["exposure"] for r in exposure) == D("1000.00")


def test_loans_at_risk(spark, book):
    assert sum(r["loan_count"] for r in risk.loans_at_risk_count(spark, book).collect()) == 4
    assert sum(r["at_risk_balance"] for r in risk.loans_at_risk_balance(spark, book).collect()) == D("400.00")


def test_provisions_and_coverage(spark, book):
    by_bucket = {r["delinquency_bucket"]: r["provision_amount"] for r in risk.provision_by_bucket(spark, book).collect()}
    assert by_bucket == {"current": 1, "1_30": 4, "31_60": 20, "61_90": 50, "over_90": 120}
    coverage = risk.provision_coverage_ratio(spark, book).collect()
    assert float(sum(r["provision_amount"] for r in coverage)) / float(sum(r["exposure"] for r in coverage)) \
        == pytest.approx(0.195)


def test_orphans_are_reported_once_each(spark, book):
    got = sorted((r["record_type"], r["record_id"]) for r in risk.orphan_records(spark, book).collect())
    assert got == [("loan_without_customer", "L13"), ("payment_without_loan", "PNOLOAN")]
