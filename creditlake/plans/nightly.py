"""The nightly production build of the loan-risk marts.

Order: freshness gate → staging and quarantines → orphan records → check
suite on the staged tables → publication of dimensions, the payment fact and
the day's snapshot partition → run summary. A stale source stops the build
before anything is written; a failing ``error`` check stops it before any mart
changes. The marts are written aside and switched to together, so a build that stops on the way
leaves last night's. Re-running the same night leaves every table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import marts, quality
from creditlake.plans.book import AS_OF, SNAPSHOT_SCHEMA, LoanBook
from creditlake.plans.checks import NIGHTLY_START, STANDARD_CHECKS
from creditlake.plans.risk import publish_staged
from creditlake.session import side_by_side, warehouse_for
from creditlake.sources import sinks, tables
from creditlake.sources.schemas import LOADED_SOURCES

SUMMARY_SCHEMA = ("snapshot_date date, status string, stale_sources bigint, failed_error_checks bigint, "
                  "snapshot_rows bigint")


def _summary(spark: SparkSession, path: str, as_of: dt.date, status: str, stale: int, failed: int,
             rows: int) -> None:
    record = spark.createDataFrame([(as_of, status, stale, failed, rows)], SUMMARY_SCHEMA)
    sinks.replace_keys(record, path, ["snapshot_date"])


def nightly_risk_build(spark: SparkSession, root: str, as_of: dt.date = AS_OF, now: dt.datetime = NIGHTLY_START,
                       env: str = "prod", tier: str = "standard") -> DataFrame:
    """Run the nightly build and return the published snapshot (empty when publication is refused)."""
    wh = warehouse_for(spark, root, env)
    book = LoanBook(spark, root)
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)

    fresh = quality.source_freshness({t: book.raw(t) for t in LOADED_SOURCES}, now)
    sinks.materialize(fresh, wh.path("source_freshness"))
    stale = spark.read.parquet(wh.path("source_freshness")).filter(F.col("status") == "error").count()
    if stale:
        _summary(spark, wh.path("run_summary"), as_of, "stale_sources", stale, 0, 0)
        return empty

    # The installments take longest, so they start first.
    payments, loans, customers = side_by_side(
        spark,
        lambda: publish_staged(spark, wh, "stg_loan_payments", book.staged_payments),
        lambda: publish_staged(spark, wh, "stg_loans", book.staged_loans),
        lambda: publish_staged(spark, wh, "stg_customers", book.staged_customers))
    branches = book.branches
    checked = {"loans": loans, "loan_payments": payments, "customers": customers, "branches": branches}
    _, checks = side_by_side(
        spark,
        lambda: sinks.materialize(marts.orphan_records(payments, loans, customers), wh.path("orphan_records")),
        lambda: sinks.materialize(quality.check_suite(checked, STANDARD_CHECKS, tier), wh.path("check_results")))
    failed = checks.filter(F.col("status") == "fail").count()
    if failed:
        _summary(spark, wh.path("run_summary"), as_of, "checks_failed", 0, failed, 0)
        return empty

    kept = marts.exclude_orphans(loans, customers)
    day = F.col("snapshot_date").cast("string")
    snapshot_path = wh.path("fct_loan_daily_snapshot")
    written = side_by_side(
        spark,
        lambda: tables.write_aside(marts.loan_payment_fact(payments, kept), wh.path("fct_loan_payment")),
        lambda: tables.write_aside(marts.daily_snapshot(kept, payments, customers, branches, as_of), snapshot_path, day, [as_of.isoformat()]),
        lambda: tables.write_aside(marts.dim_loan(kept), wh.path("dim_loan")),
        lambda: tables.write_aside(marts.dim_customer(customers, branches, loans), wh.path("dim_customer")),
        lambda: tables.write_aside(marts.dim_branch(branches), wh.path("dim_branch")))
    for new in written:  # all marts are written by now, so the night is published within a moment
        tables.switch(spark, new)
    published = tables.read(spark, snapshot_path, [as_of.isoformat()]).select(*SNAPSHOT_SCHEMA.fieldNames())
    _summary(spark, wh.path("run_summary"), as_of, "published", 0, 0, published.count())
    return published
