"""Loan-risk jobs over a source root: staging, marts, metrics and reports.

Every job takes the Spark session and the folder holding the sources
(``{root}/{table}.parquet``) and returns a lazy DataFrame; jobs whose result is
a table write it to the book's warehouse first and return the written table.
Defaults (reporting date, requested loans) are keyword arguments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import committee, library, marts, metrics, regulatory, reports, snapshots, staging, timeline, worklists
from creditlake.operators.staging import LOAN_STATUSES
from creditlake.plans.book import AS_OF, SAMPLE_LOANS, SNAPSHOT_SCHEMA, LoanBook, month_end_history
from creditlake.session import warehouse_for
from creditlake.sources import sinks, tables
from creditlake.sources.schemas import CUSTOMERS, LOAN_PAYMENTS, LOANS


def publish_staged(spark: SparkSession, wh: sinks.Warehouse, name: str, staged: staging.Staged) -> DataFrame:
    """Write a staged table and its quarantine from one scan and one aggregation of the source; returns the staged table."""
    table = F.when(F.col("reason").isNull(), "accepted").otherwise("refused")
    new = tables.write_apart(staged.judged, table, {"accepted": wh.path(name), "refused": wh.path(f"{name}_quarantine")})
    tables.switch(spark, new["refused"])
    return tables.switch(spark, replace(new["accepted"], schema=staged.rows.schema))


def _publish_staged(spark: SparkSession, root: str, name: str, staged: staging.Staged, schema) -> DataFrame:
    return _read_back(publish_staged(spark, warehouse_for(spark, root), name, staged), schema)


def _read_back(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def staging_loans(spark: SparkSession, root: str) -> DataFrame:
    """Staged loans (one current row per loan), written with their quarantine."""
    return _publish_staged(spark, root, "stg_loans", LoanBook(spark, root).staged_loans, LOANS)


def staging_loan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Staged installments (one current row per payment), written with their quarantine."""
    return _publish_staged(spark, root, "stg_loan_payments", LoanBook(spark, root).staged_payments, LOAN_PAYMENTS)


def staging_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers (one current row per customer), written with their quarantine."""
    return _publish_staged(spark, root, "stg_customers", LoanBook(spark, root).staged_customers, CUSTOMERS)


def provision_seed_load(spark: SparkSession, root: str) -> DataFrame:
    """The validated provision-rate seed; the load fails on a missing or duplicate rate."""
    return LoanBook(spark, root).provision_rates


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    """Payments without a staged loan and loans without a staged customer."""
    book = LoanBook(spark, root)
    return marts.orphan_records(book.payments, book.loans, book.customers)


def exclude_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Staged loans whose customer exists."""
    return LoanBook(spark, root).non_orphan_loans


def active_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Non-orphan loans with status active or restructured."""
    return marts.active_portfolio(LoanBook(spark, root).non_orphan_loans)


def overdue_installments(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Staged installments due by ``as_of`` and unpaid or partly paid."""
    return marts.overdue_installments(LoanBook(spark, root).payments, as_of)


def int_loan_delinquency_bands(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per non-orphan loan, its worst days past due and delinquency bucket."""
    book = LoanBook(spark, root)
    return marts.loan_delinquency_bands(book.non_orphan_loans, book.payments, as_of)


def fct_loan_daily_snapshot(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The daily snapshot, written into its ``snapshot_date`` partition and read back."""
    path = warehouse_for(spark, root).path("fct_loan_daily_snapshot")
    sinks.insert_overwrite(LoanBook(spark, root).snapshot(as_of), path, ["snapshot_date"])
    return read_snapshots(spark, path).filter(F.col("snapshot_date") == F.lit(as_of))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot table with its declared column order and types (partition filters prune)."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).select(*SNAPSHOT_SCHEMA.fieldNames())


def fct_loan_payment(spark: SparkSession, root: str) -> DataFrame:
    """The payment fact, written to the warehouse and read back."""
    path = warehouse_for(spark, root).path("fct_loan_payment")
    return sinks.materialize(LoanBook(spark, root).payment_fact(), path)


def dim_loan(spark: SparkSession, root: str) -> DataFrame:
    """Loan dimension with loan-to-value, band and collateral type."""
    return marts.dim_loan(LoanBook(spark, root).non_orphan_loans)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with region, zone, worst rating and loan count."""
    book = LoanBook(spark, root)
    return marts.dim_customer(book.customers, book.branches, book.loans)


def dim_branch(spark: SparkSession, root: str) -> DataFrame:
    """Branch dimension."""
    return marts.dim_branch(LoanBook(spark, root).branches)


def npl_ratio(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """NPL ratio overall and by segment, product and branch."""
    return metrics.npl_ratio(LoanBook(spark, root).snapshot(as_of))


def total_exposure_ead(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Exposure by product and segment."""
    return metrics.total_exposure_ead(LoanBook(spark, root).snapshot(as_of))


def loan_provisions(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Provision and IFRS 9 stage per loan of the snapshot."""
    book = LoanBook(spark, root)
    return metrics.loan_provisions(book.snapshot(as_of), book.provision_rates)


def provision_by_bucket(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Provisions by delinquency bucket and stage."""
    return metrics.provision_by_bucket(loan_provisions(spark, root, as_of))


def provision_coverage_ratio(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Provisions ÷ balance by bucket and product."""
    return metrics.provision_coverage_ratio(loan_provisions(spark, root, as_of))


def loans_at_risk_count(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Loans 31-90 days past due by bucket and branch."""
    return metrics.loans_at_risk_count(LoanBook(spark, root).snapshot(as_of))


def loans_at_risk_balance(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Balance of loans 31-90 days past due by bucket and branch."""
    return metrics.loans_at_risk_balance(LoanBook(spark, root).snapshot(as_of))


def recovery_rate(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of late amounts collected by bucket and due month."""
    return metrics.recovery_rate(LoanBook(spark, root).payment_fact(), as_of)


def ltv_distribution(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Active mortgages per loan-to-value band."""
    book = LoanBook(spark, root)
    return metrics.ltv_distribution(book.snapshot(as_of), marts.dim_loan(book.non_orphan_loans))


def lgd_proxy(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Expected loss per active loan from a fixed loss rate per product."""
    book = LoanBook(spark, root)
    return metrics.lgd_proxy(book.snapshot(as_of), book.lgd_rates)


def snapshot_backfill(spark: SparkSession, root: str, as_of: dt.date = AS_OF, months: int = 12) -> DataFrame:
    """Month-end snapshots for the past ``months`` months, one written partition per date."""
    book = LoanBook(spark, root)
    path = warehouse_for(spark, root).path("fct_loan_snapshot_history")
    sinks.insert_overwrite(book.backfill(month_end_history(as_of, months)), path, ["snapshot_date"])
    dates = month_end_history(as_of, months)
    return read_snapshots(spark, path).filter(F.col("snapshot_date").isin(*dates))


def npl_trend(spark: SparkSession, root: str, as_of: dt.date = AS_OF, months: int = 12) -> DataFrame:
    """Month-end NPL ratio over the past year with monthly change and direction."""
    return reports.npl_trend(LoanBook(spark, root).backfill(month_end_history(as_of, months)))


def branch_npl_ranking(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Branches ranked by NPL ratio."""
    return reports.branch_npl_ranking(LoanBook(spark, root).snapshot(as_of))


def top_loans_at_risk(spark: SparkSession, root: str, as_of: dt.date = AS_OF, n: int = 100) -> DataFrame:
    """The largest balances 31-90 days past due."""
    return reports.top_loans_at_risk(LoanBook(spark, root).snapshot(as_of), n)


def loan_payment_history(spark: SparkSession, root: str, loan_ids: Sequence[str] = SAMPLE_LOANS) -> DataFrame:
    """Installments of the requested loans in order."""
    return reports.loan_payment_history(LoanBook(spark, root, only_loans=tuple(loan_ids)).payment_fact(), loan_ids)


def loan_evolution(spark: SparkSession, root: str, loan_ids: Sequence[str] = SAMPLE_LOANS,
                   as_of: dt.date = AS_OF, months: int = 12) -> DataFrame:
    """Month-end history of the requested loans."""
    return reports.loan_evolution(LoanBook(spark, root, only_loans=tuple(loan_ids)).backfill(month_end_history(as_of, months)), loan_ids)


def roll_rate_matrix(spark: SparkSession, root: str, as_of: dt.date = AS_OF, months: int = 12) -> DataFrame:
    """Month-over-month delinquency bucket transitions over the past year's month ends."""
    dates = month_end_history(as_of, months)
    return reports.roll_rates(LoanBook(spark, root).backfill(dates), dates)


def vintage_npl(spark: SparkSession, root: str, as_of: dt.date = AS_OF, months: int = 12) -> DataFrame:
    """NPL ratio by origination quarter and months on book over the past year's month ends."""
    book = LoanBook(spark, root)
    return reports.vintage_curve(book.backfill(month_end_history(as_of, months)), book.non_orphan_loans)


def exposure_concentration(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Exposure concentration by customer, branch and region on the day's snapshot."""
    return metrics.exposure_concentration(LoanBook(spark, root).snapshot(as_of))


def _library_facts(book: LoanBook, dates: Sequence[dt.date]) -> dict[str, library.Fact]:
    """Month-end snapshots and installments with the dimensions that library metrics are sliced by."""
    portfolio = metrics.with_provision_rate(book.backfill(dates), book.provision_rates)
    installments = book.payment_fact().join(book.customers.select("customer_id", "segment", "branch_id"), "customer_id", "left")
    return {"portfolio": library.Fact(portfolio, "snapshot_date", balances=True), "installments": library.Fact(installments, "due_date")}


def metric_query(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                 first_month: dt.date = dt.date(2025, 1, 1), last_month: dt.date = dt.date(2025, 6, 1)) -> DataFrame:
    """NPL ratio, exposure and provision coverage of mortgages by segment and month."""
    wanted = {"exposure": "total_exposure_ead", "npl_ratio": "npl_ratio", "provision_coverage_ratio": "provision_coverage_ratio"}
    facts = _library_facts(LoanBook(spark, root), month_end_history(as_of))
    return library.metric_table(facts, {name: library.LIBRARY[m] for name, m in wanted.items()}, ["segment"], first=first_month, last=last_month,
                                where="product_type = 'mortgage'").withColumnRenamed("period_end", "month_end")


def self_service_metrics(spark: SparkSession, root: str, as_of: dt.date = AS_OF, months: int = 12) -> DataFrame:
    """All six library metrics per month for every combination of segment, product, branch and delinquency bucket.

    Published as the table ``metrics_by_slice``, one row per slice, so that analysts filter instead of aggregating.
    """
    dates = month_end_history(as_of, months)
    facts = _library_facts(LoanBook(spark, root), dates)
    facts["installments"] = library.Fact(facts["installments"].rows.filter("days_past_due > 0"), "due_date")  # the others add nothing
    table = library.sliced_metrics(facts, library.LIBRARY, ["segment", "product_type", "branch_id", "delinquency_bucket"], empty=0, first=dates[0], last=dates[-1])
    return sinks.materialize(table.withColumnRenamed("period_end", "month_end"), warehouse_for(spark, root).path("metrics_by_slice"))


def _loans_of_all_statuses(book: LoanBook, as_of: dt.date) -> DataFrame:
    """Non-orphan loans of any status with their delinquency, provision rate and customer's segment."""
    loans = book.non_orphan_loans
    rows = (loans.select("loan_id", "customer_id", "product_type", "loan_status", "original_amount", "outstanding_balance")
            .join(marts.loan_delinquency_bands(loans, book.payments, as_of), "loan_id", "left")
            .join(book.customers.select("customer_id", "segment"), "customer_id", "left"))
    return metrics.with_provision_rate(rows, book.provision_rates)


_ACTIVE = f"loan_status in {marts.ACTIVE_STATUSES}"


def _within(metric: library.Metric, only: str, **changes) -> library.Metric:
    """A metric over some of its rows only, with other changes a team made to it."""
    changed = replace(metric, **changes)
    return replace(changed, rows=f"({changed.rows}) and {only}")


def metric_drift(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Segments where NPL counting defaulted loans differs from the canonical NPL."""
    npl = library.LIBRARY["npl_ratio"]
    rows = _loans_of_all_statuses(LoanBook(spark, root), as_of).filter("loan_status <> 'closed'")
    out = library.compared_metrics({"portfolio": library.Fact(rows, "")}, {"npl_ratio": (_within(npl, _ACTIVE), npl)}, "segment", relative=False)
    return out.filter("drifts").select("segment", "canonical_value", "candidate_value", (F.col("candidate_value") - F.col("canonical_value")).alias("difference"))


def team_definitions() -> dict[str, tuple[library.Metric, library.Metric]]:
    """Library metrics of the active portfolio beside the versions that teams report."""
    central = library.LIBRARY
    known = f"{_ACTIVE} and outstanding_balance is not null"
    return {
        "total_exposure_ead": (_within(central["total_exposure_ead"], _ACTIVE), _within(central["total_exposure_ead"], f"(loan_status = 'defaulted' or {_ACTIVE})")),
        "npl_ratio": (_within(central["npl_ratio"], _ACTIVE), _within(central["npl_ratio"], _ACTIVE, numerator="int(delinquency_bucket = 'over_90')", denominator="1")),
        "provision_coverage_ratio": (_within(central["provision_coverage_ratio"], known), _within(central["provision_coverage_ratio"], known, denominator="original_amount")),
        "loans_at_risk_count": (_within(central["loans_at_risk_count"], _ACTIVE),
                                _within(central["loans_at_risk_count"], _ACTIVE, rows="delinquency_bucket in ('1_30', '31_60', '61_90')")),
        "recovery_rate": (central["recovery_rate"], replace(central["recovery_rate"], numerator="if(amount_paid > amount_due, amount_due, amount_paid)")),
    }


def metric_library_audit(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                         definitions: Mapping[str, tuple[library.Metric, library.Metric]] | None = None) -> DataFrame:
    """Where teams' definitions drift from the central library, per metric and segment.

    ``definitions`` holds any (central, team) pairs over the facts ``portfolio`` (loans of all statuses) and ``installments``.
    """
    book = LoanBook(spark, root)
    segments = book.customers.select("customer_id", "segment")
    installments = book.payment_fact().filter(F.col("due_date") <= F.lit(as_of)).join(segments, "customer_id", "left")
    facts = {"portfolio": library.Fact(_loans_of_all_statuses(book, as_of), ""), "installments": library.Fact(installments, "due_date")}
    return library.compared_metrics(facts, definitions or team_definitions(), "segment", book.non_orphan_loans.join(segments, "customer_id").select("segment"))


def stage_migration(spark: SparkSession, root: str, as_of: dt.date = AS_OF, months: int = 12) -> DataFrame:
    """Monthly close: loans by IFRS 9 stage at one month end and the next, with the provisions before and after."""
    book, dates = LoanBook(spark, root), month_end_history(as_of, months)
    defaulted = snapshots.in_status_at(book.raw("loan_status_history"), "defaulted", dates)
    loans = book.non_orphan_loans.join(defaulted.select("loan_id", F.lit(True).alias("defaulted")).distinct(), "loan_id", "left")
    concerned = loans.filter(F.col("defaulted") | F.expr(_ACTIVE)).drop("defaulted")
    history = snapshots.snapshot_backfill(concerned, book.payments, book.customers, book.branches, dates, LOAN_STATUSES)
    return committee.stage_migration(history, defaulted, book.provision_rates, dates)


def risk_committee_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF, months: int = 12) -> DataFrame:
    """The risk committee's monthly report: six metrics overall and by segment, product and branch."""
    book, dates = LoanBook(spark, root), month_end_history(as_of, months)
    return committee.risk_committee_report(book.backfill(dates), book.provision_rates, book.payment_fact(), book.customers, dates)


def realized_lgd(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Loss given default from what was collected after default, beside the fixed proxy rate."""
    book = LoanBook(spark, root)
    return committee.realized_lgd(book.non_orphan_loans, book.payments, book.raw("loan_status_history"),
                                  book.raw("loan_recoveries"), book.lgd_rates, as_of)


def regulatory_base_data(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Base data of the regulator's credit-risk returns, per borrower and product."""
    book = LoanBook(spark, root)
    return regulatory.borrower_exposures(book.non_orphan_loans, book.payments, book.customers, as_of)


def source_to_report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What became of every delivered loan and payment row on its way to the reports."""
    book = LoanBook(spark, root)
    kept = book.non_orphan_loans
    return regulatory.reconciliation(
        regulatory.account_for_rows(book.raw("loans"), "loans", "loan_id", "outstanding_balance", regulatory.loan_outcomes(book.loans, kept)),
        regulatory.account_for_rows(book.raw("loan_payments"), "loan_payments", "payment_id", "amount_due", regulatory.payment_outcomes(book.payments, kept)))


def loan_state_timeline(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Periods of unchanged status and delinquency bucket of every loan, so that any past day can be looked up."""
    book = LoanBook(spark, root)
    return timeline.loan_state_timeline(book.non_orphan_loans, book.payments, book.raw("loan_status_history"), as_of)


def recovery_worklists(spark: SparkSession, root: str, as_of: dt.date = AS_OF, managers: int = 20) -> DataFrame:
    """Prioritised worklists of the loans that may pass 90 days, one per recovery manager and evenly loaded."""
    at_risk = metrics.loans_at_risk(LoanBook(spark, root).snapshot(as_of)).select("loan_id", "customer_id", "delinquency_bucket", "outstanding_balance")
    return worklists.recovery_worklists(sinks.materialize(at_risk, warehouse_for(spark, root).path("loans_at_risk")), managers)
