"""Snapshot history: month-end backfill, incremental daily builds and as-of lookups.

The backfill never joins loans to dates through their installments one by one.
Each installment is open over a contiguous run of the requested dates, so it
is first reduced to an index interval; installments are then aggregated per
(loan, interval) — a few dozen rows even for the largest facility — and these
to one row per loan with its state at each date. Loans are joined to that row and
only then spread over the dates, so no join grows with their number.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.buckets import delinquency_bucket
from creditlake.operators.marts import (
    ACTIVE_STATUSES,
    SNAPSHOT_COLUMNS,
    active_portfolio,
    customer_dimensions,
    daily_snapshot,
    exclude_orphans,
    overdue_installments,
)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from the month of ``first`` to the month of ``last``."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


#: Columns of the staged installments that :func:`snapshot_backfill` reads.
BACKFILL_PAYMENT_COLUMNS = ("loan_id", "due_date", "payment_date", "principal_component", "payment_status")


def _count_before(dates: Sequence[dt.date], c: str) -> Column:
    """Number of requested dates, sorted, strictly before column ``c`` (NULL counts none): looked up by the days since the first."""
    span = (dates[-1] - dates[0]).days + 1
    counts = [bisect_left(dates, dates[0] + dt.timedelta(days=k)) for k in range(span + 1)]
    days = F.coalesce(F.datediff(F.col(c), F.lit(dates[0])), F.lit(0))
    return F.get(F.lit(counts), F.greatest(F.lit(0), F.least(days, F.lit(span))))


def snapshot_backfill(
    loans: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    dates: Iterable[dt.date],
    statuses: Sequence[str] = ACTIVE_STATUSES,
) -> DataFrame:
    """Reconstruct the portfolio snapshot at each date from today's state.

    ``loans`` must exclude orphans. For a date ``d``: loans whose status today is
    one of ``statuses`` and that were originated by ``d``; an installment (not written off) is open at ``d`` when
    due by ``d`` and not fully paid by ``d``; the delay is ``d`` minus the
    earliest open due date; the balance adds back principal paid after ``d``.
    Today's statuses and dimensions are used, so this is an approximation.
    """
    dates = sorted(set(dates))
    active = active_portfolio(loans, statuses)
    # Payments of other loans are combined too and fall out in the last join: a join on the loan before
    # the aggregation would gather a large facility's payments in one task.
    settled = (F.col("payment_status") == "paid") & F.col("payment_date").isNotNull()
    spans = (payments.filter((F.col("payment_status") != "written_off") & F.col("loan_id").isNotNull())
             .select("loan_id", "due_date", _count_before(dates, "due_date").alias("a"),
                     F.when(settled, _count_before(dates, "payment_date")).otherwise(len(dates)).alias("b"),
                     F.when(settled, F.col("principal_component")).alias("principal"))
             # Open at the dates from a to before b; a settled one's principal was still owed at all dates before b.
             .filter((F.col("a") < F.col("b")) | (F.col("principal").isNotNull() & (F.col("b") > 0)))
             .groupBy("loan_id", "a", "b").agg(F.min("due_date").alias("first_due"), F.sum("principal").alias("principal")))
    states = [(F.min(F.when((F.col("a") <= i) & (F.col("b") > i), F.col("first_due"))).alias(f"first_due_{i}"),
               F.sum(F.when(F.col("b") > i, F.col("principal"))).alias(f"added_back_{i}")) for i in range(len(dates))]
    # Few rows are left per loan, so they are gathered before the wide aggregation instead of combined by it.
    per_loan = spans.repartition("loan_id").groupBy("loan_id").agg(*[c for state in states for c in state])

    at_dates = F.array(*[F.struct(F.lit(d).alias("snapshot_date"), F.col(f"first_due_{i}").alias("first_due"),
                                  F.col(f"added_back_{i}").alias("added_back")) for i, d in enumerate(dates)])
    days = F.coalesce(F.datediff(F.col("at.snapshot_date"), F.col("at.first_due")), F.lit(0)).cast("int")
    balance = (F.col("outstanding_balance") + F.coalesce(F.col("at.added_back"), F.lit(0))).cast("decimal(18,2)")
    return (active.select("loan_id", "customer_id", "product_type", "loan_status", "outstanding_balance", "origination_date")
            .join(customer_dimensions(customers, branches), "customer_id", "left")
            .join(per_loan, "loan_id", "left")
            .select("loan_id", "customer_id", "product_type", "loan_status", "segment", "branch_id", "region", "outstanding_balance",
                    "origination_date", F.explode(at_dates).alias("at"))
            .filter(F.col("at.snapshot_date") >= F.col("origination_date"))
            .withColumns({"snapshot_date": F.col("at.snapshot_date"), "max_days_past_due": days, "outstanding_balance": balance})
            .withColumn("delinquency_bucket", delinquency_bucket(F.col("max_days_past_due")))
            .select(*SNAPSHOT_COLUMNS))


def in_status_at(history: DataFrame, status: str, dates: Iterable[dt.date]) -> DataFrame:
    """loan_id and snapshot_date for every date on which a loan's latest status change put it in ``status``.

    A change holds until the loan's next one, so each is an interval of the requested dates. Of several changes on one
    day, the one with the largest change_id counts. Repeated rows and spelling variants of the status don't matter.
    """
    arr = F.array(*[F.lit(d) for d in sorted(set(dates))])
    changes = (history.filter("loan_id is not null and effective_date is not null")
               .select("loan_id", "effective_date", "change_id", F.lower(F.trim("loan_status")).alias("status")).distinct())
    following = F.lead("effective_date").over(Window.partitionBy("loan_id").orderBy("effective_date", "change_id"))
    return (changes.withColumn("until", following).filter(F.col("status") == status)
            .select("loan_id", F.explode(F.filter(arr, lambda d: (d >= F.col("effective_date")) & (F.col("until").isNull() | (d < F.col("until"))))).alias("snapshot_date")))


def affected_loans(
    loans: DataFrame,
    payments: DataFrame,
    earlier_payments: DataFrame,
    new_loans: DataFrame,
    new_payments: DataFrame,
    new_customers: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Loan ids whose snapshot row may differ from the previous day's.

    A loan is affected when a loan, payment or customer row of its has arrived since, when an installment
    that moved to another loan used to be its, or when it has an overdue installment at ``as_of``.
    ``loans`` and ``payments`` are today's staged tables, ``earlier_payments`` the previous day's, and the
    others the raw rows that arrived in between.
    """
    ids = [
        new_loans.select("loan_id"),
        new_payments.select("loan_id"),
        earlier_payments.join(new_payments.select("payment_id"), "payment_id", "left_semi").select("loan_id"),
        loans.join(new_customers.select("customer_id"), "customer_id", "left_semi").select("loan_id"),
        overdue_installments(payments, as_of).select("loan_id"),
    ]
    return reduce(DataFrame.unionByName, ids).filter(F.col("loan_id").isNotNull()).distinct()


def snapshot_incremental(
    previous: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    affected: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Today's snapshot: affected loans recomputed, every other loan carried forward.

    ``loans``, ``payments`` and ``customers`` are today's staged tables and
    ``previous`` the prior day's snapshot. Loans that left the portfolio are
    affected by construction and so are dropped by the recomputation.
    """
    mine = loans.join(affected, "loan_id", "left_semi").select(*loans.columns)
    recomputed = daily_snapshot(exclude_orphans(mine, customers), payments, customers,
                                branches, as_of)
    carried = (previous.join(affected, "loan_id", "left_anti")
               .withColumn("snapshot_date", F.lit(as_of))
               .select(*SNAPSHOT_COLUMNS))
    return recomputed.unionByName(carried)


def loan_state_as_of(snapshots: DataFrame, requests: DataFrame) -> DataFrame:
    """State of each requested (loan_id, request_date) from the last snapshot on or before it.

    The as-of step runs on distinct dates only: snapshot dates and request
    dates are merged in one ordered list (bounded by the calendar) and each
    request date takes the last snapshot date before it. The state is then
    fetched by an equi-join.
    """
    snap_dates = snapshots.select(F.col("snapshot_date").alias("d"), F.lit(0).alias("kind")).distinct()
    req_dates = requests.select(F.col("request_date").alias("d"), F.lit(1).alias("kind")).distinct()
    ordered = Window.orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    mapping = (snap_dates.unionByName(req_dates)
               .withColumn("snapshot_date",
                           F.last(F.when(F.col("kind") == 0, F.col("d")), ignorenulls=True).over(ordered))
               .filter(F.col("kind") == 1)
               .select(F.col("d").alias("request_date"), "snapshot_date"))
    state = snapshots.select("loan_id", "snapshot_date", "loan_status", "delinquency_bucket",
                             "outstanding_balance", F.lit(True).alias("in_portfolio"))
    return (requests.select("loan_id", "request_date")
            .join(mapping, "request_date", "left")
            .join(state, ["loan_id", "snapshot_date"], "left")
            .select("loan_id", "request_date", "snapshot_date",
                    F.coalesce(F.col("in_portfolio"), F.lit(False)).alias("in_portfolio"),
                    "loan_status", "delinquency_bucket", "outstanding_balance"))
