"""Reports that need an order: trends, rankings, top-k and histories.

Unpartitioned windows run only on already aggregated rows (months, branches,
the top 100). Per-loan histories number installments with the blocked ordinal
of :mod:`creditlake.operators.sequence`, so the largest facility is never
sorted in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.buckets import AT_RISK_BUCKETS, ratio
from creditlake.operators.metrics import MONEY_SUM
from creditlake.operators.sequence import day_block, ordinal_within


def _npl_aggs() -> list[Column]:
    bal = F.col("outstanding_balance")
    return [F.coalesce(F.sum(F.when(F.col("delinquency_bucket") == "over_90", bal)), F.lit(0))
            .cast(MONEY_SUM).alias("npl_balance"),
            F.sum(bal).cast(MONEY_SUM).alias("active_balance")]


def npl_trend(snapshots: DataFrame) -> DataFrame:
    """Month-end NPL ratio, change from the month before and the overall direction.

    The direction is the sign of the least-squares slope of the ratio against
    the month number, over months with a ratio.
    """
    monthly = (snapshots.groupBy(F.col("snapshot_date").alias("month_end")).agg(*_npl_aggs())
               .withColumn("npl_ratio", ratio(F.col("npl_balance"), F.col("active_balance")))
               .withColumn("_month_no", F.year("month_end") * 12 + F.month("month_end")))
    by_month = Window.orderBy("month_end")
    everything = Window.partitionBy()
    slope = F.regr_slope(F.col("npl_ratio"), F.col("_month_no").cast("double")).over(everything)
    direction = (F.when(slope > 0, F.lit("rising")).when(slope < 0, F.lit("falling")).otherwise(F.lit("flat")))
    return monthly.select("month_end", "npl_balance", "active_balance", "npl_ratio",
                          (F.col("npl_ratio") - F.lag("npl_ratio").over(by_month)).alias("change_from_prior"),
                          direction.alias("direction"))


def branch_npl_ranking(snapshot: DataFrame) -> DataFrame:
    """Branches ranked by NPL ratio, highest first; ties share a rank and the next skips."""
    per_branch = (snapshot.filter(F.col("branch_id").isNotNull())
                  .groupBy("branch_id").agg(F.max("region").alias("region"), *_npl_aggs())
                  .withColumn("npl_ratio", ratio(F.col("npl_balance"), F.col("active_balance")))
                  .filter(F.col("npl_ratio").isNotNull()))
    return per_branch.withColumn("npl_rank", F.rank().over(Window.orderBy(F.desc("npl_ratio"))).cast("int"))


def top_loans_at_risk(snapshot: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest balances among loans 31 to 90 days past due, ties by loan id."""
    order = [F.desc("outstanding_balance"), F.asc("loan_id")]
    top = (snapshot.filter(F.col("delinquency_bucket").isin(*AT_RISK_BUCKETS)
                           & F.col("outstanding_balance").isNotNull())
           .orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      "loan_id", "customer_id", "branch_id", "product_type", "delinquency_bucket",
                      "max_days_past_due", "outstanding_balance")


def loan_payment_history(payment_fact: DataFrame, loan_ids: Sequence[str]) -> DataFrame:
    """Installments of the requested loans in due order, numbered from 1 per loan."""
    rows = payment_fact.filter(F.col("loan_id").isin(*loan_ids))
    numbered = ordinal_within(rows, ["loan_id"], [F.col("due_date"), F.col("payment_id")],
                              day_block(F.col("due_date")), "installment_number")
    return numbered.select("loan_id", F.col("installment_number").cast("int"), "payment_id", "due_date",
                           "payment_date", "amount_due", "amount_paid", "days_past_due", "payment_status")


def loan_evolution(snapshots: DataFrame, loan_ids: Sequence[str]) -> DataFrame:
    """Bucket and balance of the requested loans over snapshots, with prior bucket and worst delay so far.

    A loan has one row per snapshot date, so each window holds at most as
    many rows as there are snapshot dates.
    """
    rows = snapshots.filter(F.col("loan_id").isin(*loan_ids))
    by_date = Window.partitionBy("loan_id").orderBy("snapshot_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("loan_id", "snapshot_date", "outstanding_balance", "delinquency_bucket",
                       F.lag("delinquency_bucket").over(by_date).alias("previous_bucket"),
                       F.max("max_days_past_due").over(so_far).cast("int").alias("worst_days_past_due_to_date"))



def roll_rates(snapshots: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Delinquency roll rates: where each bucket's loans stand one snapshot date later.

    Each loan's row at a date is paired with its row at the next of ``dates``
    by an equi-join on (loan_id, date), whose keys are unique on both sides, so
    no loan or bucket gathers in one task. A loan missing from the next
    snapshot moves to ``exited``. Per (month_end, from_bucket), ``roll_rate`` is
    the share of loans and ``balance_roll_rate`` the share of starting balance
    going to each ``to_bucket``.
    """
    ordered = sorted(set(dates))
    steps = snapshots.sparkSession.createDataFrame(
        list(zip(ordered, ordered[1:])), "month_end date, next_month_end date")
    start = (snapshots.select("loan_id", F.col("snapshot_date").alias("month_end"),
                              F.col("delinquency_bucket").alias("from_bucket"),
                              F.col("outstanding_balance").alias("from_balance"))
             # One row per consecutive pair of requested dates: bounded by the request, not the data.
             .join(F.broadcast(steps), "month_end"))
    end = snapshots.select("loan_id", F.col("snapshot_date").alias("next_month_end"),
                           F.col("delinquency_bucket").alias("to_bucket"))
    moves = (start.join(end, ["loan_id", "next_month_end"], "left")
             .withColumn("to_bucket", F.coalesce(F.col("to_bucket"), F.lit("exited"))))
    counted = moves.groupBy("month_end", "next_month_end", "from_bucket", "to_bucket").agg(
        F.count("*").alias("loan_count"), F.sum("from_balance").cast(MONEY_SUM).alias("from_balance"))
    per_bucket = Window.partitionBy("month_end", "from_bucket")
    return counted.select(
        "month_end", "next_month_end", "from_bucket", "to_bucket", "loan_count", "from_balance",
        ratio(F.col("loan_count"), F.sum("loan_count").over(per_bucket)).alias("roll_rate"),
        ratio(F.col("from_balance"), F.sum("from_balance").over(per_bucket)).alias("balance_roll_rate"))


def vintage_curve(snapshots: DataFrame, loans: DataFrame) -> DataFrame:
    """NPL by origination cohort (quarter) at each snapshot date, with the cohort's months on book.

    The origination date comes from ``loans`` by an equi-join on loan_id
    (unique on that side), then one aggregation per (cohort, snapshot date)
    with map-side combining. Ratios divide exact sums last.
    """
    cohort = F.trunc(F.col("origination_date"), "quarter")
    rows = snapshots.join(loans.select("loan_id", "origination_date"), "loan_id")
    bal = F.col("outstanding_balance")
    grouped = rows.groupBy(cohort.alias("cohort_quarter"), F.col("snapshot_date").alias("month_end")).agg(
        F.count("*").alias("loan_count"),
        F.sum(bal).cast(MONEY_SUM).alias("balance"),
        F.coalesce(F.sum(F.when(F.col("delinquency_bucket") == "over_90", bal)), F.lit(0))
        .cast(MONEY_SUM).alias("npl_balance"))
    months_on_book = F.floor(F.months_between(F.col("month_end"), F.col("cohort_quarter"))).cast("int")
    return grouped.select("cohort_quarter", "month_end", months_on_book.alias("months_on_book"), "loan_count",
                          "balance", "npl_balance",
                          ratio(F.col("npl_balance"), F.col("balance")).alias("npl_ratio"))
