"""The risk committee's figures: all library metrics in one table, and loss given default as measured."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.buckets import AT_RISK_BUCKETS, ratio
from creditlake.operators.marts import ACTIVE_STATUSES
from creditlake.operators.metrics import MONEY_SUM, with_provision_rate

DIMENSIONS = ("segment", "product_type", "branch_id")


def risk_committee_report(snapshots: DataFrame, rates: DataFrame, payment_fact: DataFrame, customers: DataFrame,
                          month_ends: Sequence[dt.date]) -> DataFrame:
    """All six library metrics per month end, overall and by segment, product and branch.

    Balances come from each month end's snapshot, the recovery rate from the late
    installments due in its month, which take segment and branch from their customer.
    Both facts are summed by the dimensions before they meet in one table, so neither side
    loses a group that the other lacks, null members included.
    """
    balance = F.col("outstanding_balance")
    at_risk = F.col("delinquency_bucket").isin(*AT_RISK_BUCKETS)
    sums = ("exposure", "npl", "provision", "at_risk_balance", "paid", "due")
    book = (with_provision_rate(snapshots, rates).groupBy(F.col("snapshot_date").alias("month_end"), *DIMENSIONS)
            .agg(F.sum(balance).alias("exposure"), F.sum(F.when(F.col("delinquency_bucket") == "over_90", balance)).alias("npl"),
                 F.sum((balance * F.col("provision_rate")).cast("decimal(28,8)")).alias("provision"),
                 F.sum(F.when(at_risk, balance)).alias("at_risk_balance"), F.count_if(at_risk).alias("at_risk_count")))
    late = (payment_fact.filter("days_past_due > 0").withColumn("month_end", F.last_day("due_date")).filter(F.col("month_end").isin(*month_ends))
            .groupBy("month_end", "customer_id", "product_type").agg(F.sum("amount_paid").alias("paid"), F.sum("amount_due").alias("due"))
            .join(customers.select("customer_id", "segment", "branch_id"), "customer_id", "left").drop("customer_id"))
    both = book.unionByName(late, allowMissingColumns=True)
    grouped = both.groupingSets([["month_end"], *[["month_end", d] for d in DIMENSIONS]], "month_end", *DIMENSIONS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums], F.coalesce(F.sum("at_risk_count"), F.lit(0)).alias("at_risk_count"),
        *[F.grouping(d).alias(f"without_{d}") for d in DIMENSIONS])
    dimension, value = F.lit("all"), F.lit(None).cast("string")
    for d in DIMENSIONS:
        dimension = F.when(F.col(f"without_{d}") == 0, F.lit(d)).otherwise(dimension)
        value = F.when(F.col(f"without_{d}") == 0, F.col(d)).otherwise(value)
    return grouped.select(
        "month_end", dimension.alias("dimension"), value.alias("dimension_value"), F.col("exposure").cast(MONEY_SUM).alias("total_exposure_ead"),
        ratio(F.col("npl"), F.col("exposure")).alias("npl_ratio"), ratio(F.col("provision"), F.col("exposure")).alias("provision_coverage_ratio"),
        F.col("at_risk_count").alias("loans_at_risk_count"), F.col("at_risk_balance").cast(MONEY_SUM).alias("loans_at_risk_balance"),
        ratio(F.col("paid"), F.col("due")).alias("recovery_rate"))


def stage_migration(book: DataFrame, defaulted: DataFrame, rates: DataFrame, month_ends: Sequence[dt.date]) -> DataFrame:
    """Loans that moved between IFRS 9 stages from one month end to the next, and what that did to provisions.

    ``book`` has a row per loan and month end, ``defaulted`` the loans and month ends that count as over 90 days late
    whatever their days. A loan outside the book has no stage and no provision. Every row stands in two
    comparisons, as the later state and as the earlier one, so the two meet by one grouping and without a join of months.
    """
    ends = sorted(month_ends)
    late = defaulted.select("loan_id", "snapshot_date", F.lit("over_90").alias("then"))
    rows = (book.join(late, ["loan_id", "snapshot_date"], "left").filter(F.col("then").isNotNull() | F.col("loan_status").isin(*ACTIVE_STATUSES))
            .withColumn("delinquency_bucket", F.coalesce("then", "delinquency_bucket")))
    none, nothing = F.lit(None).cast("int"), F.lit(0).cast("decimal(28,8)")
    provision = F.coalesce((F.col("outstanding_balance") * F.col("provision_rate")).cast("decimal(28,8)"), nothing)
    following = F.element_at(F.create_map(*[F.lit(d) for pair in zip(ends, ends[1:], strict=False) for d in pair]), F.col("snapshot_date"))
    role = lambda month, before, after, was, now: F.struct(month.alias("month_end"), before.alias("from_stage"), after.alias("to_stage"), was.alias("provision_before"), now.alias("provision_after"))
    stage = F.col("stage").cast("int")
    roles = with_provision_rate(rows, rates).select("loan_id", F.inline(F.array(
        role(F.col("snapshot_date"), none, stage, nothing, provision), role(following, stage, none, provision, nothing))))
    moves = (roles.filter(F.col("month_end").isin(*ends[1:])).groupBy("loan_id", "month_end")
             .agg(F.max("from_stage").alias("from_stage"), F.max("to_stage").alias("to_stage"), F.sum("provision_before").alias("before"), F.sum("provision_after").alias("after")))
    total = lambda c: F.sum(c).cast("decimal(38,8)")
    return (moves.groupBy("month_end", "from_stage", "to_stage")
            .agg(F.count(F.lit(1)).alias("loan_count"), total("before").alias("provision_before"), total("after").alias("provision_after"))
            .withColumn("provision_change", (F.col("provision_after") - F.col("provision_before")).cast("decimal(38,8)")))


def realized_lgd(loans: DataFrame, payments: DataFrame, history: DataFrame, recoveries: DataFrame, lgd_rates: DataFrame,
                 as_of: dt.date) -> DataFrame:
    """Share of the exposure at default that was not collected since, by product and default quarter.

    A loan defaults with its first ``defaulted`` status, whatever it is today.
    Collected are its installments' payments and the recovery unit's amounts from that
    day to ``as_of``; both are summed per loan and day before they meet the loan.
    """
    status = F.lower(F.trim("loan_status"))
    first = F.min(F.struct("effective_date", "change_id", "outstanding_balance"))
    defaults = (history.filter((status == "defaulted") & F.col("effective_date").isNotNull()).groupBy("loan_id").agg(first.alias("d"))
                .select("loan_id", F.col("d.effective_date").alias("defaulted_on"), F.col("d.outstanding_balance").alias("exposure"))
                .filter((F.col("defaulted_on") <= F.lit(as_of)) & (F.col("exposure") > 0)))
    defaulted = loans.select("loan_id", "product_type").join(defaults, "loan_id")
    once = recoveries.groupBy("recovery_id", "loan_id", "recovery_date", "amount").agg(F.lit(1).alias("one"))
    money = (payments.select("loan_id", F.col("payment_date").alias("paid_on"), F.col("amount_paid").alias("amount"))
             .unionByName(once.select("loan_id", F.col("recovery_date").alias("paid_on"), "amount"))
             .filter(F.col("paid_on") <= F.lit(as_of)).groupBy("loan_id", "paid_on").agg(F.sum("amount").alias("amount")))
    collected = (money.join(defaulted.select("loan_id", "defaulted_on"), "loan_id").filter("paid_on >= defaulted_on")
                 .groupBy("loan_id").agg(F.sum("amount").alias("recovered")))
    return (defaulted.join(collected, "loan_id", "left")
            .groupBy("product_type", F.trunc("defaulted_on", "quarter").alias("default_quarter"))
            .agg(F.count(F.lit(1)).alias("loan_count"), F.sum("exposure").cast(MONEY_SUM).alias("exposure"),
                 F.coalesce(F.sum("recovered"), F.lit(0)).cast(MONEY_SUM).alias("recovered"))
            .join(lgd_rates.select("product_type", F.col("lgd_rate").alias("proxy_lgd")), "product_type", "left")
            .select("product_type", "default_quarter", "loan_count", "exposure", "recovered",
                    (1 - ratio(F.col("recovered"), F.col("exposure"))).alias("realized_lgd"), "proxy_lgd"))
