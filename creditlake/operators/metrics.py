"""Portfolio-risk metrics over the daily snapshot and the payment fact.

Balances are exact decimal sums; ratios divide the sums last (never an average
of ratios) and a zero or NULL denominator gives NULL. Every metric is one
aggregation with map-side combining, so the shuffle carries at most one
partial row per group and task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.buckets import AT_RISK_BUCKETS, ratio

MONEY_SUM = "decimal(28,2)"


def _balance() -> Column:
    return F.col("outstanding_balance")


def _npl_sums(over_90: Column | None = None) -> list[Column]:
    is_npl = (F.col("delinquency_bucket") == "over_90") if over_90 is None else over_90
    npl = F.coalesce(F.sum(F.when(is_npl, _balance())), F.lit(0)).cast(MONEY_SUM)
    active = F.sum(_balance()).cast(MONEY_SUM)
    return [npl.alias("npl_balance"), active.alias("active_balance")]


def npl_ratio(snapshot: DataFrame) -> DataFrame:
    """NPL ratio overall and by segment, product and branch in one grouping-sets pass.

    Returns (dimension, dimension_value, npl_balance, active_balance, npl_ratio);
    dimension ``all`` has a NULL value, and a NULL member of a dimension forms
    its own row.
    """
    dims = ["segment", "product_type", "branch_id"]
    grouped = snapshot.groupingSets([[], ["segment"], ["product_type"], ["branch_id"]], *dims).agg(
        *_npl_sums(), F.grouping_id().alias("_gid"))
    dimension = (F.when(F.col("_gid") == 7, F.lit("all"))
                 .when(F.col("_gid") == 3, F.lit("segment"))
                 .when(F.col("_gid") == 5, F.lit("product_type"))
                 .otherwise(F.lit("branch_id")))
    value = (F.when(F.col("_gid") == 3, F.col("segment"))
             .when(F.col("_gid") == 5, F.col("product_type"))
             .when(F.col("_gid") == 6, F.col("branch_id")))
    return grouped.select(dimension.alias("dimension"), value.alias("dimension_value"), "npl_balance",
                          "active_balance", ratio(F.col("npl_balance"), F.col("active_balance")).alias("npl_ratio"))


def total_exposure_ead(snapshot: DataFrame) -> DataFrame:
    """Exposure (sum of outstanding balances) and loan count by product and segment."""
    return snapshot.groupBy("product_type", "segment").agg(
        F.sum(_balance()).cast(MONEY_SUM).alias("exposure"), F.count("*").alias("loan_count"))


def with_provision_rate(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``stage`` and ``provision_rate`` from the seed: the product's override, else the bucket default.

    The stage comes from the same seed row as the rate.
    """
    default = rates.filter(F.col("product_type").isNull()).select(
        "delinquency_bucket", F.col("stage").alias("_d_stage"), F.col("rate").alias("_d_rate"))
    override = rates.filter(F.col("product_type").isNotNull()).select(
        "delinquency_bucket", "product_type", F.col("stage").alias("_o_stage"), F.col("rate").alias("_o_rate"))
    has_override = F.col("_o_rate").isNotNull()
    return (rows.join(override, ["delinquency_bucket", "product_type"], "left")
            .join(default, "delinquency_bucket", "left")
            .withColumn("stage", F.when(has_override, F.col("_o_stage")).otherwise(F.col("_d_stage")))
            .withColumn("provision_rate", F.when(has_override, F.col("_o_rate")).otherwise(F.col("_d_rate")))
            .drop("_d_stage", "_d_rate", "_o_stage", "_o_rate"))


def loan_provisions(snapshot: DataFrame, rates: DataFrame) -> DataFrame:
    """Provision per loan: balance × the seed rate of its bucket, product override first."""
    rows = snapshot.select("loan_id", "product_type", "delinquency_bucket", "outstanding_balance")
    return (with_provision_rate(rows, rates)
            .select("loan_id", "product_type", "delinquency_bucket", "stage", "provision_rate",
                    "outstanding_balance",
                    (_balance() * F.col("provision_rate")).cast("decimal(28,8)").alias("provision_amount")))


def provision_by_bucket(provisions: DataFrame) -> DataFrame:
    """Loan count, exposure and provisions per delinquency bucket and IFRS 9 stage."""
    return provisions.groupBy("delinquency_bucket", "stage").agg(
        F.count("*").alias("loan_count"),
        F.sum(_balance()).cast(MONEY_SUM).alias("exposure"),
        F.sum("provision_amount").alias("provision_amount"))


def provision_coverage_ratio(provisions: DataFrame) -> DataFrame:
    """Provisions ÷ balance by bucket and product, over loans with a known balance."""
    return (provisions.filter(_balance().isNotNull())
            .groupBy("delinquency_bucket", "product_type")
            .agg(F.sum("provision_amount").alias("provision_amount"),
                 F.sum(_balance()).cast(MONEY_SUM).alias("exposure"))
            .withColumn("coverage_ratio", ratio(F.col("provision_amount"), F.col("exposure"))))


def loans_at_risk(snapshot: DataFrame) -> DataFrame:
    """Loans 31 to 90 days past due."""
    return snapshot.filter(F.col("delinquency_bucket").isin(*AT_RISK_BUCKETS))


def loans_at_risk_count(snapshot: DataFrame) -> DataFrame:
    """Loans 31 to 90 days past due, counted by bucket and branch."""
    return loans_at_risk(snapshot).groupBy("delinquency_bucket", "branch_id").agg(F.count("*").alias("loan_count"))


def loans_at_risk_balance(snapshot: DataFrame) -> DataFrame:
    """Outstanding balance of loans 31 to 90 days past due, by bucket and branch."""
    return loans_at_risk(snapshot).groupBy("delinquency_bucket", "branch_id").agg(
        F.sum(_balance()).cast(MONEY_SUM).alias("at_risk_balance"))


def recovery_rate(payment_fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of the amount due on late installments that was paid, by bucket and due month."""
    late = payment_fact.filter((F.col("days_past_due") > 0) & (F.col("due_date") <= F.lit(as_of)))
    return (late.groupBy("delinquency_bucket", F.trunc("due_date", "month").alias("due_month"))
            .agg(F.sum("amount_due").cast(MONEY_SUM).alias("amount_due_sum"),
                 F.sum("amount_paid").cast(MONEY_SUM).alias("amount_paid_sum"))
            .withColumn("recovery_rate", ratio(F.col("amount_paid_sum"), F.col("amount_due_sum"))))


def ltv_distribution(snapshot: DataFrame, loan_dim: DataFrame) -> DataFrame:
    """Count, share and original amount of active mortgages per loan-to-value band.

    The share divides by a window total over the (at most five) aggregated
    band rows, never over loan rows.
    """
    mortgages = (snapshot.filter(F.col("product_type") == "mortgage").select("loan_id")
                 .join(loan_dim.select("loan_id", "ltv_band", "original_amount"), "loan_id", "inner"))
    bands = mortgages.groupBy("ltv_band").agg(
        F.count("*").alias("loan_count"), F.sum("original_amount").cast(MONEY_SUM).alias("original_amount_sum"))
    total = F.sum("loan_count").over(Window.partitionBy())
    return bands.select("ltv_band", "loan_count", ratio(F.col("loan_count"), total).alias("share"),
                        "original_amount_sum")


def lgd_proxy(snapshot: DataFrame, lgd_rates: DataFrame) -> DataFrame:
    """Expected loss per loan: balance × the fixed loss-given-default rate of its product."""
    return (snapshot.select("loan_id", "product_type", "outstanding_balance")
            .join(lgd_rates, "product_type", "left")
            .select("loan_id", "product_type", "outstanding_balance", "lgd_rate",
                    (_balance() * F.col("lgd_rate")).cast("decimal(28,8)").alias("expected_loss")))


def exposure_concentration(snapshot: DataFrame, dimensions: Sequence[str] = ("customer_id", "branch_id", "region"),
                           top: int = 10) -> DataFrame:
    """How concentrated exposure is per dimension: largest share, top-``top`` share and Herfindahl index.

    Each dimension is one aggregation to its groups (a NULL value is a group).
    The largest groups come from a distributed top-k and are tagged and
    appended to the group rows, so a single aggregation per dimension yields
    the count, total, sum of squares and top-``top`` sums: no join and no step
    that sorts all groups in one task. The index is the sum of squared shares.
    """
    out = None
    for d in dimensions:
        per = snapshot.groupBy(F.col(d).alias("dimension_value")).agg(F.sum(_balance()).alias("exposure"))
        largest = per.orderBy(F.desc_nulls_last("exposure")).limit(top)
        tagged = (per.select("exposure", F.lit(False).alias("is_top"))
                  .unionByName(largest.select("exposure", F.lit(True).alias("is_top"))))
        exposure = F.col("exposure").cast("double")
        in_all, in_top = ~F.col("is_top"), F.col("is_top")
        sums = tagged.agg(
            F.count_if(in_all).alias("groups"),
            F.sum(F.when(in_all, F.col("exposure"))).cast(MONEY_SUM).alias("total_exposure"),
            F.sum(F.when(in_all, exposure * exposure)).alias("_squares"),
            F.sum(F.when(in_top, F.col("exposure"))).alias("_top"),
            F.max(F.when(in_top, F.col("exposure"))).alias("_largest"))
        total = F.col("total_exposure")
        row = sums.select(
            F.lit(d).alias("dimension"), "groups", "total_exposure",
            ratio(F.col("_largest"), total).alias("largest_share"),
            ratio(F.col("_top"), total).alias(f"top{top}_share"),
            F.try_divide(F.col("_squares"), total.cast("double") * total.cast("double")).alias("hhi"))
        out = row if out is None else out.unionByName(row)
    return out
