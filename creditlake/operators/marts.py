"""Loan marts: orphan handling, delinquency, the daily snapshot, facts and dimensions.

Plan rules followed throughout:

* payments are aggregated per loan before any join, so the hot revolving
  facility reaches the join as one row;
* fact-to-dimension joins are equi-joins left to adaptive execution, which
  broadcasts a side that turns out small and splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.buckets import (
    ACTIVE_STATUSES,
    OVERDUE_STATUSES,
    clamp_days,
    delinquency_bucket,
    ltv_band,
)

SNAPSHOT_COLUMNS = (
    "snapshot_date", "loan_id", "customer_id", "product_type", "loan_status", "segment",
    "branch_id", "region", "outstanding_balance", "max_days_past_due", "delinquency_bucket",
)


def orphan_records(payments: DataFrame, loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments without a staged loan and loans without a staged customer.

    A null foreign key is an orphan. Payments of a loan that lacks a customer
    are not reported: the loan is.
    """
    lost_payments = (payments.join(loans.select("loan_id"), "loan_id", "left_anti")
                     .select(F.lit("payment_without_loan").alias("record_type"),
                             F.col("payment_id").alias("record_id"),
                             F.col("loan_id").alias("missing_key")))
    lost_loans = (loans.join(customers.select("customer_id"), "customer_id", "left_anti")
                  .select(F.lit("loan_without_customer").alias("record_type"),
                          F.col("loan_id").alias("record_id"),
                          F.col("customer_id").alias("missing_key")))
    return lost_payments.unionByName(lost_loans)


def exclude_orphans(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged loans whose customer exists; every metric uses only these."""
    return loans.join(customers.select("customer_id"), "customer_id", "left_semi").select(*loans.columns)


def active_portfolio(loans: DataFrame, statuses: Sequence[str] = ACTIVE_STATUSES) -> DataFrame:
    """Non-orphan loans whose status is one of ``statuses``."""
    return loans.filter(F.col("loan_status").isin(*statuses))


def overdue_installments(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Installments due on or before ``as_of`` and still unpaid or partly paid."""
    return payments.filter(F.col("payment_status").isin(*OVERDUE_STATUSES) & (F.col("due_date") <= F.lit(as_of)))


def worst_delay(overdue: DataFrame) -> DataFrame:
    """Per loan, the largest source days past due among its overdue installments."""
    return overdue.groupBy("loan_id").agg(F.max(clamp_days(F.col("days_past_due"))).alias("max_days_past_due"))


def loan_delinquency_bands(loans: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per loan: worst days past due (0 without overdue installments) and its bucket."""
    worst = worst_delay(overdue_installments(payments, as_of))
    return (loans.select("loan_id")
            .join(worst, "loan_id", "left")
            .select("loan_id",
                    F.coalesce(F.col("max_days_past_due"), F.lit(0)).cast("int").alias("max_days_past_due"))
            .withColumn("delinquency_bucket", delinquency_bucket(F.col("max_days_past_due"))))


def customer_dimensions(customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Segment, branch and region per staged customer (region NULL for an unknown branch)."""
    return (customers.select("customer_id", "segment", "branch_id")
            .join(branches.select("branch_id", "region"), "branch_id", "left"))


def daily_snapshot(
    loans: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """One row per active non-orphan loan at ``as_of`` with balance, delay and dimensions.

    ``loans`` must already exclude orphans. Payments are reduced to one row
    per loan before the join. A loan reaches its branch only via its customer.
    """
    active = active_portfolio(loans)
    worst = worst_delay(overdue_installments(payments, as_of))
    return (active.select("loan_id", "customer_id", "product_type", "loan_status", "outstanding_balance")
            .join(worst, "loan_id", "left")
            .join(customer_dimensions(customers, branches), "customer_id", "left")
            .select(F.lit(as_of).alias("snapshot_date"), "loan_id", "customer_id", "product_type", "loan_status",
                    "segment", "branch_id", "region", "outstanding_balance",
                    F.coalesce(F.col("max_days_past_due"), F.lit(0)).cast("int").alias("max_days_past_due"))
            .withColumn("delinquency_bucket", delinquency_bucket(F.col("max_days_past_due")))
            .select(*SNAPSHOT_COLUMNS))


def loan_payment_fact(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per installment of a non-orphan loan with the loan's keys and its own bucket."""
    return (payments.join(loans.select("loan_id", "customer_id", "product_type"), "loan_id", "inner")
            .select("payment_id", "loan_id", "customer_id", "product_type", "due_date", "payment_date",
                    "amount_due", "amount_paid", "principal_component", "interest_component",
                    "days_past_due", "payment_status",
                    delinquency_bucket(F.col("days_past_due")).alias("delinquency_bucket"), "loaded_at"))


def dim_loan(loans: DataFrame) -> DataFrame:
    """Static loan attributes with loan-to-value, its band and the collateral type."""
    ltv = F.try_divide(F.col("original_amount").cast("double"),
                       F.when(F.col("collateral_value") != 0, F.col("collateral_value")).cast("double"))
    secured = F.coalesce(F.col("collateral_value") > 0, F.lit(False))
    return (loans.select("loan_id", "product_type", "origination_date", "maturity_date", "original_amount",
                         "collateral_value", ltv.alias("ltv"))
            .withColumn("ltv_band", ltv_band(F.col("ltv")))
            .withColumn("collateral_type",
                        F.when(secured & (F.col("product_type") == "mortgage"), F.lit("real_estate"))
                        .when(secured, F.lit("other")).otherwise(F.lit("none"))))


def dim_customer(customers: DataFrame, branches: DataFrame, loans: DataFrame) -> DataFrame:
    """Per staged customer: segment, branch, region, zone, worst loan rating and loan count.

    Ratings ``R1`` (best) to ``R5`` (worst) order as strings, so the worst is
    their maximum. Loans are aggregated per customer before the join.
    """
    per_customer = loans.groupBy("customer_id").agg(
        F.max("risk_rating").alias("risk_rating"), F.count("*").alias("loan_count"))
    return (customers.select("customer_id", "customer_type", "segment", "branch_id")
            .join(branches.select("branch_id", "region", "zone"), "branch_id", "left")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "customer_type", "segment", "branch_id", "region", "zone", "risk_rating",
                    F.coalesce(F.col("loan_count"), F.lit(0)).cast("bigint").alias("loan_count")))


def dim_branch(branches: DataFrame) -> DataFrame:
    """One row per branch with name, region, zone and activity flag."""
    return branches.select("branch_id", "branch_name", "region", "zone", "is_active")
