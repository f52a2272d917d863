"""Data for supervisors and auditors: each borrower's debt per product, and what became of every delivered row."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.buckets import ACTIVE_STATUSES
from creditlake.operators.marts import active_portfolio, loan_delinquency_bands, overdue_installments
from creditlake.operators.metrics import MONEY_SUM


def borrower_exposures(loans: DataFrame, payments: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """What each customer owes per product: drawn, restructured, defaulted and overdue amounts, and the collateral.

    ``loans`` must exclude orphans. Defaulted loans count here, unlike in portfolio metrics. Installments are summed per
    loan before they meet it, so a large facility is one row.
    """
    owed = loans.filter(F.col("loan_status").isin(*ACTIVE_STATUSES, "defaulted"))
    overdue = (overdue_installments(payments, as_of).groupBy("loan_id")
               .agg(F.sum(F.col("amount_due") - F.coalesce("amount_paid", F.lit(0))).alias("overdue")))
    bands = loan_delinquency_bands(owed, payments, as_of).select("loan_id", "max_days_past_due")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)
    in_status = lambda s: F.when(F.col("loan_status") == s, F.col("outstanding_balance"))
    return (owed.join(overdue, "loan_id", "left").join(bands, "loan_id", "left").groupBy("customer_id", "product_type")
            .agg(F.count(F.lit(1)).alias("loan_count"), money("outstanding_balance").alias("drawn_amount"),
                 money(in_status("restructured")).alias("restructured_amount"), money(in_status("defaulted")).alias("defaulted_amount"),
                 money("overdue").alias("overdue_amount"), money("collateral_value").alias("collateral_value"), F.max("max_days_past_due").alias("max_days_past_due"))
            .join(customers.select("customer_id", "customer_type", "country"), "customer_id", "left"))


def loan_outcomes(staged: DataFrame, kept: DataFrame) -> DataFrame:
    """Whether each staged loan is an orphan, inactive or reported."""
    reported = active_portfolio(kept).select("loan_id", F.lit("reported").alias("outcome"))
    return (staged.select("loan_id").join(kept.select("loan_id", F.lit("inactive").alias("inside")), "loan_id", "left").join(reported, "loan_id", "left")
            .select("loan_id", F.coalesce("outcome", "inside", F.lit("orphan")).alias("outcome")))


def payment_outcomes(staged: DataFrame, kept_loans: DataFrame) -> DataFrame:
    """Whether each staged installment is an orphan or reported."""
    return (staged.select("payment_id", "loan_id").join(kept_loans.select("loan_id", F.lit("reported").alias("outcome")), "loan_id", "left")
            .select("payment_id", F.coalesce("outcome", F.lit("orphan")).alias("outcome")))


def account_for_rows(raw: DataFrame, table: str, key: str, amount: str, outcomes: DataFrame) -> DataFrame:
    """Rows and amounts of a delivered table by load date and what became of them.

    The first that applies: ``repeated`` (all but one of equal rows), ``superseded`` (the key came again later), then the key's
    outcome in ``outcomes``, or ``rejected`` if it has none. Equal rows are counted before anything is joined.
    """
    content = F.xxhash64(*raw.columns, *[F.col(c).isNull() for c in raw.columns])  # the hash skips nulls, so these are hashed as well
    different = raw.groupBy(key, "loaded_at", amount, content.alias("content")).agg(F.count(F.lit(1)).alias("n"))
    latest = different.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max("loaded_at").alias("latest"))
    known = latest.join(outcomes, key, "left")
    outcome = F.when(F.col("loaded_at") < F.col("latest"), "superseded").otherwise(F.coalesce("outcome", F.lit("rejected")))
    counted = different.join(known, key, "left").select(
        F.expr("date_from_unix_date(int(floor(unix_micros(loaded_at) / 86400000000)))").alias("load_date"), F.col(amount).alias("each"),
        F.inline(F.array(F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("rows")), F.struct(F.lit("repeated").alias("outcome"), (F.col("n") - 1).alias("rows")))))
    return (counted.filter("rows > 0").groupBy(F.lit(table).alias("table_name"), "load_date", "outcome")
            .agg(F.sum("rows").alias("row_count"), F.coalesce(F.sum(F.col("each") * F.col("rows")), F.lit(0)).cast(MONEY_SUM).alias("amount")))


def reconciliation(*parts: DataFrame) -> DataFrame:
    """The accounts of several tables as one."""
    return reduce(DataFrame.unionByName, parts)
