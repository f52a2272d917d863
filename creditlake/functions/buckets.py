"""Delinquency buckets and the other small column rules of the loan marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Delinquency buckets in order of lateness; day 90 is still ``61_90``.
BUCKETS = ("current", "1_30", "31_60", "61_90", "over_90")

#: Buckets of loans "at risk": more than 30 and at most 90 days past due.
AT_RISK_BUCKETS = ("31_60", "61_90")

#: Loan statuses that make up the active portfolio.
ACTIVE_STATUSES = ("active", "restructured")

#: Installment statuses that leave an installment due and unpaid.
OVERDUE_STATUSES = ("unpaid", "partial")


def clamp_days(days: Column) -> Column:
    """Days past due with NULL and negative values counted as 0."""
    return F.greatest(F.coalesce(days, F.lit(0)), F.lit(0))


def delinquency_bucket(days: Column) -> Column:
    """Bucket of a number of days past due (NULL or negative is ``current``)."""
    d = clamp_days(days)
    return (F.when(d == 0, F.lit("current"))
            .when(d <= 30, F.lit("1_30"))
            .when(d <= 60, F.lit("31_60"))
            .when(d <= 90, F.lit("61_90"))
            .otherwise(F.lit("over_90")))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when the denominator is 0 or NULL.

    Exact decimal sums are divided last, after casting, so ratios are never
    averaged and a zero denominator never raises under ANSI mode.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ltv_band(ltv: Column) -> Column:
    """Loan-to-value band: bands close at 0.6, 0.8 and 1.0; NULL is ``unknown``."""
    return (F.when(ltv.isNull(), F.lit("unknown"))
            .when(ltv <= 0.6, F.lit("up_to_60"))
            .when(ltv <= 0.8, F.lit("60_80"))
            .when(ltv <= 1.0, F.lit("80_100"))
            .otherwise(F.lit("over_100")))
