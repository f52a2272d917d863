"""Every loan's past as periods of unchanged status and delinquency bucket.

A loan's delay on a day counts from its earliest installment open on that day. Installments with one due date act
together, so they are first reduced to one row a date, which also keeps the largest facility small. Sorted by due date,
one is the earliest open from when all before it are settled until it is settled itself. The delay grows within that
time, so its buckets start 1, 31, 61 and 91 days after the due date. No day is ever listed on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: First day past due of each bucket.
BUCKET_STARTS = (("1_30", 1), ("31_60", 31), ("61_90", 61), ("over_90", 91))
_OPEN_END = dt.date(9999, 12, 31)


def late_periods(payments: DataFrame) -> DataFrame:
    """loan_id, begins, ends (exclusive) and bucket of all times when a loan is past due; they never overlap."""
    settled = (F.col("payment_status") == "paid") & F.col("payment_date").isNotNull()
    ends = F.when(settled, F.col("payment_date")).otherwise(F.lit(_OPEN_END))
    open_dues = (payments.filter((F.col("payment_status") != "written_off") & F.col("loan_id").isNotNull() & (ends > F.col("due_date")))
                 .groupBy("loan_id", "due_date").agg(F.max(ends).alias("settled_on")))
    before = Window.partitionBy("loan_id").orderBy("due_date").rowsBetween(Window.unboundedPreceding, -1)
    earliest = open_dues.withColumn("first_from", F.greatest("due_date", F.max("settled_on").over(before)))
    starts = [F.date_add("due_date", days) for _, days in BUCKET_STARTS]
    pieces = [F.struct(F.greatest(start, F.col("first_from")).alias("begins"), F.least(F.col("settled_on"), *following).alias("ends"), F.lit(bucket).alias("bucket"))
              for (bucket, _), start, following in zip(BUCKET_STARTS, starts, [[s] for s in starts[1:]] + [[F.lit(_OPEN_END)]], strict=True)]
    return earliest.select("loan_id", F.inline(F.array(*pieces))).filter("begins < ends")


def loan_state_timeline(loans: DataFrame, payments: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per loan and longest run of days with the same status and bucket, from its first status change to ``as_of``.

    ``loans`` must exclude orphans. Of several status changes on one day, the one with the largest change_id counts.
    """
    statuses = (history.filter(F.col("effective_date") <= F.lit(as_of)).groupBy("loan_id", F.col("effective_date").alias("day"))
                .agg(F.max_by(F.lower(F.trim("loan_status")), "change_id").alias("status")))
    late = late_periods(payments)
    changes = (statuses.select("loan_id", "day", "status", F.lit(None).cast("string").alias("starts"), F.lit(False).alias("clears"))
               .unionByName(late.select("loan_id", F.col("begins").alias("day"), F.lit(None).cast("string").alias("status"), F.col("bucket").alias("starts"), F.lit(False).alias("clears")))
               .unionByName(late.select("loan_id", F.col("ends").alias("day"), F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("starts"), F.lit(True).alias("clears")))
               .filter(F.col("day") <= F.lit(as_of)).join(loans.select("loan_id"), "loan_id", "left_semi")
               .groupBy("loan_id", "day").agg(F.max("status").alias("status"), F.coalesce(F.max("starts"), F.when(F.max("clears"), F.lit("current"))).alias("bucket")))
    in_order = Window.partitionBy("loan_id").orderBy("day")  # at most a row a day, whatever the loan's size
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.select("loan_id", "day", F.last("status", ignorenulls=True).over(so_far).alias("loan_status"),
                            F.coalesce(F.last("bucket", ignorenulls=True).over(so_far), F.lit("current")).alias("delinquency_bucket"))
    state = F.struct("loan_status", "delinquency_bucket")
    # Days before the first status change have no state; the bucket they led to holds from that change on.
    turns = (states.filter(F.col("loan_status").isNotNull()).withColumn("same", F.coalesce(F.lag(state).over(in_order) == state, F.lit(False))).filter(~F.col("same")))
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(as_of))
    return turns.select("loan_id", F.col("day").alias("valid_from"), until.alias("valid_to"), "loan_status", "delinquency_bucket")
