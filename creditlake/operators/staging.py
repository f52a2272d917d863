"""Staging: one current row per key, normalised enums, rejected rows quarantined.

Raw extracts deliver a row per version plus exact repeats. Staging keeps, per
key, the row with the latest ``loaded_at``. Two differing rows sharing that
latest time are a conflict nobody can resolve, so the key is quarantined
rather than guessed. Exact repeats never conflict.

The whole decision is one aggregation per key: the latest row, of several the one
with the highest hash, and the lowest hash of that time, which differs only when the rows do.
It is combined before the shuffle, so neither a hot key nor a large group of
identical copies concentrates rows in one task, and no join back to the raw
table is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.functions.latest import differing_latest, latest_row
from creditlake.sources.schemas import CUSTOMERS, LOAN_PAYMENTS, LOANS

#: Accepted values of the enumerated source columns.
PRODUCT_TYPES = ("mortgage", "consumer", "business", "credit_line")
LOAN_STATUSES = ("active", "closed", "defaulted", "restructured")
PAYMENT_STATUSES = ("paid", "partial", "unpaid", "written_off")
CUSTOMER_TYPES = ("individual", "business")
SEGMENTS = ("retail", "premium", "private_banking", "sme", "corporate")


@dataclass(frozen=True)
class Staged:
    """A staged table and the quarantine of rows it refused (raw columns plus ``reason``).

    ``judged`` holds both, for writing them in one pass: accepted rows as staged with a null ``reason``, refused ones as delivered.
    """

    rows: DataFrame
    quarantine: DataFrame
    judged: DataFrame


def _lower(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def _upper(c: str) -> Column:
    return F.upper(F.trim(F.col(c)))


def stage_latest(
    raw: DataFrame,
    key: str,
    normalise: Mapping[str, Column],
    rules: Sequence[tuple[str, Column]],
    order_by: str = "loaded_at",
    columns: Sequence[str] | None = None,
) -> Staged:
    """Keep each key's latest row, normalise it, and quarantine what breaks a rule.

    ``normalise`` maps a column to its cleaned expression (over raw columns);
    ``rules`` are (reason, condition that must hold on the cleaned row). The
    first broken rule names the quarantine reason; a conflict at the latest
    load time comes before all rules. All columns are compared, but only ``columns``
    (default: all; those of the rules are needed) are kept.
    """
    cols = [c for c in raw.columns if columns is None or c in columns]
    # The grouping key itself, so that a filter on it reaches the scan.
    place = {key: F.col(key), order_by: F.col("latest.o")}
    per_key = (
        raw.filter(F.col(key).isNotNull())
        # Keys often begin alike, which makes them slow to sort; their hashes differ at once.
        .groupBy(F.xxhash64(key).alias("_hash"), key)
        .agg(*latest_row(raw.columns, order_by, [c for c in cols if c not in place]))
        .select(*[place.get(c, F.col(f"latest.r.{c}")).alias(c) for c in cols], differing_latest().alias("_conflict"))
    )
    cleaned = per_key.select(
        *[normalise.get(c, F.col(c)).alias(c) for c in cols],
        *[F.col(c).alias(f"_raw_{c}") for c in cols],
        "_conflict",
    )
    reason = F.when(F.col("_conflict"), F.lit("conflicting_latest_rows"))
    for name, ok in rules:
        reason = reason.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
    judged = cleaned.withColumn("reason", reason)
    rows = judged.filter(F.col("reason").isNull()).select(*cols)
    refused = judged.filter(F.col("reason").isNotNull()).select(
        *[F.col(f"_raw_{c}").alias(c) for c in cols], "reason"
    )
    null_keys = raw.filter(F.col(key).isNull()).select(*cols, F.lit(f"null_{key}").alias("reason"))
    accepted = F.col("reason").isNull()
    either = judged.select(*[F.when(accepted, F.col(c)).otherwise(F.col(f"_raw_{c}")).alias(c) for c in cols], "reason")
    return Staged(rows, refused.unionByName(null_keys), either.unionByName(null_keys))


def _typed(staged: Staged, schema) -> Staged:
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in staged.rows.columns]
    return Staged(staged.rows.select(*columns), staged.quarantine, staged.judged.select(*columns, "reason"))


def stage_loans(loans: DataFrame) -> Staged:
    """One current row per loan; product, status and rating normalised."""
    staged = stage_latest(
        loans,
        "loan_id",
        {"product_type": _lower("product_type"), "loan_status": _lower("loan_status"),
         "risk_rating": _upper("risk_rating")},
        [("unknown_product_type", F.col("product_type").isin(*PRODUCT_TYPES)),
         ("unknown_loan_status", F.col("loan_status").isin(*LOAN_STATUSES))],
    )
    return _typed(staged, LOANS)


def stage_loan_payments(payments: DataFrame, columns: Sequence[str] | None = None) -> Staged:
    """One current row per installment; status normalised. A null loan_id is kept.

    A job that needs only some ``columns`` (the status among them) moves less data by naming them; the rows are the same.
    """
    staged = stage_latest(
        payments,
        "payment_id",
        {"payment_status": _lower("payment_status")},
        [("unknown_payment_status", F.col("payment_status").isin(*PAYMENT_STATUSES))],
        columns=columns,
    )
    return _typed(staged, LOAN_PAYMENTS)


def stage_customers(customers: DataFrame) -> Staged:
    """One current row per customer; type, segment and country normalised."""
    staged = stage_latest(
        customers,
        "customer_id",
        {"customer_type": _lower("customer_type"), "segment": _lower("segment"), "country": _upper("country")},
        [("unknown_customer_type", F.col("customer_type").isin(*CUSTOMER_TYPES)),
         ("unknown_segment", F.col("segment").isNull() | F.col("segment").isin(*SEGMENTS))],
    )
    return _typed(staged, CUSTOMERS)


def restage(staged: DataFrame, arrived: DataFrame, key: str, stage: Callable[[DataFrame], Staged]) -> DataFrame:
    """A staged table brought up to date with the rows that ``arrived`` since it was made; only those are staged.

    Every row of ``arrived`` must be loaded later than all rows behind ``staged``. Then its keys hold what the new rows say, or
    nothing where these are refused, just as if all rows were staged again.
    """
    new = stage(arrived).rows
    return staged.join(arrived.select(key), key, "left_anti").select(*new.columns).unionByName(new)
