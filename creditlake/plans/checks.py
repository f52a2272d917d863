"""Quality jobs on the raw sources: single checks, the standard suite, freshness and contracts.

Checks run on the tables as stored: values compare exactly and repeated rows
count each time they occur.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import quality
from creditlake.operators.staging import LOAN_STATUSES, PAYMENT_STATUSES, PRODUCT_TYPES, SEGMENTS
from creditlake.session import warehouse_for
from creditlake.sources import sinks
from creditlake.sources.scan import SourceBook, read_as_stored
from creditlake.sources.schemas import LOADED_SOURCES, LOANS

#: Moment the nightly build starts in the sample book.
NIGHTLY_START = dt.datetime(2025, 6, 30, 6, 0, tzinfo=dt.timezone.utc)

#: Accepted values of the enumerated source columns, as (table, column, values).
ACCEPTED = (
    ("loans", "product_type", PRODUCT_TYPES),
    ("loans", "loan_status", LOAN_STATUSES),
    ("loan_payments", "payment_status", PAYMENT_STATUSES),
    ("customers", "segment", SEGMENTS),
)

#: The standard tier's tests on the raw sources.
STANDARD_CHECKS = (
    quality.Check("loans", "loan_id_not_null", "error", "not_null", column="loan_id"),
    quality.Check("loans", "loan_id_unique", "error", "unique", column="loan_id"),
    quality.Check("loans", "customer_id_relationships", "warn", "relationships", column="customer_id",
                  parent="customers", parent_key="customer_id", tier="standard"),
    quality.Check("loans", "loan_status_accepted", "error", "accepted_values", column="loan_status",
                  values=LOAN_STATUSES, tier="standard"),
    quality.Check("loans", "product_type_accepted", "warn", "accepted_values", column="product_type",
                  values=PRODUCT_TYPES, tier="standard"),
    quality.Check("loan_payments", "payment_id_unique", "error", "unique", column="payment_id"),
    quality.Check("loan_payments", "loan_id_relationships", "warn", "relationships", column="loan_id",
                  parent="loans", parent_key="loan_id", tier="standard"),
    quality.Check("loan_payments", "amount_paid_le_due", "warn", "expression",
                  predicate="amount_paid <= amount_due", tier="standard"),
    quality.Check("customers", "customer_id_unique", "error", "unique", column="customer_id"),
    quality.Check("customers", "segment_accepted", "warn", "accepted_values", column="segment", values=SEGMENTS,
                  tier="standard"),
    quality.Check("customers", "branch_id_relationships", "warn", "relationships", column="branch_id",
                  parent="branches", parent_key="branch_id", tier="standard"),
)

#: The loans contract: staged column types, required columns and key.
LOANS_CONTRACT = quality.Contract(
    "loans", LOANS, required=("loan_id", "customer_id", "product_type", "loan_status", "origination_date"),
    key=("loan_id",))


def _src(spark: SparkSession, root: str, table: str) -> DataFrame:
    return SourceBook(root).read(spark, table)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose customer_id is null."""
    return quality.check_not_null(_src(spark, root, "loans"), "customer_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids occurring in more than one row."""
    return quality.check_unique(_src(spark, root, "loan_payments"), ["payment_id"])


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Payment loan ids with no loan."""
    return quality.check_relationships(_src(spark, root, "loan_payments"), "loan_id",
                                       _src(spark, root, "loans"), "loan_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted lists of the enumerated source columns."""
    parts = [quality.check_accepted_values(_src(spark, root, t), c, vals)
             .select(F.lit(f"{t}.{c}").alias("column_name"), "value", "row_count") for t, c, vals in ACCEPTED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Payments where amount_paid <= amount_due is false or null."""
    return quality.check_expression(_src(spark, root, "loan_payments"), F.col("amount_paid") <= F.col("amount_due"))


def check_suite(spark: SparkSession, root: str, tier: str = "standard") -> DataFrame:
    """The standard tier's checks on the raw sources."""
    tables = {t: _src(spark, root, t) for t in ("loans", "loan_payments", "customers", "branches")}
    return quality.check_suite(tables, STANDARD_CHECKS, tier)


def source_freshness(spark: SparkSession, root: str, now: dt.datetime = NIGHTLY_START) -> DataFrame:
    """Age of the newest load of each loaded source (seeds and branches are exempt)."""
    return quality.source_freshness({t: _src(spark, root, t) for t in LOADED_SOURCES}, now)


def contract_enforce(spark: SparkSession, root: str) -> DataFrame:
    """The loans contract; the table is published only when accepted."""
    loans = read_as_stored(spark, SourceBook(root).path("loans"))  # as stored: a mismatch is reported, not raised
    report = quality.contract_enforce(loans, LOANS_CONTRACT)
    if report.first()["accepted"]:
        sinks.materialize(loans, warehouse_for(spark, root).path("contracted_loans"))
    return report
