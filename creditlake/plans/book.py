"""A lending book: its raw sources, staged tables and shared marts, built lazily.

One :class:`LoanBook` per source root. Staged tables and marts are plain lazy
DataFrames, so a job that uses the same model twice lets Spark reuse the
shuffle of the shared sub-plan; jobs that publish write each model once
through :mod:`creditlake.sources.sinks` and read the written table back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.operators import marts, snapshots, staging
from creditlake.sources.scan import SourceBook
from creditlake.sources.seeds import load_provision_rates

#: Reporting date of the sample book and the default of every job.
AS_OF = dt.date(2025, 6, 30)

#: Loans whose history the single-loan reports show by default.
SAMPLE_LOANS = ("LN100000000000", "LN100000000001", "LN100000000002")

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("loan_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("loan_status", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("branch_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("outstanding_balance", T.DecimalType(18, 2)),
    T.StructField("max_days_past_due", T.IntegerType()),
    T.StructField("delinquency_bucket", T.StringType()),
])


def utc(d: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``d``."""
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


@dataclass
class LoanBook:
    """Raw and staged views of the lending sources under ``root``.

    ``loaded_before`` restricts every loaded source to rows that had arrived
    by that instant, which is how an earlier night's state is rebuilt.
    ``only_loans`` restricts loans and installments to those of a few loans: the scans
    are filtered, so only their versions are staged.
    """

    spark: SparkSession
    root: str
    loaded_before: dt.datetime | None = None
    only_loans: tuple[str, ...] | None = None
    _sources: SourceBook = field(init=False)

    def __post_init__(self) -> None:
        self._sources = SourceBook(self.root)

    def raw(self, table: str) -> DataFrame:
        df = self._sources.read(self.spark, table)
        if self.loaded_before is not None and "loaded_at" in df.columns:
            df = df.filter(F.col("loaded_at") < F.lit(self.loaded_before))
        return df

    @cached_property
    def staged_loans(self) -> staging.Staged:
        raw = self.raw("loans")
        return staging.stage_loans(raw if self.only_loans is None else raw.filter(F.col("loan_id").isin(*self.only_loans)))

    @cached_property
    def _raw_payments(self) -> DataFrame:
        raw = self.raw("loan_payments")
        if self.only_loans is not None:  # with all versions of their installments, also those of when they were another loan's
            theirs = raw.filter(F.col("loan_id").isin(*self.only_loans)).select("payment_id").distinct()
            raw = raw.join(theirs, "payment_id", "left_semi").select(*raw.columns)
        return raw

    @cached_property
    def staged_payments(self) -> staging.Staged:
        return staging.stage_loan_payments(self._raw_payments)

    @cached_property
    def staged_customers(self) -> staging.Staged:
        return staging.stage_customers(self.raw("customers"))

    @property
    def loans(self) -> DataFrame:
        return self.staged_loans.rows

    @property
    def payments(self) -> DataFrame:
        return self.staged_payments.rows

    @property
    def customers(self) -> DataFrame:
        return self.staged_customers.rows

    @property
    def branches(self) -> DataFrame:
        return self.raw("branches")

    @cached_property
    def provision_rates(self) -> DataFrame:
        return load_provision_rates(self.spark, self._sources.path("provision_rates"))

    @property
    def lgd_rates(self) -> DataFrame:
        return self.raw("lgd_rates")

    @property
    def non_orphan_loans(self) -> DataFrame:
        return marts.exclude_orphans(self.loans, self.customers)

    def snapshot(self, as_of: dt.date = AS_OF) -> DataFrame:
        return marts.daily_snapshot(self.non_orphan_loans, self.payments, self.customers, self.branches, as_of)

    def payment_fact(self) -> DataFrame:
        return marts.loan_payment_fact(self.payments, self.non_orphan_loans)

    def backfill(self, dates) -> DataFrame:
        payments = staging.stage_loan_payments(self._raw_payments, snapshots.BACKFILL_PAYMENT_COLUMNS).rows
        return snapshots.snapshot_backfill(self.non_orphan_loans, payments, self.customers, self.branches, dates)


def month_end_history(as_of: dt.date = AS_OF, months: int = 12) -> list[dt.date]:
    """The ``months`` month-end dates ending with the month of ``as_of``."""
    y, m = as_of.year, as_of.month - (months - 1)
    while m <= 0:
        y, m = y - 1, m + 12
    return snapshots.month_ends(dt.date(y, m, 1), as_of)
