"""The latest row of a key, and whether it is the only one, in one combined aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_row(columns: Sequence[str], order_by: str, keep: Sequence[str] | None = None) -> list[Column]:
    """Aggregates ``latest`` (holding the row as ``r`` and its time as ``o``) and ``low`` for :func:`differing_latest`.

    All ``columns`` tell whether rows differ; only those in ``keep`` (default: all) travel with the row, and ``low``
    carries just a hash. Spark's hashes skip nulls, so which columns are null is hashed as well.
    """
    order = F.col(order_by)
    content = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    reversed_order = F.coalesce(-F.unix_micros(order), F.lit(2**62))
    row = F.struct(*[F.col(c) for c in (columns if keep is None else keep)])
    return [
        F.max(F.struct(order.alias("o"), content.alias("h"), row.alias("r"))).alias("latest"),
        F.min(F.struct(reversed_order.alias("o"), content.alias("h"))).alias("low"),
    ]


def differing_latest() -> Column:
    """True when rows that differ share the latest time; exact repeats don't."""
    return F.col("latest.h") != F.col("low.h")
