"""Ordinals and predecessors within groups that may be very large.

A window partitioned by a key sorts the whole group in one task, which fails
when one loan, job or test holds a large share of the rows. Here a group is
cut into ordered blocks (for instance, one per day): blocks are counted with a
map-side-combined aggregation, a window over those few counts gives each block
its offset, and rows are numbered inside their block only. Predecessors are
found by an equi-join on (key, ordinal - 1), which has unique keys and so no
skew at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NULL_BLOCK = -(2**62)


def day_block(c: Column) -> Column:
    """Block number of a date or timestamp: whole days since the epoch; NULL sorts first."""
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return F.coalesce(days, F.lit(_NULL_BLOCK))


def hour_block(c: Column) -> Column:
    """Block number of a timestamp: whole hours since the epoch; NULL sorts first."""
    return F.coalesce(F.floor(F.unix_micros(c) / F.lit(3_600_000_000)).cast("long"), F.lit(_NULL_BLOCK))


def ordinal_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block: Column,
    name: str = "ordinal",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its ``keys`` group by ``order``.

    ``block`` must not decrease along ``order`` (a day or hour number of the
    first order column). The result equals ``row_number()`` over the group,
    but no task ever sorts more than one block of one group.
    """
    keys = list(keys)
    blocked = df.withColumn("_block", block)
    counts = blocked.groupBy(*keys, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(*order))
    return (blocked.withColumn("_local", local)
            .join(offsets, [*keys, "_block"], "inner")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_block", "_local", "_offset"))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    ordinal: str,
    columns: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Attach the previous row's ``columns`` (by ``ordinal`` within ``keys``) as ``prefix + column``."""
    keys = list(keys)
    prev = df.select(*keys, (F.col(ordinal) + 1).alias(ordinal), *[F.col(c).alias(prefix + c) for c in columns])
    return df.join(prev, [*keys, ordinal], "left")
