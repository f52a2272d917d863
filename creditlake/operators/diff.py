"""Table diffs: rows added, removed or modified between two builds of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_changes(old: DataFrame, new: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keyed diff of two builds: one row per key whose rows differ.

    ``change`` is ``added``, ``removed`` or ``modified``; ``changed_columns``
    lists, sorted, the non-key columns whose values differ (two NULLs are
    equal), empty for added and removed keys. With no keys the builds are
    compared as multisets and the differing rows are returned with ``change``.
    """
    if not keys:
        removed = old.exceptAll(new).withColumn("change", F.lit("removed"))
        added = new.exceptAll(old).withColumn("change", F.lit("added"))
        return removed.unionByName(added)
    keys = list(keys)
    values = [c for c in old.columns if c not in keys]
    o = old.select(*keys, F.struct(*values).alias("o"))
    n = new.select(*keys, F.struct(*values).alias("n"))
    joined = o.join(n, keys, "full_outer")
    differs = F.array_sort(F.filter(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in values]),
        lambda x: x.isNotNull()))
    change = (F.when(F.col("o").isNull(), F.lit("added"))
              .when(F.col("n").isNull(), F.lit("removed"))
              .otherwise(F.lit("modified")))
    empty = F.array().cast("array<string>")
    return (joined.select(*keys, change.alias("change"),
                          F.when(F.col("o").isNull() | F.col("n").isNull(), empty).otherwise(differs)
                          .alias("changed_columns"))
            .filter((F.col("change") != "modified") | (F.size("changed_columns") > 0)))
