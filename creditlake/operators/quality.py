"""Data-quality checks, contracts and source freshness.

Row checks return their violations, so an empty result passes. The suite
evaluates every row check of a table in one aggregation (``count_if`` per
check) and the key and relationship checks with one aggregation or anti-join
each, then stacks one result row per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.sources.scan import check_schema

#: Governance tiers, weakest first; a check runs when its tier is at or below the requested one.
TIERS = ("basic", "standard", "governed", "enterprise")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL key values occurring in more than one row, with their row count."""
    keys = list(keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (df.filter(present).groupBy(*keys).agg(F.count("*").alias("row_count"))
            .filter(F.col("row_count") > 1))


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign keys with no parent, with the number of child rows carrying each.

    The child is aggregated per key first, so the anti-join sees one row per
    distinct key however skewed the child is.
    """
    counts = child.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count("*").alias("row_count"))
    parents = parent.select(F.col(pk).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
    return counts.join(parents, fk, "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count")))


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where a custom rule is false or NULL."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


@dataclass(frozen=True)
class Check:
    """One declared test: ``kind`` is not_null, unique, relationships, accepted_values or expression.

    An expression check's ``predicate`` is a SQL boolean expression over the table's columns.
    """

    table: str
    name: str
    severity: str
    kind: str
    column: str | None = None
    values: tuple[str, ...] = ()
    predicate: str | None = None
    parent: str | None = None
    parent_key: str | None = None
    tier: str = "basic"


def _row_condition(check: Check) -> Column:
    if check.kind == "not_null":
        return F.col(check.column).isNull()
    if check.kind == "accepted_values":
        return F.col(check.column).isNotNull() & ~F.col(check.column).isin(*check.values)
    if check.kind == "expression":
        return ~F.coalesce(F.expr(check.predicate), F.lit(False))
    raise ValueError(check.kind)


def check_suite(tables: Mapping[str, DataFrame], checks: Sequence[Check], tier: str = "standard") -> DataFrame:
    """One result row per check: failures, status and whether the suite blocks.

    Checks of a higher tier than ``tier`` are skipped silently. ``failures``
    counts offending rows, or for ``unique`` the values occurring twice or more.
    ``error`` failures block (status ``fail``); ``warn`` ones do not.
    """
    level = TIERS.index(tier)
    active = [c for c in checks if TIERS.index(c.tier) <= level]
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in active:
        by_table.setdefault(c.table, []).append(c)
    for table, cs in by_table.items():
        df = tables[table]
        row_checks = [c for c in cs if c.kind in ("not_null", "accepted_values", "expression")]
        if row_checks:
            counted = df.agg(*[F.count_if(_row_condition(c)).alias(f"c{i}") for i, c in enumerate(row_checks)])
            stack = ", ".join(f"'{c.name}', '{c.severity}', c{i}" for i, c in enumerate(row_checks))
            parts.append(counted.selectExpr(
                f"stack({len(row_checks)}, {stack}) as (check_name, severity, failures)")
                .withColumn("table_name", F.lit(table)))
        for c in cs:
            if c.kind == "unique":
                failures = check_unique(df, [c.column]).agg(F.count("*").alias("failures"))
            elif c.kind == "relationships":
                failures = check_relationships(df, c.column, tables[c.parent], c.parent_key).agg(
                    F.coalesce(F.sum("row_count"), F.lit(0)).alias("failures"))
            else:
                continue
            parts.append(failures.select(F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"),
                                         "failures", F.lit(table).alias("table_name")))
    if not parts:
        schema = "table_name string, check_name string, severity string, failures bigint, status string, " \
                 "blocking boolean"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == "error", F.lit("fail")).otherwise(F.lit("warn")))
    return (out.select("table_name", "check_name", "severity", F.col("failures").cast("bigint"))
            .withColumn("status", status)
            .withColumn("blocking", F.max(F.col("status") == "fail").over(Window.partitionBy())))


def source_freshness(
    sources: Mapping[str, DataFrame],
    now: dt.datetime,
    warn_after_hours: float = 24.0,
    error_after_hours: float = 48.0,
    column: str = "loaded_at",
) -> DataFrame:
    """Age of the newest load per source; ``error`` when empty or older than the error bound."""
    parts = []
    for name, df in sources.items():
        parts.append(df.agg(F.max(column).alias("newest_loaded_at")).select(
            F.lit(name).alias("source_name"), "newest_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.unix_micros(F.lit(now)) - F.unix_micros(F.col("newest_loaded_at"))) / F.lit(3_600_000_000.0)
    status = (F.when(F.col("newest_loaded_at").isNull() | (F.col("age_hours") > error_after_hours), F.lit("error"))
              .when(F.col("age_hours") > warn_after_hours, F.lit("warn")).otherwise(F.lit("pass")))
    return out.withColumn("age_hours", age.cast("double")).withColumn("status", status)


@dataclass(frozen=True)
class Contract:
    """Declared columns and types of a table, its required columns and its key."""

    table: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()


def contract_enforce(df: DataFrame, contract: Contract) -> DataFrame:
    """One row: whether the schema matches exactly (nothing is cast) and rows breaking it.

    ``null_required_rows`` counts rows with a NULL in any required column;
    ``duplicate_key_rows`` counts rows whose (non-NULL) key occurs more than once. Both
    are counted whatever the types, and NULL if a column they need is missing.
    """
    try:
        check_schema(df.schema, contract.schema, contract.table)
        matches = True
    except ValueError:
        matches = False
    absent = {*contract.required, *contract.key} - set(df.columns)
    if absent:
        return df.sparkSession.createDataFrame(
            [(contract.table, False, None, None, False)],
            "table_name string, schema_matches boolean, null_required_rows bigint, duplicate_key_rows bigint, "
            "accepted boolean")
    any_null = F.lit(False)
    for c in contract.required:
        any_null = any_null | F.col(c).isNull()
    key = list(contract.key)
    if key:
        present = F.lit(True)
        for k in key:
            present = present & F.col(k).isNotNull()
        per_key = df.groupBy(*key).agg(F.count("*").alias("n"), F.count_if(any_null).alias("nn"),
                                       F.max(present).alias("has_key"))
        counts = per_key.agg(
            F.coalesce(F.sum("nn"), F.lit(0)).cast("bigint").alias("null_required_rows"),
            F.coalesce(F.sum(F.when(F.col("has_key") & (F.col("n") > 1), F.col("n"))), F.lit(0))
            .cast("bigint").alias("duplicate_key_rows"))
    else:
        counts = df.agg(F.count_if(any_null).cast("bigint").alias("null_required_rows"),
                        F.lit(0).cast("bigint").alias("duplicate_key_rows"))
    return counts.select(
        F.lit(contract.table).alias("table_name"), F.lit(matches).alias("schema_matches"),
        "null_required_rows", "duplicate_key_rows",
        (F.lit(matches) & (F.col("null_required_rows") == 0) & (F.col("duplicate_key_rows") == 0)).alias("accepted"))
