"""Writing tables: rebuilds, appends, upserts, delete-inserts and partition overwrites.

Rebuilds, appends and partition overwrites keep a table as a plain Parquet folder.
Upserts and delete-inserts, which read the table they replace, write its new rows
once and then switch the catalog to them (see :mod:`creditlake.sources.tables`); read such
tables with :func:`read_table`. Every check (null keys, schema changes,
conflicting rows) runs before anything is written, so a refused batch changes
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.latest import differing_latest, latest_row
from creditlake.sources import tables
from creditlake.sources.scan import SchemaMismatchError, check_schema
from creditlake.sources.tables import filesystem


class MergeError(ValueError):
    """A batch cannot be merged: null keys, conflicting rows or a schema change."""


@dataclass(frozen=True)
class Warehouse:
    """Output location: tables live in ``{root}/{prefix}_{env}/{table}``."""

    root: str
    prefix: str = "creditlake"
    env: str = "dev"

    @property
    def schema_path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.prefix}_{self.env}"

    def path(self, table: str) -> str:
        return f"{self.schema_path}/{table}"

    def in_env(self, env: str) -> Warehouse:
        return Warehouse(self.root, self.prefix, env)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the catalog has a table there, or ``path`` is a file or a folder with more than rows never switched to."""
    if tables.exists(spark, path):
        return True
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return False
    if not fs.getFileStatus(hpath).isDirectory():
        return True
    return any(f.getPath().getName() != "_rows" for f in fs.listStatus(hpath))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The present rows of a table written by any function of this module."""
    return tables.read(spark, path)


def _refuse_catalog(spark: SparkSession, path: str) -> None:
    """Files added to the folder of a table that the catalog places elsewhere would never be read."""
    if tables.exists(spark, path):
        raise ValueError(f"{path} is kept by switching its files; replace its rows through creditlake.sources.tables or by key")


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebuild a table from ``df``, replacing whatever it held; returns the written table."""
    _refuse_catalog(df.sparkSession, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str) -> DataFrame:
    """Add every row of ``df`` to the table at ``path`` (created when missing); no key matching."""
    spark = df.sparkSession
    _refuse_catalog(spark, path)
    if table_exists(spark, path):
        check_schema(spark.read.parquet(path).schema, df.schema, path)
    df.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def latest_by_key(batch: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``; exact repeats count once.

    Raises :class:`MergeError` for a null key or for differing rows sharing a
    key's latest ``order_by``. Runs as one map-side-combined aggregation, so a
    key holding a large share of the rows does not load one task.
    """
    cols = batch.columns
    checked = batch.groupBy(*keys).agg(*latest_row(cols, order_by)).select(
        F.col("latest.r").alias("r"),
        differing_latest().alias("conflict"),
        *[F.col(k).isNull().alias(f"_null_{k}") for k in keys],
    )
    problems = checked.agg(
        F.count_if(F.col("conflict")).alias("conflicts"),
        F.count_if(F.greatest(*[F.col(f"_null_{k}") for k in keys], F.lit(False))).alias("null_keys"),
    ).first()
    if problems["null_keys"]:
        raise MergeError(f"batch has null keys in {list(keys)}")
    if problems["conflicts"]:
        raise MergeError(f"{problems['conflicts']} keys have differing rows at their latest {order_by}")
    return checked.select("r.*")


def merge(batch: DataFrame, path: str, keys: Sequence[str], order_by: str) -> DataFrame:
    """Upsert ``batch`` into the table at ``path`` by ``keys``; the latest ``order_by`` wins.

    A missing target is created from the batch. Target rows whose key is in
    the batch are replaced by the batch's latest row for that key.
    """
    spark = batch.sparkSession
    latest = latest_by_key(batch, keys, order_by)
    if not table_exists(spark, path):
        return tables.replace(latest, path)
    target = read_table(spark, path)
    try:
        check_schema(target.schema, batch.schema, path)
    except SchemaMismatchError as err:
        raise MergeError(str(err)) from err
    kept = target.join(latest.select(*keys), list(keys), "left_anti").select(*target.columns)
    return tables.replace(kept.unionByName(latest.select(*target.columns)), path)


def delete_insert(batch: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Drop every target row whose key occurs in ``batch``, then add the whole batch."""
    spark = batch.sparkSession
    if not table_exists(spark, path):
        return tables.replace(batch, path)
    target = read_table(spark, path)
    check_schema(target.schema, batch.schema, path)
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, list(keys), "left_anti").select(*target.columns)
    return tables.replace(kept.unionByName(batch.select(*target.columns)), path)


def replace_keys(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Replace the target rows of every key in ``rows`` by ``rows`` (one row per key expected)."""
    spark = rows.sparkSession
    if not table_exists(spark, path):
        return tables.replace(rows, path)
    target = read_table(spark, path)
    kept = target.join(rows.select(*keys).distinct(), list(keys), "left_anti").select(*target.columns)
    return tables.replace(kept.unionByName(rows.select(*target.columns)), path)


def insert_overwrite(batch: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Replace only the partitions present in ``batch``; other partitions stay untouched."""
    spark = batch.sparkSession
    _refuse_catalog(spark, path)
    (batch.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))
    return spark.read.parquet(path)


def high_water_mark(target: DataFrame | None, column: str):
    """Greatest ``column`` of the target, or None when the target is missing or empty."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def changes_since(source: DataFrame, mark, column: str = "loaded_at", lookback=None) -> DataFrame:
    """Rows of ``source`` with ``column`` strictly after ``mark`` (minus ``lookback``).

    ``mark`` None selects every row. The bound is a literal, so the filter is
    pushed down to the Parquet scan.
    """
    if mark is None:
        return source
    bound: Column = F.lit(mark)
    if lookback is not None:
        bound = F.lit(mark - lookback)
    return source.filter(F.col(column) > bound)
