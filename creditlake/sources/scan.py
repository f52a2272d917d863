"""Reading sources: configured locations and declared-schema scans.

A source table lives at ``{database}/{schema}/{table}``. The schema defaults to
``{prefix}_{source}``; production may read from another database or prefix,
and a single source may be moved elsewhere. An empty override falls back to
the default, so a half-filled configuration never points at nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.sources.schemas import SOURCES


class SchemaMismatchError(ValueError):
    """A stored table's columns or types differ from its declaration."""


@dataclass(frozen=True)
class SourceLocation:
    """Where one source (or production as a whole) reads from; empty means default."""

    database: str = ""
    schema: str = ""
    schema_prefix: str = ""


@dataclass(frozen=True)
class SourceConfig:
    """Source locations for every environment.

    ``overrides`` maps a source name to its own location; ``production`` replaces
    the default database and schema prefix when the environment is ``prod``.
    """

    source_database: str
    source_schema_prefix: str = ""
    overrides: Mapping[str, SourceLocation] = field(default_factory=dict)
    production: SourceLocation = SourceLocation()
    table_suffix: str = ".parquet"

    def location(self, source: str, table: str, env: str = "dev") -> str:
        database = self.source_database
        prefix = self.source_schema_prefix
        if env == "prod":
            database = self.production.database or database
            prefix = self.production.schema_prefix or prefix
        schema = f"{prefix}_{source}" if prefix else ""
        own = self.overrides.get(source)
        if own is not None:
            database = own.database or database
            schema = own.schema or schema
        parts = [p.rstrip("/") for p in (database, schema) if p]
        return "/".join(parts + [f"{table}{self.table_suffix}"])


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    return stored.simpleString() == declared.simpleString()


def check_schema(stored: T.StructType, declared: T.StructType, what: str = "table") -> None:
    """Raise :class:`SchemaMismatchError` unless names and types match exactly."""
    have = {f.name: f.dataType for f in stored.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    retyped = sorted(
        f"{n}: {have[n].simpleString()} != {want[n].simpleString()}"
        for n in set(have) & set(want)
        if not _same_type(have[n], want[n])
    )
    if missing or extra or retyped:
        raise SchemaMismatchError(
            f"{what} does not match its declared schema: missing={missing} extra={extra} retyped={retyped}"
        )


def _columns_in_footer(file: str) -> str:
    """Names and types in a Parquet file's footer; a file that Arrow can't open is told apart from all others."""
    try:
        system, path = pa.fs.FileSystem.from_uri(file)
        return str(sorted((f.name, str(f.type)) for f in pa.parquet.read_schema(path, filesystem=system)))
    except (OSError, ValueError, NotImplementedError):
        return f"left to Spark: {file}"


def stored_schemas(spark: SparkSession, path: str) -> list[tuple[T.StructType, list[str]]]:
    """The different schemas among a table's files, each with its files.

    All footers are read in one job, spread over the tasks. Spark then reads one file of each kind, so the number of
    jobs depends on how many schemas there are, not on how many files.
    """
    whole = spark.read.parquet(path)
    files = whole.inputFiles()
    if len(files) < 2:
        return [(whole.schema, files)]

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [_columns_in_footer(file) for file in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(columns, pa.string())], ["file", "columns"])

    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(min(len(files), spark.sparkContext.defaultParallelism))
    alike = defaultdict(list)
    # The answer has as many rows as the file list just made.
    for row in sorted(listed.mapInArrow(footers, "file string, columns string").collect()):
        alike[row["columns"]].append(unquote(row["file"]))  # listed as URLs, but read by their names
    return [(spark.read.parquet(some[0]).schema, some) for some in alike.values()]


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read a Parquet table with its declared schema, refusing a table with a file whose columns or types differ.

    Every file's footer is inspected up front, since one retyped file would else be read as nulls or converted.
    Rows are read lazily with the declared schema, so filters and column pruning still reach the scan.
    """
    for stored, _ in stored_schemas(spark, path):
        check_schema(stored, schema, what or path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_as_stored(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a Parquet table with the columns of all its files; a column whose type differs among them is a string."""
    found = stored_schemas(spark, path)
    if len(found) == 1:
        return spark.read.parquet(path)
    types = defaultdict(set)
    for schema, _ in found:
        for column in schema:
            types[column.name].add(column.dataType)
    mixed = {name for name, kinds in types.items() if len(kinds) > 1}
    alike = [spark.read.schema(schema).parquet(*files).withColumns({c: F.col(f"`{c}`").cast("string") for c in mixed & set(schema.fieldNames())})
             for schema, files in found]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), alike)


@dataclass(frozen=True)
class SourceBook:
    """A folder holding one Parquet table per source, ``{root}/{table}.parquet``."""

    root: str
    suffix: str = ".parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}{self.suffix}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_declared(spark, self.path(table), SOURCES[table], table)


def source_scan(spark: SparkSession, config: SourceConfig, source: str, table: str, env: str = "dev") -> DataFrame:
    """Read ``table`` of ``source`` from its configured location with its declared schema."""
    return read_declared(spark, config.location(source, table, env), SOURCES[table], f"{source}.{table}")
