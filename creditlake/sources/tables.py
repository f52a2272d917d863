"""Catalog tables whose rows are replaced by switching to new files, whole or by partition.

New rows are written to a folder of their own first. ``ALTER TABLE ... SET LOCATION`` then
points the table, or one of its partitions, to that folder, so that a job that stops before the switch
leaves the old rows in place, and partitions that a write doesn't touch keep their files. Readers that
started before the switch can finish, as superseded files stay; :func:`superseded` lists them for the owner to remove.

A table is known by its home folder and registered under a name made from it. Use a session with a metastore,
so that the catalog outlasts the session. One writer per table at a time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Partition column of tables kept in parts; readers don't see it.
PART = "table_part"


@dataclass(frozen=True)
class NewRows:
    """Rows that are written but not yet part of their table."""

    path: str
    schema: StructType
    folder: str
    #: Folder of each part that got rows, and which parts they replace (None: all); without parts, both are None.
    written: Mapping[str, str] | None = None
    replaced: frozenset[str] | None = None


def filesystem(spark: SparkSession, path: str):
    """Hadoop file system and path object of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_name(path: str) -> str:
    """Catalog name of the table at home in ``path``: its folder's name and a digest of the whole path."""
    home = path.rstrip("/")
    return f"{re.sub('[^a-z0-9_]', '_', home.rsplit('/', 1)[-1].lower())}_{hashlib.sha1(home.encode()).hexdigest()[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """True when the catalog knows a table at home in ``path``."""
    return spark.catalog.tableExists(table_name(path))


def read(spark: SparkSession, path: str, parts: Collection[str] | None = None) -> DataFrame:
    """The table's rows, or those of some parts; a plain Parquet folder is read as it is."""
    if not exists(spark, path):
        return spark.read.parquet(path)
    table = spark.table(table_name(path))
    return (table if parts is None else table.filter(F.col(PART).isin(list(parts)))).drop(PART)


def parts_holding(spark: SparkSession, path: str, *keys: DataFrame) -> set[str]:
    """Names of the parts with a row that has the key of a row of any of ``keys``, each a table of key columns only."""
    rows = spark.table(table_name(path))
    found = [rows.join(k, k.columns, "left_semi").select(PART) for k in keys]
    return {row[0] for row in reduce(DataFrame.unionByName, found).distinct().collect()}


def upsert(spark: SparkSession, path: str, gone: Sequence[DataFrame], added: DataFrame, part: Column, open_parts: Collection[str]) -> DataFrame:
    """Drop the rows with a key of any of ``gone``, then add ``added``; returns the table.

    Only the parts that hold a dropped row and ``open_parts``, to which ``part`` gives the new rows, are written again.
    Rows that stay keep their part.
    """
    parts = parts_holding(spark, path, *gone) | set(open_parts)
    stay = spark.table(table_name(path)).filter(F.col(PART).isin(*parts))
    for keys in gone:
        stay = stay.join(keys, keys.columns, "left_anti")
    rows = stay.select(*added.columns, PART).unionByName(added.withColumn(PART, part))
    return replace(rows, path, F.col(PART), parts)


def write_aside(rows: DataFrame, path: str, part: Column | None = None, parts: Collection[str] | None = None) -> NewRows:
    """Write ``rows`` for the table, or for ``parts`` of it, without changing it yet.

    ``part`` names the part of each row (a string that can stand in a folder name). A part in ``parts`` without
    rows becomes empty; rows of other parts are refused. ``rows`` may come from the table itself.
    """
    folder = f"{path.rstrip('/')}/_rows/{uuid.uuid4().hex}"
    if part is None:
        rows.write.parquet(folder)
        return NewRows(path, rows.schema, folder)
    # Rebalancing gives each part few files, and several to a part that holds very many rows.
    rows.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
    fs, hpath = filesystem(rows.sparkSession, folder)
    names = [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()]
    written = {n.removeprefix(f"{PART}="): f"{folder}/{n}" for n in names}
    if parts is not None and (strange := set(written) - set(parts)):
        raise ValueError(f"rows belong to parts that are not replaced: {sorted(strange)}")
    return NewRows(path, rows.schema, folder, written, None if parts is None else frozenset(parts))


def write_apart(rows: DataFrame, table: Column, paths: Mapping[str, str]) -> dict[str, NewRows]:
    """Write ``rows`` for several tables in one pass; ``table`` names each row's and ``paths`` tells where each is at home."""
    folder = f"{next(iter(paths.values())).rstrip('/')}/_rows/{uuid.uuid4().hex}"
    rows.withColumn(PART, table).write.partitionBy(PART).parquet(folder)
    written = {name: NewRows(path, rows.schema, f"{folder}/{PART}={name}") for name, path in paths.items()}
    for new in written.values():  # a table that got no row is an empty folder
        fs, hpath = filesystem(rows.sparkSession, new.folder)
        fs.mkdirs(hpath)
    return written


def switch(spark: SparkSession, new: NewRows) -> DataFrame:
    """Make rows written aside part of their table, which is created when missing; returns the table."""
    name = table_name(new.path)
    if exists(spark, new.path) and new.replaced is None:
        stored = [(f.name, f.dataType) for f in read(spark, new.path).schema]
        if stored != [(f.name, f.dataType) for f in new.schema]:
            spark.sql(f"DROP TABLE {name}")  # the files stay
    if not exists(spark, new.path):
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in new.schema]
        keyed = "" if new.written is None else f"PARTITIONED BY ({PART})"
        spark.sql(f"CREATE TABLE {name} ({', '.join(columns + [f'{PART} string'] * bool(keyed))}) USING parquet {keyed} LOCATION {_quoted(new.folder)}")
    elif new.written is None:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(new.folder)}")
    if new.written is not None:
        _switch_parts(spark, name, new)
    return read(spark, new.path)


def _switch_parts(spark: SparkSession, name: str, new: NewRows) -> None:
    present = {row[0].removeprefix(f"{PART}=") for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    place = lambda part: f"PARTITION ({PART} = {_quoted(part)})"
    if added := sorted(set(new.written) - present):
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(f'{place(p)} LOCATION {_quoted(new.written[p])}' for p in added)}")
    for part in sorted(set(new.written) & present):
        spark.sql(f"ALTER TABLE {name} {place(part)} SET LOCATION {_quoted(new.written[part])}")
    if emptied := sorted((present if new.replaced is None else present & new.replaced) - set(new.written)):
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(map(place, emptied))}")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace(rows: DataFrame, path: str, part: Column | None = None, parts: Collection[str] | None = None) -> DataFrame:
    """Write ``rows`` aside and switch to them at once (see :func:`write_aside`); returns the table."""
    return switch(rows.sparkSession, write_aside(rows, path, part, parts))


def notes(spark: SparkSession, path: str) -> dict[str, str]:
    """What jobs noted about the table, such as how far it is loaded; empty for a missing table."""
    if not exists(spark, path):
        return {}
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table_name(path)}").collect()}


def note(spark: SparkSession, path: str, **facts: str) -> None:
    """Store facts about the table with it, all in one step."""
    pairs = ", ".join(f"{_quoted(k)} = {_quoted(v)}" for k, v in facts.items())
    spark.sql(f"ALTER TABLE {table_name(path)} SET TBLPROPERTIES ({pairs})")


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders with rows that no part of the table uses any more, or that were never switched to."""
    fs, rows = filesystem(spark, f"{path.rstrip('/')}/_rows")
    if not fs.exists(rows):
        return []
    used = {f.rsplit("/", 1)[0].split("/_rows/")[-1].split("/")[0] for f in read(spark, path).inputFiles()}
    return sorted(f.getPath().toString() for f in fs.listStatus(rows) if f.getPath().getName() not in used)


def month_part(date: str) -> Column:
    """Part name of a row by the month of a date column; rows without a date share one part."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("undated"))


def day_part(time: str) -> Column:
    """Part name of a row by the day of a date or timestamp column; rows without one share one part."""
    return F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit("undated"))
