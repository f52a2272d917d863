"""Tables switched to new files, whole or by part: what a write leaves alone, and what a crash leaves readable."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from creditlake.sources import sinks, tables


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def files(spark, path, part):
    return set(tables.read(spark, path, [part]).inputFiles())


def stopped(*_):
    raise OSError("stopped")


def test_other_parts_keep_their_files(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.replace(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "p string, v int"), path, F.col("p"))
    a, c = files(spark, path, "a"), files(spark, path, "c")
    # The new rows come from the table itself; part b becomes empty.
    tables.replace(tables.read(spark, path, ["a"]).withColumn("v", F.col("v") + 10), path, F.col("p"), ["a", "b"])
    assert files(spark, path, "c") == c and not files(spark, path, "a") & a
    assert rows_of(sinks.read_table(spark, path)) == [("a", 11), ("c", 3)]
    with pytest.raises(ValueError):
        tables.replace(spark.createDataFrame([("c", 9)], "p string, v int"), path, F.col("p"), ["a"])
    assert rows_of(sinks.read_table(spark, path)) == [("a", 11), ("c", 3)]
    assert len(tables.superseded(spark, path)) == 1  # the refused rows; c still uses the first folder
    tables.replace(spark.createDataFrame([], "p string, v int"), path, F.col("p"))
    assert sinks.table_exists(spark, path) and rows_of(sinks.read_table(spark, path)) == []
    assert len(tables.superseded(spark, path)) == 4


def test_a_crash_before_the_switch_leaves_the_old_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "it's a t")
    schema = "k string, v int, at timestamp"
    monday, tuesday = dt.datetime(2025, 6, 2), dt.datetime(2025, 6, 3)
    with monkeypatch.context() as m:
        m.setattr(tables, "switch", stopped)
        with pytest.raises(OSError):
            sinks.merge(spark.createDataFrame([("a", 1, monday)], schema), path, ["k"], "at")
        assert not sinks.table_exists(spark, path)
    sinks.merge(spark.createDataFrame([("a", 1, monday), ("b", 1, monday)], schema), path, ["k"], "at")
    change = spark.createDataFrame([("a", 2, tuesday)], schema)
    with monkeypatch.context() as m:
        m.setattr(tables, "switch", stopped)
        with pytest.raises(OSError):
            sinks.merge(change, path, ["k"], "at")
        assert rows_of(sinks.read_table(spark, path).select("k", "v")) == [("a", 1), ("b", 1)]
    assert rows_of(sinks.merge(change, path, ["k"], "at").select("k", "v")) == [("a", 2), ("b", 1)]
    for write in (lambda: sinks.append(change, path), lambda: sinks.materialize(change, path)):
        with pytest.raises(ValueError):
            write()


def table(spark, schema, *rows):
    """Rows given by some of their columns; the others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
