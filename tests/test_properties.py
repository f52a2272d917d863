"""Laws the writers and marts must keep: idempotent writes, untouched partitions, sums and partitions of rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlake.plans import risk
from creditlake.sources import sinks

SCHEMA = "k string, day date, v int"
DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3)]
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(DAYS), st.integers(0, 9)),
                max_size=12)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@SLOW
@given(target=ROWS, batch=ROWS)
def test_delete_insert_is_idempotent_and_replaces_every_batch_key(spark, target, batch):
    path = f"{tempfile.mkdtemp(prefix='delete-insert-', dir='/tmp')}/t"
    sinks.materialize(spark.createDataFrame(target, SCHEMA), path)
    once = _rows(sinks.delete_insert(spark.createDataFrame(batch, SCHEMA), path, ["k"]))
    twice = _rows(sinks.delete_insert(spark.createDataFrame(batch, SCHEMA), path, ["k"]))
    keys = {r[0] for r in batch}
    assert once == twice == sorted([r for r in target if r[0] not in keys] + batch)


@SLOW
@given(target=ROWS, batch=ROWS)
def test_insert_overwrite_replaces_only_the_batch_partitions(spark, target, batch):
    path = f"{tempfile.mkdtemp(prefix='overwrite-', dir='/tmp')}/t"
    if target:
        sinks.insert_overwrite(spark.createDataFrame(target, SCHEMA), path, ["day"])
    if not batch and not target:
        return
    df = spark.createDataFrame(batch, SCHEMA)
    sinks.insert_overwrite(df, path, ["day"])
    once = _rows(spark.read.parquet(path).select("k", "day", "v"))
    sinks.insert_overwrite(df, path, ["day"])
    twice = _rows(spark.read.parquet(path).select("k", "day", "v"))
    days = {r[1] for r in batch}
    assert once == twice == sorted([r for r in target if r[1] not in days] + batch)


def test_bucket_and_segment_balances_add_up_to_the_total(spark, sf001):
    snap = risk.fct_loan_daily_snapshot(spark, sf001)
    total = snap.agg(F.sum("outstanding_balance")).first()[0]
    by_bucket = snap.groupBy("delinquency_bucket").agg(F.sum("outstanding_balance").alias("b"))
    assert by_bucket.agg(F.sum("b")).first()[0] == total
    npl = risk.npl_ratio(spark, sf001)
    overall = npl.filter("dimension = 'all'").first()["active_balance"]
    for dimension in ("segment", "product_type", "branch_id"):
        # A NULL dimension value is a group of its own, so the groups of each dimension cover every loan.
        part = npl.filter(F.col("dimension") == dimension).agg(F.sum("active_balance")).first()[0]
        assert part == overall == total


def test_kept_and_orphan_loans_partition_the_staged_loans(spark, sf001):
    staged = risk.staging_loans(spark, sf001).select("loan_id")
    kept = risk.exclude_orphans(spark, sf001).select("loan_id")
    orphans = (risk.orphan_records(spark, sf001).filter(F.col("record_type") == "loan_without_customer")
               .select(F.col("record_id").alias("loan_id")))
    assert kept.join(orphans, "loan_id", "inner").count() == 0
    assert _rows(kept.unionByName(orphans)) == _rows(staged)
