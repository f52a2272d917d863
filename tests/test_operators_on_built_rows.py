"""Operators on small rows built here, checked against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditlake.functions import buckets, masking
from creditlake.operators import diff, privacy
from creditlake.plans import governance
from creditlake.sources import sinks


def test_delinquency_bucket_boundaries(spark):
    days = [None, -3, 0, 1, 30, 31, 60, 61, 90, 91, 4000]
    want = ["current", "current", "current", "1_30", "1_30", "31_60", "31_60", "61_90", "61_90", "over_90",
            "over_90"]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, d int")
    got = [r[0] for r in df.orderBy("i").select(buckets.delinquency_bucket(F.col("d"))).collect()]
    assert got == want


def test_sample_distinct_values_takes_every_value_when_few_and_exactly_the_limit_when_many(spark):
    few = ["a", "a", "", None, "B", "b ", "b"]
    many = [f"note {i}" for i in range(250)] * 2 + [None]
    rows = [(few[i % len(few)] if i < len(few) else None, many[i]) for i in range(len(many))]
    df = spark.createDataFrame(rows, "few string, many string")
    got = privacy.sample_distinct_values(df, ["few", "many"], limit=100).collect()
    by_column: dict[str, list[str]] = {}
    for r in got:
        by_column.setdefault(r["column_name"], []).append(r["value"])
    assert sorted(by_column["few"]) == sorted({v for v in few if v is not None})
    assert len(by_column["many"]) == 100
    assert len(set(by_column["many"])) == 100
    assert set(by_column["many"]) <= set(many)


def test_sample_distinct_values_is_refused_on_production(spark):
    df = spark.createDataFrame([("x",)], "notes string")
    with pytest.raises(privacy.SamplingRefused):
        privacy.sample_distinct_values(df, ["notes"], env="prod")


def test_sample_distinct_values_job_returns_min_of_limit_and_distinct_notes(spark, sf001):
    got = governance.sample_distinct_values(spark, sf001)
    notes = spark.read.parquet(f"{sf001}/customer_contacts.parquet").select("notes")
    distinct = notes.filter(F.col("notes").isNotNull()).distinct().count()
    rows = got.collect()
    assert {r["column_name"] for r in rows} == {"notes"}
    assert len(rows) == min(100, distinct) == len({r["value"] for r in rows})
    sampled = spark.createDataFrame([(r["value"],) for r in rows], "notes string")
    assert sampled.join(notes, "notes", "left_anti").count() == 0


def _python_latest(rows):
    best: dict[str, tuple] = {}
    for r in rows:
        if r[0] not in best or r[1] > best[r[0]][1]:
            best[r[0]] = r
    return sorted(best.values())


def test_latest_by_key_matches_a_python_scan_with_exact_repeats(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(400):
        key = f"k{rng.randrange(60)}"
        rows.append((key, base + dt.timedelta(minutes=i), rng.randrange(1000)))
    rows += rows[:50]
    df = spark.createDataFrame(rows, "k string, loaded_at timestamp, v int")
    got = sorted(tuple(r) for r in sinks.latest_by_key(df, ["k"], "loaded_at").collect())
    assert got == _python_latest(rows)


def test_latest_by_key_refuses_null_keys_and_conflicting_latest_rows(spark):
    at = dt.datetime(2025, 1, 1)
    nulls = spark.createDataFrame([(None, at, 1)], "k string, loaded_at timestamp, v int")
    with pytest.raises(sinks.MergeError):
        sinks.latest_by_key(nulls, ["k"], "loaded_at")
    clash = spark.createDataFrame([("a", at, 1), ("a", at, 2)], "k string, loaded_at timestamp, v int")
    with pytest.raises(sinks.MergeError):
        sinks.latest_by_key(clash, ["k"], "loaded_at")


def test_merge_creates_the_target_is_idempotent_and_refuses_a_schema_change(spark):
    path = f"{tempfile.mkdtemp(prefix='merge-', dir='/tmp')}/target"
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    first = spark.createDataFrame([("a", t0, 1), ("b", t0, 2)], "k string, loaded_at timestamp, v int")
    sinks.merge(first, path, ["k"], "loaded_at")
    batch = spark.createDataFrame([("b", t1, 20), ("c", t1, 30), ("c", t1, 30)], "k string, loaded_at timestamp, v int")
    once = sorted(tuple(r) for r in sinks.merge(batch, path, ["k"], "loaded_at").collect())
    twice = sorted(tuple(r) for r in sinks.merge(batch, path, ["k"], "loaded_at").collect())
    assert once == twice == [("a", t0, 1), ("b", t1, 20), ("c", t1, 30)]
    wider = spark.createDataFrame([("d", t1, 4, "x")], "k string, loaded_at timestamp, v int, extra string")
    with pytest.raises(sinks.MergeError):
        sinks.merge(wider, path, ["k"], "loaded_at")
    assert sorted(tuple(r) for r in sinks.read_table(spark, path).collect()) == once


def _python_diff(old, new):
    o, n = {r[0]: r[1:] for r in old}, {r[0]: r[1:] for r in new}
    names = ["a", "b"]
    out = set()
    for k in o.keys() | n.keys():
        if k not in n:
            out.add((k, "removed", ()))
        elif k not in o:
            out.add((k, "added", ()))
        else:
            changed = tuple(sorted(c for c, x, y in zip(names, o[k], n[k]) if x != y))
            if changed:
                out.add((k, "modified", changed))
    return out


def test_compare_changes_matches_a_python_diff_with_nulls(spark):
    rng = random.Random(11)

    def pick():
        return rng.choice([None, 0, 1, 2])

    old = [(k, pick(), rng.choice([None, "x", "y"])) for k in range(0, 80)]
    new = [(k, pick(), rng.choice([None, "x", "y"])) for k in range(20, 100)]
    schema = "id int, a int, b string"
    got = diff.compare_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["id"])
    assert {(r["id"], r["change"], tuple(r["changed_columns"])) for r in got.collect()} == _python_diff(old, new)


def test_quasi_identifier_risk_counts_null_as_a_value(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["f", "m", None]), rng.choice(["es", "pt", None]), rng.choice([1980, 1990, None]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "gender string, nationality string, birth_year int")
    got = {(r[0], r[1], r[2]): r[3] for r in privacy.quasi_identifier_risk(df, list(df.columns), k=30).collect()}
    assert got == {combo: n for combo, n in Counter(rows).items() if n < 30}


def test_masks_keep_only_what_their_type_allows_and_null_stays_null(spark):
    # Contact details made up for the test.
    df = spark.createDataFrame(
        [("ana.perez@example.com", "+34 612 345 678", "ES91 2100 0418 4502 0005 1332", "12345678Z",
          "  Ana  María Pérez ", "Calle Mayor 5, Madrid"),
         (None, "123", None, None, None, "Calle 7"),
         ],
        "email string, phone string, iban string, dni string, full_name string, home_address string")
    out = masking.apply_masking(df, {"email": "email", "phone": "phone", "iban": "financial",
                                     "dni": "national_id", "full_name": "name", "home_address": "address"})
    first, second = out.collect()
    assert first["email"] == hashlib.sha256(b"ana.perez@example.com").hexdigest()
    assert first["phone"] == "****5678"
    assert first["iban"] == "****1332"
    assert first["dni"] == masking.HIDDEN
    assert first["full_name"] == "A M P"
    assert first["home_address"] == "Madrid"
    assert second["email"] is None and second["iban"] is None and second["dni"] is None
    assert second["phone"] == masking.HIDDEN
    assert second["full_name"] is None
    assert second["home_address"] == masking.HIDDEN
    assert out.schema["email"].metadata["mask_applied"] is True


def test_column_sensitivity_judgment_follows_its_word_and_grain_rules(spark, sf001):
    got = governance.column_sensitivity_judgment(spark, sf001).collect()
    catalog_rows = {(r["env"], r["table_name"], r["column_name"]): r for r in
                    spark.read.parquet(os.path.join(sf001, "column_catalog.parquet"))
                    .filter(F.col("captured_on") == F.lit(governance.OBSERVED_ON)).collect()}
    keys = [(r["env"], r["table_name"], r["column_name"]) for r in got]
    assert len(keys) == len(set(keys))
    for r in got:
        source = catalog_rows[(r["env"], r["table_name"], r["column_name"])]
        spaced = "".join(f" {ch}" if ch.isupper() and before.islower() else ch for before, ch in
                         zip(" " + r["column_name"], r["column_name"], strict=False))
        words = set("".join(ch if ch.isalnum() else " " for ch in f"{spaced} {source['description'] or ''}".lower()).split())
        if words & set(governance.PERSONAL_WORDS):
            want = "pii"
        elif words & set(governance.CONFIDENTIAL_WORDS):
            want = "confidential"
        elif words & set(governance.FREE_TEXT_WORDS) and source["data_type"] == "string":
            want = "confidential"
        elif source["is_aggregate"]:
            want = "public"
        else:
            want = "internal"
        assert r["proposed_classification"] == want, r
