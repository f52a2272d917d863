"""What stops the nightly build, what a second run changes, and what a development copy gives away."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from creditlake.operators.quality import Check
from creditlake.plans import governance, nightly
from creditlake.plans.checks import NIGHTLY_START
from creditlake.session import side_by_side, warehouse_for
from creditlake.sources import sinks
from creditlake.sources.scan import SourceBook

MARTS = ("dim_loan", "dim_customer", "dim_branch", "fct_loan_payment", "fct_loan_daily_snapshot")


def state(spark, root, env):
    """The run summary's status and the marts that exist, by number of rows and content hash."""
    wh = warehouse_for(spark, root, env)
    marts = {}
    for name in MARTS:
        if sinks.table_exists(spark, wh.path(name)):
            table = sinks.read_table(spark, wh.path(name))
            marts[name] = tuple(table.agg(F.count("*"), F.sum(F.hash(*table.columns).cast("long"))).first())
    return sinks.read_table(spark, wh.path("run_summary")).first()["status"], marts


def test_a_stale_source_stops_the_build(spark, odd):
    out = nightly.nightly_risk_build(spark, odd, now=NIGHTLY_START + dt.timedelta(days=30), env="stale")
    assert out.isEmpty() and state(spark, odd, "stale") == ("stale_sources", {})


def test_a_failed_error_check_blocks_publication_and_reruns_change_nothing(spark, odd, monkeypatch):
    with monkeypatch.context() as m:
        m.setattr(nightly, "STANDARD_CHECKS", (Check("branches", "never_true", "error", "expression", predicate="false"),))
        assert nightly.nightly_risk_build(spark, odd, env="gated").isEmpty()
    assert state(spark, odd, "gated") == ("checks_failed", {})
    monkeypatch.setattr(nightly, "STANDARD_CHECKS", (Check("branches", "always_true", "error", "expression", predicate="true"),))
    nightly.nightly_risk_build(spark, odd, env="gated")
    first = state(spark, odd, "gated")
    nightly.nightly_risk_build(spark, odd, env="gated")
    assert first[0] == "published" and set(first[1]) == set(MARTS) and state(spark, odd, "gated") == first


def test_development_copy_joins_and_names_nobody(spark, odd):
    governance.dev_environment_copy(spark, odd, env="for_developers")
    source, wh = SourceBook(odd), warehouse_for(spark, odd, "for_developers")
    real = {t: source.read(spark, t) for t in ("customers", "customer_contacts", "loans", "loan_payments")}
    copy = {t: sinks.read_table(spark, wh.path(t)) for t in real}
    for table, rows in real.items():
        assert copy[table].columns == rows.columns and copy[table].count() == rows.count()
    for left, right, key in (("loans", "customers", "customer_id"), ("loan_payments", "loans", "loan_id"), ("customer_contacts", "customers", "customer_id")):
        assert copy[left].join(copy[right], key).count() == real[left].join(real[right], key).count()
        assert copy[left].join(real[right], key).isEmpty()
    contacts = copy["customer_contacts"]
    assert contacts.filter("notes is not null or date_of_birth is not null").isEmpty()
    for column in ("full_name", "email", "phone", "dni", "iban", "ip_address"):
        assert contacts.select(column).filter(f"length({column}) > 3").join(real["customer_contacts"].select(column), column).isEmpty(), column


def test_review_stores_how_many_values_were_sampled_and_none_of_them(spark, sf001):
    governance.classification_review(spark, sf001)
    stored = spark.read.parquet(warehouse_for(spark, sf001).path("value_scan_counts"))
    assert set(stored.columns) == {"column_name", "pii_type", "match_count", "non_null_count", "sampled_values"}
    sampled = governance.sample_distinct_values(spark, sf001).groupBy("column_name").count().collect()
    assert sampled and {tuple(r) for r in stored.select("column_name", "sampled_values").collect()} == {tuple(r) for r in sampled}


def test_nightly_build_stages_its_tables_at_the_same_time(spark, odd, monkeypatch):
    met, publish = threading.Barrier(3, timeout=60), nightly.publish_staged

    def publish_once_all_have_started(*args):
        met.wait()
        return publish(*args)

    monkeypatch.setattr(nightly, "publish_staged", publish_once_all_have_started)
    nightly.nightly_risk_build(spark, odd, env="together")
    assert not met.broken


def test_an_error_in_one_of_several_jobs_is_raised_after_all_have_ended(spark):
    ended = []

    def fails():
        raise ValueError("made to fail")

    with pytest.raises(ValueError, match="made to fail"):
        side_by_side(spark, fails, lambda: ended.append(spark.range(3).count()))
    assert ended == [3]
