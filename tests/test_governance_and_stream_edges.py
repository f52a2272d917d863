"""Long and circular lineage, invalid payloads, drifted files and very late events."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from creditlake.operators import catalog, monitoring, quality
from creditlake.plans.checks import LOANS_CONTRACT
from creditlake.sources.scan import SchemaMismatchError, read_as_stored, read_declared
from creditlake.sources.schemas import RUN_EVENTS, TEST_RESULTS
from creditlake.sources.sinks import read_table
from creditlake.streaming import events as streams

DAY = dt.date(2025, 6, 30)


def test_labels_travel_along_long_chains_and_circles(spark):
    chain = [("prod", DAY, f"t{i}", "c", f"t{i - 1}" if i else None, "c" if i else None, "pii" if i == 0 else None) for i in range(200)]
    circle = [("prod", DAY, f"r{i}", "c", f"r{(i + 1) % 5}", "c", "confidential" if i == 3 else "internal") for i in range(5)]
    rows = spark.createDataFrame([*chain, *circle, ("prod", DAY, "lost", "c", "gone", "c", "public")],
                                 "env string, captured_on date, table_name string, column_name string, upstream_table string, upstream_column string, classification string")
    got = {r["table_name"]: r["effective_classification"] for r in catalog.inherit_classification(rows).collect()}
    assert got == {**{f"t{i}": "pii" for i in range(200)}, **{f"r{i}": "confidential" for i in range(5)}, "lost": "public"}


def test_only_one_whole_json_object_is_a_payload(spark):
    good = '{"eventId": "e", "eventType": "job.run.completed", "data": {"runId": 1}}'
    bad = [good + "}", good + " x", good + "," + good, good.replace('"', "'"), f"[{good}]", good[:-1], "", None, "{}"]
    rows = spark.createDataFrame([(str(i), p) for i, p in enumerate([good, *bad])], "event_id string, payload string")
    assert [r["event_id"] for r in monitoring.parsed(rows).filter("usable").collect()] == ["0"]


def test_contract_reports_a_retyped_column(spark):
    loans = spark.createDataFrame([], LOANS_CONTRACT.schema).withColumn("interest_rate", F.lit(1.5))
    assert tuple(quality.contract_enforce(loans, LOANS_CONTRACT).first()) == ("loans", False, 0, 0, False)
    assert tuple(quality.contract_enforce(loans.drop("loan_id"), LOANS_CONTRACT).first()) == ("loans", False, None, None, False)


@pytest.mark.parametrize("second", ["cast(a as decimal(10,2)) a, b", "a"])
def test_each_stored_file_must_match_the_declaration(spark, tmp_path, second):
    rows = spark.range(3).selectExpr("cast(id as decimal(18,2)) a", "'x' b")
    path = str(tmp_path / "table")
    rows.coalesce(1).write.parquet(path)
    assert read_declared(spark, path, rows.schema).count() == 3
    rows.selectExpr(*second.split(", ")).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, path, rows.schema)


def test_opening_a_table_takes_as_many_jobs_for_many_files_as_for_few(spark, tmp_path):
    jobs = {}
    for files in (3, 90):
        path = str(tmp_path / f"of {files}")
        rows = spark.range(900).selectExpr("cast(id as decimal(18,2)) a", "'x' b")
        rows.repartition(files).write.parquet(path)
        spark.sparkContext.setJobGroup(path, "opening")
        read_declared(spark, path, rows.schema)
        jobs[files] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(path))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[3] == jobs[90] <= 4


def test_columns_of_later_files_show_up(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.createDataFrame([(1, "x")], "id int, a string").write.parquet(path)
    spark.createDataFrame([(2, "y", 0.5), (3, None, None)], "id bigint, a string, extra double").write.mode("append").parquet(path)
    rows = read_as_stored(spark, path)
    assert {f.name: f.dataType.simpleString() for f in rows.schema} == {"id": "string", "a": "string", "extra": "double"}
    assert {tuple(r) for r in rows.select("id", "a", "extra").collect()} == {("1", "x", None), ("2", "y", 0.5), ("3", None, None)}


def test_a_completion_ten_days_late_still_gets_its_results(spark, tmp_path):
    noon = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)

    def event(run: int, finished: dt.datetime, received: dt.datetime) -> tuple:  # made up for the test
        body = {"eventId": f"e{run}", "eventType": "job.run.completed", "data": {"jobId": "7", "runId": run, "runStatusCode": 10, "runFinishedAt": finished.isoformat()}}
        return f"e{run}", "job.run.completed", received, json.dumps(body)

    def result(run: int, landed: dt.datetime, status: str = "pass") -> tuple:
        return run, "t", "m", "unique", "error", status, 0, landed, landed, None

    def deliver(batch: int, events: list, results: list) -> None:
        spark.createDataFrame(events, RUN_EVENTS).write.mode("append").parquet(str(tmp_path / "events"))
        spark.createDataFrame(results, TEST_RESULTS).write.mode("append").parquet(str(tmp_path / "results"))
        query = streams.start_attach_results(streams.read_events(spark, str(tmp_path / "events")), streams.read_results(spark, str(tmp_path / "results")),
                                             str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
        query.awaitTermination()

    minute, late = dt.timedelta(minutes=1), noon + dt.timedelta(days=10)
    deliver(0, [event(2, late, late)], [result(1, noon + minute), result(2, late + minute), result(2, late + 20 * minute, "fail")])
    deliver(1, [event(1, noon, late), event(2, late, late + minute)], [result(1, noon + 2 * minute, "fail")])
    got = {(r["run_id"], r["test_id"], r["status"]) for r in read_table(spark, str(tmp_path / "sink")).collect()}
    assert got == {(1, "t", "fail"), (2, "t", "pass")}


def test_a_retyped_column_shows_up_between_captures_of_live_tables(spark):
    before = spark.createDataFrame([(1, "x"), (2, None)], "id int, Name string")
    after = before.selectExpr("cast(id as bigint) id", "Name", "1.5 extra")
    captured = [catalog.capture_tables({"t": df, "empty": before.limit(0)}).withColumn("env", F.lit("prod")) for df in (before, after)]
    rows = {(r["table_name"], r["column_name"]): (r["ordinal"], r["data_type"], r["row_count"], r["null_count"]) for r in captured[0].collect()}
    assert rows == {("t", "id"): (1, "int", 2, 0), ("t", "Name"): (2, "string", 2, 1), ("empty", "id"): (1, "int", 0, 0), ("empty", "Name"): (2, "string", 0, 0)}
    drift = {(r["change"], r["column_name"]) for r in catalog.schema_drift(*captured).collect()}
    assert drift == {("retyped", "id"), ("added", "extra")}


def test_incidents_span_consecutive_failures_and_count_new_broken_tests(spark):
    at = lambda hour: dt.datetime(2025, 6, 2, hour, tzinfo=dt.timezone.utc)
    codes = {1: 10, 2: 20, 3: 30, 4: 10, 5: 20}  # runs 2 and 3 fail together, run 5 is still open
    runs = [(n, "j", "Production", code, at(n)) for n, code in codes.items()] + [(9, "j", "Staging", 20, at(3)), (6, "k", "Production", 20, at(1))]
    broken = [(1, "old", "fail"), (2, "old", "fail"), (2, "new", "error"), (3, "new", "fail"), (3, "late", "fail"), (3, "fine", "pass"), (6, "only", "fail"), (6, "only", "fail")]
    out = monitoring.incidents(spark.createDataFrame(runs, "run_id long, job_id string, environment string, code int, finished_at timestamp"),
                               spark.createDataFrame(broken, "run_id long, test_id string, status string"))
    got = {tuple(r) for r in out.select("job_id", "first_run_id", "failed_runs", "hours_to_recover", "new_broken_tests").collect()}
    assert got == {("j", 2, 2, 2.0, 2), ("j", 5, 1, None, 0), ("k", 6, 1, None, 1)}
