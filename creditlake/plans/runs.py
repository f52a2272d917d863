"""Job-run monitoring: batch analytics over the landed tables and the streaming jobs.

Batch questions read the full landed event table, since a stream may drop
events that arrive later than its watermark. Streaming jobs read the tables as
file streams, run until caught up (``availableNow``) and return their sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators import monitoring
from creditlake.plans.book import utc
from creditlake.session import fresh_location, warehouse_for
from creditlake.sources import tables
from creditlake.sources.scan import SourceBook
from creditlake.sources.sinks import read_table, table_exists
from creditlake.streaming import events as streams

MAY, JUNE, JULY = (utc(dt.date(2025, month, 1)) for month in (5, 6, 7))

ALERT_SCHEMA = ("run_id bigint, job_id string, job_name string, run_status_code int, finished_at timestamp, "
                "failed_tests bigint")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return SourceBook(root).read(spark, "run_events")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.completed_runs(_events(spark, root))


def recurring_failures(spark: SparkSession, root: str, min_failures: int = 3) -> DataFrame:
    """Jobs failing repeatedly, with rate and longest streak."""
    return monitoring.recurring_failures(_runs(spark, root), min_failures)


def flaky_tests(spark: SparkSession, root: str, min_flips: int = 2) -> DataFrame:
    """Tests alternating between passing and failing."""
    return monitoring.flaky_tests(SourceBook(root).read(spark, "test_results"), min_flips)


def performance_degradation(spark: SparkSession, root: str, window: int = 10, factor: float = 1.5) -> DataFrame:
    """Successful runs much slower than their job's trailing average."""
    return monitoring.performance_degradation(_runs(spark, root), window, factor)


def sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Production runs that failed, took over 15 minutes or finished after 07:00 Madrid time."""
    return monitoring.sla_breaches(_runs(spark, root))


def incident_log(spark: SparkSession, root: str) -> DataFrame:
    """Series of failed production runs, with recovery time and the tests that newly broke."""
    return monitoring.incidents(_runs(spark, root), SourceBook(root).read(spark, "test_results"))


def ops_batch_review(spark: SparkSession, root: str, since: dt.datetime | None = JUNE, until: dt.datetime = JULY,
                     previous_since: dt.datetime = MAY) -> DataFrame:
    """Improvement backlog of the runs from ``since`` to ``until``, beside the period that began at ``previous_since``.

    The backlog is stored as the table ``ops_backlog`` with ``until`` as its checkpoint. Give None for ``since`` to
    go on from the stored one.
    """
    path = warehouse_for(spark, root).path("ops_backlog")
    if since is None:
        since = dt.datetime.fromisoformat(tables.notes(spark, path)["reviewed_until"])
    runs, results = _runs(spark, root), SourceBook(root).read(spark, "test_results")
    backlog = monitoring.improvement_backlog(monitoring.findings(runs, results, since, until), monitoring.findings(runs, results, previous_since, since))
    stored = tables.replace(backlog, path)
    tables.note(spark, path, reviewed_until=until.isoformat())
    return stored


def run_event_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Webhook rows whose payload cannot be used."""
    return monitoring.parse_quarantine(_events(spark, root))


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The sink table, or an empty frame of ``schema`` when the stream wrote nothing."""
    empty = spark.createDataFrame([], schema)
    return read_table(spark, path).select(*empty.columns) if table_exists(spark, path) else empty


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Each webhook event once, with its earliest delivery, from a stream of the event table."""
    run = fresh_location(spark, "stream_dedupe_events")
    sink = f"{run}/sink"
    run_to_end(streams.start_dedupe(streams.read_events(spark, SourceBook(root).path("run_events")), sink,
                                     f"{run}/checkpoint"))
    return read_sink(spark, sink, "event_id string, event_type string, received_at timestamp, payload string")


def stream_failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Failed completions, each event once, from a stream of the event table."""
    run = fresh_location(spark, "stream_failed_runs")
    sink = f"{run}/sink"
    run_to_end(streams.start_failed_runs(streams.read_events(spark, SourceBook(root).path("run_events")), sink,
                                          f"{run}/checkpoint"))
    return read_sink(spark, sink, "event_id string, run_id bigint, job_id string, run_status_code int, "
                      "finished_at timestamp, received_at timestamp").drop("received_at")


def stream_attach_results(spark: SparkSession, root: str) -> DataFrame:
    """Completed runs paired with results landing within 15 minutes, from two streams."""
    run = fresh_location(spark, "stream_attach_results")
    sink = f"{run}/sink"
    book = SourceBook(root)
    run_to_end(streams.start_attach_results(streams.read_events(spark, book.path("run_events")),
                                             streams.read_results(spark, book.path("test_results")),
                                             sink, f"{run}/checkpoint"))
    return read_sink(spark, sink, "run_id bigint, job_id string, finished_at timestamp, test_id string, "
                      "status string, landed_at timestamp")


def run_event_stream_monitor(spark: SparkSession, root: str, store: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Alerts for failed runs with their failing-test counts, from streams of events and results.

    Give ``store`` and ``checkpoint`` to resume an earlier run; by default a
    fresh run folder is used.
    """
    run = fresh_location(spark, "run_event_stream_monitor")
    store = store or f"{run}/store"
    checkpoint = checkpoint or f"{run}/checkpoint"
    book = SourceBook(root)
    run_to_end(streams.start_run_monitor(streams.read_events(spark, book.path("run_events")),
                                          streams.read_results(spark, book.path("test_results")),
                                          store, checkpoint))
    return read_sink(spark, f"{store}/alerts", ALERT_SCHEMA).select("run_id", "job_id", "job_name", "run_status_code",
                                                        "finished_at", "failed_tests")
