"""Streams over landed webhook events: redelivery across batches, a late event, restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from creditlake.plans.runs import read_sink, run_to_end
from creditlake.sources.schemas import RUN_EVENTS
from creditlake.streaming import events as streams

T0 = dt.datetime(2025, 3, 1, 3, 0, tzinfo=dt.timezone.utc)


def _event(event_id: str, kind: str, run_id: int, code: int, received: dt.datetime) -> tuple:
    """A webhook event row; ids and payload are made up for the test."""
    finished = received - dt.timedelta(seconds=5)
    payload = {"eventId": event_id, "timestamp": finished.isoformat(), "eventType": kind, "accountId": 1,
               "data": {"jobId": "J1", "jobName": "nightly", "runId": run_id, "environmentId": "1",
                        "environmentName": "Production", "runStatus": "x", "runStatusCode": code,
                        "runStartedAt": (finished - dt.timedelta(minutes=3)).isoformat(),
                        "runFinishedAt": finished.isoformat()}}
    return event_id, kind, received, json.dumps(payload)


def _land(spark, landing: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, RUN_EVENTS).write.mode("append").parquet(landing)


def _sink_rows(spark, sink: str) -> dict[str, dt.datetime]:
    df = read_sink(spark, sink, "event_id string, received_at timestamp")
    rows = df.select("event_id", "received_at").collect()
    assert len(rows) == len({r["event_id"] for r in rows}), "an event was written twice"
    return {r["event_id"]: r["received_at"] for r in rows}


def test_failed_runs_survive_redelivery_late_events_and_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, sink, checkpoint = f"{work}/landing", f"{work}/sink", f"{work}/checkpoint"
    completed = "job.run.completed"

    def run() -> None:
        run_to_end(streams.start_failed_runs(streams.read_events(spark, landing), sink, checkpoint))

    _land(spark, landing, [_event("e1", completed, 1, 20, T0), _event("e2", completed, 2, 10, T0),
                           _event("e3", "job.run.started", 3, 1, T0)])
    run()
    first = _sink_rows(spark, sink)
    assert set(first) == {"e1"}

    late = T0 - dt.timedelta(days=2)
    _land(spark, landing, [_event("e1", completed, 1, 20, T0 + dt.timedelta(minutes=5)),
                           _event("e4", completed, 4, 30, late)])
    run()
    second = _sink_rows(spark, sink)
    assert set(second) == {"e1", "e4"}
    assert second["e1"] == first["e1"]

    run()
    assert _sink_rows(spark, sink) == second
