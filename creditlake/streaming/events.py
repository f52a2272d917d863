"""Structured Streaming over webhook run events and test results.

Sources are file streams read with declared schemas. Every sink is written by
``foreachBatch`` as an idempotent upsert keyed by the result's key, so a
micro-batch replayed after a crash or a restart from the checkpoint never
duplicates a row, and redeliveries that land in later batches are absorbed.
Within a batch the earliest delivery of an event wins. No watermark drops a late
event: what a later batch must know stands in tables, partitioned by the event's own
day, however late it arrives. A batch reads and writes only the days it touches, so its
cost doesn't grow with the sink.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlake.operators.monitoring import COMPLETED, SUCCESS, event_fields, parsed
from creditlake.sources.schemas import RUN_EVENTS, TEST_RESULTS
from creditlake.sources import tables
from creditlake.sources.sinks import table_exists

#: How long after a run finishes its test results may land and still attach to it.
ATTACH_WITHIN_MINUTES = 15


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema.

    ``path`` is a landing folder whose new files are picked up as they
    arrive, or a single file (read from its folder with a name filter).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = tables.filesystem(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def read_events(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Webhook events as a stream with the declared schema."""
    return read_stream(spark, path, RUN_EVENTS, max_files_per_trigger)


def read_results(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Test results as a stream with the declared schema."""
    return read_stream(spark, path, TEST_RESULTS, max_files_per_trigger)


def upsert_first(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], time: str | None = None) -> None:
    """Insert each key's first row by ``order`` unless the sink already holds that key.

    ``time`` names a column that is the same in every delivery of a key. The sink is then partitioned by its day, and
    only the batch's days are searched for known keys; without it, the whole sink is.
    """
    spark = batch.sparkSession
    cols = batch.columns
    first = (batch.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in order],
                                                     F.struct(*[F.col(c) for c in cols]).alias("_row"))).alias("m"))
             .select("m._row.*"))
    if time is not None:
        first = first.withColumn(tables.PART, tables.day_part(time)).persist()
    if table_exists(spark, path):
        known = spark.read.parquet(path) if time is None else _parts_of(spark, path, _parts_in(first))
        first_new = first.join(known.select(*keys), list(keys), "left_anti").select(*first.columns)
    else:
        first_new = first
    first_new.write.mode("append").partitionBy(*[tables.PART] * (time is not None)).parquet(path)
    first.unpersist()


def _parts_in(rows: DataFrame) -> list[str]:
    """Days that a micro-batch touches; as many as it has, however large the sink is."""
    return [row[0] for row in rows.select(tables.PART).distinct().collect()]


def _parts_of(spark: SparkSession, path: str, days: Collection[str]) -> DataFrame:
    return spark.read.parquet(path).filter(F.col(tables.PART).cast("string").isin(list(days))).drop(tables.PART)


def replace_by_day(rows: DataFrame, path: str, keys: Sequence[str], time: str) -> None:
    """Replace the sink's row of every key in ``rows`` (one row a key); ``time`` is the same in every version of a key.

    Only the days that ``rows`` touch are read and written, and each is switched to its new files at once.
    """
    spark = rows.sparkSession
    rows = rows.withColumn(tables.PART, tables.day_part(time)).persist()
    days = _parts_in(rows)
    if days or not tables.exists(spark, path):
        new = rows.drop(tables.PART)
        if tables.exists(spark, path):
            kept = tables.read(spark, path, days).join(new.select(*keys), list(keys), "left_anti")
            new = kept.select(*new.columns).unionByName(new)
        tables.replace(new, path, tables.day_part(time), days)
    rows.unpersist()


def upsert_latest(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], time: str) -> None:
    """Keep, per key, the row with the greatest ``order`` among the sink's and the batch's rows (see :func:`replace_by_day`)."""
    spark = batch.sparkSession
    cols = batch.columns
    rows = batch.withColumn(tables.PART, tables.day_part(time)).persist()
    if tables.exists(spark, path):
        old = tables.read(spark, path, _parts_in(rows)).join(rows.select(*keys).distinct(), list(keys), "left_semi").select(*cols)
        batch = old.unionByName(rows.drop(tables.PART))
    best = (batch.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order],
                                                    F.struct(*[F.col(c) for c in cols]).alias("_row"))).alias("m"))
            .select("m._row.*"))
    replace_by_day(best, path, keys, time)
    rows.unpersist()


def failed_runs(events: DataFrame) -> DataFrame:
    """Completion events whose status code is not success, as run rows keyed by event_id."""
    return (event_fields(events)
            .filter((F.col("kind") == COMPLETED) & ~F.coalesce(F.col("run_status_code") == SUCCESS, F.lit(False)))
            .select("event_id", "run_id", "job_id", "run_status_code", "finished_at", "received_at"))


def start_dedupe(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each event once, with its earliest delivery, to ``sink``."""
    def write(batch: DataFrame, _epoch: int) -> None:
        upsert_first(batch.select("event_id", "event_type", "received_at", "payload"), sink, ["event_id"],
                     ["received_at"])
    return _start(events, write, checkpoint, available_now)


def start_failed_runs(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each failed completion once to ``sink``."""
    def write(batch: DataFrame, _epoch: int) -> None:
        upsert_first(failed_runs(batch), sink, ["event_id"], ["received_at"], "finished_at")
    return _start(events, write, checkpoint, available_now)


def _start(stream: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def attach_results(completions: DataFrame, results: DataFrame, within_minutes: int = ATTACH_WITHIN_MINUTES) -> DataFrame:
    """Results of each run that land within ``within_minutes`` after it finished."""
    until = F.col("finished_at") + F.expr(f"INTERVAL {within_minutes} MINUTES")
    return (completions.join(results, "run_id")
            .filter((F.col("landed_at") >= F.col("finished_at")) & (F.col("landed_at") <= until))
            .select("run_id", "job_id", "finished_at", "test_id", "status", "landed_at"))


def completions(events: DataFrame) -> DataFrame:
    """Completed-run events of any status."""
    return (event_fields(events).filter(F.col("kind") == COMPLETED)
            .select("event_id", "run_id", "job_id", "run_status_code", "finished_at"))


def _of_days(spark: SparkSession, path: str, batch: DataFrame, time: str, before: int, after: int, schema: str) -> DataFrame:
    """The stored rows of the days that the batch's rows touch; only those partitions are read."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    days = {row[0] + dt.timedelta(days=n) for row in batch.select(F.to_date(time)).distinct().collect() if row[0] for n in range(-before, after + 1)}
    return spark.read.schema(f"{schema}, day date").parquet(path).filter(F.col("day").isin(list(days))).drop("day")


def start_attach_results(events: DataFrame, results: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True, within_minutes: int = ATTACH_WITHIN_MINUTES) -> StreamingQuery:
    """Write each attached (run_id, test_id) once, keeping the latest landing.

    Completions and results that arrived so far stay in tables beside the sink, so
    that either side may come any number of days after the other. Each batch joins its
    own rows with the stored ones of the same days.
    """
    runs_path, results_path = f"{sink}-completions", f"{sink}-results"
    run_schema = "run_id bigint, job_id string, finished_at timestamp"
    result_schema = "run_id bigint, test_id string, status string, landed_at timestamp"
    span = -(-within_minutes // (24 * 60))

    def write(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        runs = (completions(batch.filter(F.col("kind") == "event").select("event.*"))
                .select("run_id", "job_id", "finished_at").filter("finished_at is not null").distinct())
        landed = (batch.filter(F.col("kind") == "result").select("result.run_id", "result.test_id", "result.status", "result.landed_at")
                  .filter("run_id is not null and landed_at is not null").distinct())
        # A batch that is replayed after a crash stores its rows again, which changes no distinct row.
        runs.withColumn("day", F.to_date("finished_at")).write.mode("append").partitionBy("day").parquet(runs_path)
        landed.withColumn("day", F.to_date("landed_at")).write.mode("append").partitionBy("day").parquet(results_path)
        known_results = _of_days(spark, results_path, runs, "finished_at", 0, span, result_schema).distinct()
        known_runs = _of_days(spark, runs_path, landed, "landed_at", span, 0, run_schema).distinct()
        attached = attach_results(runs, known_results, within_minutes).unionByName(attach_results(known_runs, landed, within_minutes))
        upsert_latest(attached, sink, ["run_id", "test_id"], ["landed_at", "status"], "finished_at")
    return _start(_tagged_union(events, results), write, checkpoint, available_now)


def _ddl(df: DataFrame) -> str:
    return "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields) + ">"


def _tagged_union(events: DataFrame, results: DataFrame) -> DataFrame:
    """Both streams as one, each row tagged and carrying its own record as a struct."""
    ev = events.select(F.lit("event").alias("kind"), F.struct(*events.columns).alias("event"),
                       F.lit(None).cast(_ddl(results)).alias("result"))
    rs = results.select(F.lit("result").alias("kind"), F.lit(None).cast(_ddl(events)).alias("event"),
                        F.struct(*results.columns).alias("result"))
    return ev.unionByName(rs)


def _refresh_alerts(spark: SparkSession, store: str, runs: DataFrame, failing: DataFrame, within_minutes: int) -> None:
    """Recompute and replace the alerts of the runs that failed, or got failing results, in a batch."""
    if not table_exists(spark, f"{store}/failed_runs"):
        return
    span = -(-within_minutes // (24 * 60))
    day = lambda d: d.isoformat()
    times = runs.select(F.to_date("finished_at").alias("d"), F.lit(0).alias("before")).unionByName(
        failing.select(F.to_date("landed_at").alias("d"), F.lit(span).alias("before"))).distinct().collect()
    days = {r["d"] - dt.timedelta(days=n) for r in times if r["d"] for n in range(r["before"] + 1)}
    touched = runs.select("run_id").unionByName(failing.select("run_id")).distinct()
    undated = {"undated"} if any(r["d"] is None for r in times) else set()
    stored = _parts_of(spark, f"{store}/failed_runs", {*map(day, days), *undated}).join(touched, "run_id", "left_semi")
    results = spark.createDataFrame([], "run_id bigint, test_id string, landed_at timestamp")
    if table_exists(spark, f"{store}/failing_results"):
        after = {day(d + dt.timedelta(days=n)) for d in days for n in range(span + 1)}
        results = _parts_of(spark, f"{store}/failing_results", after).join(touched, "run_id", "left_semi")
    window_end = F.col("finished_at") + F.expr(f"INTERVAL {within_minutes} MINUTES")
    hit = F.col("landed_at").isNotNull() & (F.col("landed_at") >= F.col("finished_at")) & (F.col("landed_at") <= window_end)
    alerts = (stored.join(results, "run_id", "left")
              .groupBy("run_id", "job_id", "job_name", "run_status_code", "finished_at")
              .agg(F.count_distinct(F.when(hit, F.col("test_id"))).alias("failed_tests")))
    replace_by_day(alerts, f"{store}/alerts", ["run_id"], "finished_at")


def start_run_monitor(events: DataFrame, results: DataFrame, store: str, checkpoint: str,
                      available_now: bool = True, within_minutes: int = ATTACH_WITHIN_MINUTES) -> StreamingQuery:
    """Alerts for failed runs with their failing-test counts, kept in tables under ``store``.

    One stream over the union of events and results. Each micro-batch:
    unusable payloads go to ``quarantine``; failed completions are inserted
    once per run into ``failed_runs``; failing results into ``failing_results``;
    then the alerts of every run touched by the batch are recomputed and
    replaced in ``alerts``. All writes are keyed, so replays change nothing.
    """
    both = _tagged_union(events, results)

    def write(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        ev = batch.filter(F.col("kind") == "event").select("event.*")
        rs = batch.filter(F.col("kind") == "result").select("result.*")
        bad = parsed(ev).filter(~F.col("usable")).select(*ev.columns)
        upsert_first(bad.withColumn("row_hash", F.xxhash64(*ev.columns)), f"{store}/quarantine",
                     ["row_hash", "event_id", "received_at"], ["received_at"], "received_at")
        names = (event_fields(ev).filter(F.col("kind") == COMPLETED).groupBy("run_id")
                 .agg(F.max_by("job_name", "received_at").alias("job_name")))
        runs = (failed_runs(ev).groupBy("run_id")
                .agg(F.min(F.struct("received_at", "job_id", "run_status_code", "finished_at")).alias("m"))
                .select("run_id", "m.job_id", "m.run_status_code", "m.finished_at", "m.received_at")
                .join(names, "run_id", "left"))
        upsert_first(runs, f"{store}/failed_runs", ["run_id"], ["received_at"], "finished_at")
        failing = rs.filter(F.col("status").isin("fail", "error")).select("run_id", "test_id", "landed_at")
        upsert_first(failing, f"{store}/failing_results", ["run_id", "test_id", "landed_at"], ["landed_at"], "landed_at")
        _refresh_alerts(spark, store, runs, failing, within_minutes)
    return _start(both, write, checkpoint, available_now)
