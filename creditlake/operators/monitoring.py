"""Run-history analytics over job webhook events and test results.

Payloads are parsed with a declared JSON schema on the JVM. Ordered questions
(streaks, flips, trailing averages) use the blocked ordinals of
:mod:`creditlake.operators.sequence` and equi-joins on (key, ordinal), so the
CI job that owns a tenth of all runs is never sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.operators.sequence import hour_block, ordinal_within, with_previous

#: JSON body of a job webhook event.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("accountId", T.LongType()),
    T.StructField("data", T.StructType([
        T.StructField("jobId", T.StringType()),
        T.StructField("jobName", T.StringType()),
        T.StructField("runId", T.LongType()),
        T.StructField("environmentName", T.StringType()),
        T.StructField("runStatus", T.StringType()),
        T.StructField("runStatusCode", T.IntegerType()),
        T.StructField("runStatusMessage", T.StringType()),
        T.StructField("runReason", T.StringType()),
        T.StructField("runStartedAt", T.StringType()),
        T.StructField("runFinishedAt", T.StringType()),
    ])),
])

COMPLETED = "job.run.completed"
SUCCESS = 10


def parsed(events: DataFrame) -> DataFrame:
    """Events with their payload parsed into ``p`` and a ``usable`` flag.

    A payload is usable when it is a JSON object carrying eventId, eventType
    and data.runId. Read as the one element of an array, a payload with text
    after its object, or with two objects, isn't valid.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA),
                          {"allowSingleQuotes": "false"})
    p = F.when(F.size(wrapped) == 1, wrapped[0])
    usable = F.coalesce(F.col("p.eventId").isNotNull() & F.col("p.eventType").isNotNull()
                        & F.col("p.data.runId").isNotNull(), F.lit(False))
    return events.withColumn("p", p).withColumn("usable", usable)


def parse_quarantine(events: DataFrame) -> DataFrame:
    """Rows whose payload cannot be used, unchanged."""
    return parsed(events).filter(~F.col("usable")).select(*events.columns)


def _instant(text: Column) -> Column:
    return text.try_cast("timestamp")


def event_fields(events: DataFrame) -> DataFrame:
    """Usable events flattened: ids, job, status code and run times as UTC instants."""
    return (parsed(events).filter(F.col("usable"))
            .select("event_id", "received_at",
                    F.col("p.eventType").alias("kind"),
                    F.col("p.data.runId").alias("run_id"),
                    F.col("p.data.jobId").alias("job_id"),
                    F.col("p.data.jobName").alias("job_name"),
                    F.col("p.data.environmentName").alias("environment"),
                    F.col("p.data.runStatusCode").alias("run_status_code"),
                    _instant(F.col("p.data.runStartedAt")).alias("started_at"),
                    _instant(F.col("p.data.runFinishedAt")).alias("finished_at")))


def completed_runs(events: DataFrame) -> DataFrame:
    """One row per run with a completion event; redeliveries collapse to one.

    Columns: run_id, job_id, job_name, environment, code, started_at,
    finished_at, duration_s. The collapse is an aggregation on run_id with a
    deterministic pick, combined map-side.
    """
    done = event_fields(events).filter(F.col("kind") == COMPLETED)
    pick = F.max(F.struct("finished_at", "started_at", "run_status_code", "job_id", "job_name", "environment"))
    runs = done.groupBy("run_id").agg(pick.alias("r")).select("run_id", "r.*")
    duration = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return runs.select("run_id", "job_id", "job_name", "environment", F.col("run_status_code").alias("code"),
                       "started_at", "finished_at", duration.cast("double").alias("duration_s"))


def recurring_failures(runs: DataFrame, min_failures: int = 3) -> DataFrame:
    """Jobs with at least ``min_failures`` failing runs: counts, rate and longest failing streak.

    A run fails when its code is not success. Streaks are gaps-and-islands:
    within a streak, the run ordinal minus the failure ordinal is constant.
    """
    runs = runs.filter(F.col("job_id").isNotNull()).withColumn(
        "failed", F.coalesce(F.col("code") != SUCCESS, F.lit(True)))
    order = [F.col("finished_at"), F.col("run_id")]
    numbered = ordinal_within(runs, ["job_id"], order, hour_block(F.col("finished_at")), "run_no")
    fails = ordinal_within(numbered.filter("failed"), ["job_id"], order, hour_block(F.col("finished_at")), "fail_no")
    streaks = (fails.groupBy("job_id", (F.col("run_no") - F.col("fail_no")).alias("island"))
               .agg(F.count("*").alias("streak"))
               .groupBy("job_id").agg(F.max("streak").cast("int").alias("longest_failure_streak")))
    per_job = runs.groupBy("job_id").agg(
        F.count("*").alias("runs"), F.count_if("failed").alias("failures"),
        F.max_by("job_name", F.struct("finished_at", "run_id")).alias("job_name"))
    return (per_job.filter(F.col("failures") >= min_failures)
            .join(streaks, "job_id", "left")
            .select("job_id", "job_name", "runs", "failures",
                    (F.col("failures") / F.col("runs")).cast("double").alias("failure_rate"),
                    "longest_failure_streak"))


def flaky_tests(results: DataFrame, min_flips: int = 2) -> DataFrame:
    """Tests whose passing state changes at least ``min_flips`` times between consecutive results.

    ``pass`` passes, ``fail`` and ``warn`` fail, other statuses are ignored;
    exact repeated rows count once.
    """
    considered = (results.dropDuplicates()
                  .filter(F.col("status").isin("pass", "fail", "warn"))
                  .withColumn("passing", F.col("status") == "pass"))
    order = [F.col("executed_at"), F.col("run_id"), F.col("status"), F.col("landed_at")]
    numbered = ordinal_within(considered, ["test_id"], order, hour_block(F.col("executed_at")), "result_no")
    paired = with_previous(numbered, ["test_id"], "result_no", ["passing"])
    flip = F.col("prev_passing").isNotNull() & (F.col("prev_passing") != F.col("passing"))
    return (paired.groupBy("test_id")
            .agg(F.count("*").alias("results"), F.count_if(~F.col("passing")).alias("failures"),
                 F.count_if(flip).alias("flips"))
            .filter(F.col("flips") >= min_flips))


def performance_degradation(runs: DataFrame, window: int = 10, factor: float = 1.5) -> DataFrame:
    """Successful runs slower than ``factor`` × the mean of their job's previous ``window`` successful runs.

    Each run is spread to the ``window`` runs after it (a fixed fan-out) and
    the trailing mean is an aggregation keyed by (job, ordinal), so no window
    function ever holds a whole job.
    """
    ok = runs.filter((F.col("code") == SUCCESS) & F.col("job_id").isNotNull())
    numbered = ordinal_within(ok, ["job_id"], [F.col("started_at"), F.col("run_id")],
                              hour_block(F.col("started_at")), "run_no")
    spread = (numbered.select("job_id", "duration_s",
                              F.explode(F.sequence(F.col("run_no") + 1, F.col("run_no") + window)).alias("run_no"))
              .groupBy("job_id", "run_no")
              .agg(F.avg("duration_s").alias("trailing_avg_s"), F.count("*").alias("_prior")))
    return (numbered.join(spread, ["job_id", "run_no"], "inner")
            .filter((F.col("_prior") == window) & (F.col("duration_s") > factor * F.col("trailing_avg_s")))
            .select("job_id", "run_id", "started_at", "duration_s", "trailing_avg_s",
                    (F.col("duration_s") / F.col("trailing_avg_s")).alias("ratio")))


def local_deadline(started_at: Column, hour: int, tz: str) -> Column:
    """The instant of ``hour``:00 local time in ``tz`` on the local calendar day of ``started_at``.

    Works on raw microseconds, so the session time zone plays no part.
    """
    local = F.from_utc_timestamp(started_at, tz)
    day = F.floor(F.unix_micros(local) / F.lit(86_400_000_000))
    wall = F.timestamp_micros(day * F.lit(86_400_000_000) + F.lit(hour * 3_600_000_000))
    return F.to_utc_timestamp(wall, tz)


def sla_breaches(runs: DataFrame, max_seconds: float = 900, deadline_hour: int = 7, tz: str = "Europe/Madrid",
                 environment: str = "Production") -> DataFrame:
    """Production runs that failed, ran longer than ``max_seconds`` or finished after the local deadline."""
    prod = runs.filter(F.col("environment") == environment)
    failed = F.coalesce(F.col("code") != SUCCESS, F.lit(True))
    too_long = F.coalesce(F.col("duration_s") > max_seconds, F.lit(False))
    late = F.coalesce(F.col("finished_at") > local_deadline(F.col("started_at"), deadline_hour, tz), F.lit(False))
    return (prod.select("run_id", "job_id", "started_at", "finished_at", failed.alias("failed"),
                        too_long.alias("too_long"), late.alias("late"))
            .filter(F.col("failed") | F.col("too_long") | F.col("late")))


def incidents(runs: DataFrame, results: DataFrame, environment: str = "Production") -> DataFrame:
    """One row per incident: a maximal series of one job's consecutive failing runs in ``environment``.

    Says when it opened and was resolved, and how many tests were broken in it that
    the job's last run before it did not have broken. An open incident has no resolution.
    """
    runs = (runs.filter(F.col("job_id").isNotNull() & (F.col("environment") == environment))
            .select("run_id", "job_id", "finished_at", F.coalesce(F.col("code") != SUCCESS, F.lit(True)).alias("failed")))
    order, hour = [F.col("finished_at"), F.col("run_id")], hour_block(F.col("finished_at"))
    numbered = ordinal_within(runs, ["job_id"], order, hour, "run_no")
    fails = (ordinal_within(numbered.filter("failed"), ["job_id"], order, hour, "fail_no")
             .withColumn("series", F.col("run_no") - F.col("fail_no")))
    spans = fails.groupBy("job_id", "series").agg(
        F.min(F.struct("run_no", "run_id", "finished_at")).alias("first"), F.max("run_no").alias("last_no"), F.count("*").alias("failed_runs"))
    after = numbered.select("job_id", (F.col("run_no") - 1).alias("last_no"), F.col("finished_at").alias("resolved_at"))
    before = numbered.select("job_id", (F.col("run_no") + 1).alias("first_no"), F.col("run_id").alias("before_id"))
    spans = (spans.withColumn("first_no", F.col("first.run_no")).join(after, ["job_id", "last_no"], "left")
             .join(before, ["job_id", "first_no"], "left"))

    broken = results.filter(F.col("status").isin("fail", "error") & F.col("test_id").isNotNull()).select("run_id", "test_id").distinct()
    during = fails.select("run_id", "job_id", "series").join(broken, "run_id").select("job_id", "series", "test_id").distinct()
    already = (spans.select("job_id", "series", F.col("before_id").alias("run_id")).join(broken, "run_id")
               .select("job_id", "series", "test_id"))
    new = during.join(already, ["job_id", "series", "test_id"], "left_anti").groupBy("job_id", "series").agg(F.count("*").alias("new_broken_tests"))
    opened = F.col("first.finished_at")
    return (spans.join(new, ["job_id", "series"], "left")
            .select("job_id", F.col("first.run_id").alias("first_run_id"), opened.alias("opened_at"), "resolved_at", "failed_runs",
                    ((F.unix_micros("resolved_at") - F.unix_micros(opened)) / F.lit(3_600_000_000.0)).alias("hours_to_recover"),
                    F.coalesce("new_broken_tests", F.lit(0)).cast("bigint").alias("new_broken_tests")))


def findings(runs: DataFrame, results: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """What stands out in a period, as (pattern, subject, occurrences): recurring failures, flaky tests and slow jobs.

    Failures and flips count within the period alone. A slow run is judged by the job's runs before it, whenever they were.
    """
    within = lambda time: (F.col(time) >= F.lit(since)) & (F.col(time) < F.lit(until))
    slow = performance_degradation(runs).select("run_id").join(runs.filter(within("finished_at")).select("run_id", "job_id"), "run_id").groupBy("job_id").count()
    found = lambda rows, pattern, subject, n: rows.select(F.lit(pattern).alias("pattern"), F.col(subject).alias("subject"), F.col(n).cast("long").alias("occurrences"))
    return (found(recurring_failures(runs.filter(within("finished_at"))), "recurring_failure", "job_id", "failures")
            .unionByName(found(flaky_tests(results.filter(within("executed_at"))), "flaky_test", "test_id", "flips"))
            .unionByName(found(slow, "slow_job", "job_id", "count")))


def improvement_backlog(present: DataFrame, previous: DataFrame) -> DataFrame:
    """Findings of this period and the one before side by side: new, ongoing or resolved."""
    nothing = F.lit(0).cast("long")
    both = (present.select("pattern", "subject", "occurrences", nothing.alias("previous_occurrences"))
            .unionByName(previous.select("pattern", "subject", nothing.alias("occurrences"), F.col("occurrences").alias("previous_occurrences"))))
    status = F.when(F.col("previous_occurrences") == 0, "new").when(F.col("occurrences") == 0, "resolved").otherwise("ongoing")
    return (both.groupBy("pattern", "subject").agg(F.sum("occurrences").alias("occurrences"), F.sum("previous_occurrences").alias("previous_occurrences"))
            .select("pattern", "subject", status.alias("status"), "occurrences", "previous_occurrences"))
