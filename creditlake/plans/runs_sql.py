"""DuckDB SQL stating what the run-monitoring jobs return, over the raw tables as views.

The streaming jobs' final results are stated as batch SQL over the whole
tables: a stream that has caught up must hold exactly these rows.
"""

from __future__ import annotations

#: Usable webhook events with their payload fields, and one row per completed run.
EVENTS = """
parsed AS (
  SELECT *, coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT'
                     AND json_extract_string(j, '$.eventId') IS NOT NULL
                     AND json_extract_string(j, '$.eventType') IS NOT NULL
                     AND TRY_CAST(json_extract(j, '$.data.runId') AS BIGINT) IS NOT NULL, false) AS usable
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM run_events)),
ev AS (
  SELECT event_id, received_at, json_extract_string(j, '$.eventType') AS kind,
         TRY_CAST(json_extract(j, '$.data.runId') AS BIGINT) AS run_id,
         json_extract_string(j, '$.data.jobId') AS job_id,
         json_extract_string(j, '$.data.jobName') AS job_name,
         json_extract_string(j, '$.data.environmentName') AS environment,
         TRY_CAST(json_extract(j, '$.data.runStatusCode') AS INTEGER) AS code,
         TRY_CAST(json_extract_string(j, '$.data.runStartedAt') AS TIMESTAMPTZ) AS started_at,
         TRY_CAST(json_extract_string(j, '$.data.runFinishedAt') AS TIMESTAMPTZ) AS finished_at
  FROM parsed WHERE usable),
runs AS (
  SELECT run_id, job_id, job_name, environment, code, started_at, finished_at,
         (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 AS duration_s
  FROM ev WHERE kind = 'job.run.completed'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY finished_at DESC, started_at DESC, code DESC,
                             job_id DESC, job_name DESC, environment DESC) = 1)
"""


def _q(body: str) -> str:
    return "WITH " + EVENTS + body


RUN_EVENT_PARSE_QUARANTINE = _q("SELECT event_id, event_type, received_at, payload FROM parsed WHERE NOT usable")

RECURRING_FAILURES = _q(""",
r AS (SELECT *, coalesce(code <> 10, true) AS failed FROM runs WHERE job_id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY finished_at NULLS FIRST, run_id) AS rn FROM r),
f AS (SELECT job_id, rn - row_number() OVER (PARTITION BY job_id ORDER BY finished_at NULLS FIRST, run_id) AS island
      FROM n WHERE failed),
s AS (SELECT job_id, max(cnt) AS longest FROM (SELECT job_id, island, count(*) AS cnt FROM f GROUP BY 1, 2)
      GROUP BY 1),
j AS (SELECT job_id, count(*) AS runs, count(*) FILTER (WHERE failed) AS failures,
             first(job_name ORDER BY finished_at DESC NULLS LAST, run_id DESC) AS job_name
      FROM r GROUP BY 1)
SELECT j.job_id, j.job_name, j.runs, j.failures, CAST(j.failures AS DOUBLE) / j.runs AS failure_rate,
       CAST(s.longest AS INTEGER) AS longest_failure_streak
FROM j LEFT JOIN s ON s.job_id = j.job_id WHERE j.failures >= 3""")

INCIDENT_LOG = _q(""",
n AS (SELECT job_id, run_id, finished_at, coalesce(code <> 10, true) AS failed,
             row_number() OVER w AS rn, lead(finished_at) OVER w AS next_at, lag(run_id) OVER w AS before_id
      FROM runs WHERE job_id IS NOT NULL AND environment = 'Production'
      WINDOW w AS (PARTITION BY job_id ORDER BY finished_at NULLS FIRST, run_id)),
f AS (SELECT *, rn - row_number() OVER (PARTITION BY job_id ORDER BY rn) AS series FROM n WHERE failed),
i AS (SELECT job_id, series, min(rn) AS first_rn, max(rn) AS last_rn, count(*) AS failed_runs FROM f GROUP BY 1, 2),
s AS (SELECT i.*, a.run_id AS first_run_id, a.finished_at AS opened_at, a.before_id, b.next_at AS resolved_at
      FROM i JOIN n a ON a.job_id = i.job_id AND a.rn = first_rn JOIN n b ON b.job_id = i.job_id AND b.rn = last_rn),
broken AS (SELECT DISTINCT run_id, test_id FROM test_results WHERE status IN ('fail', 'error')),
fresh AS (SELECT s.job_id, s.series, count(DISTINCT k.test_id) AS new_broken_tests
          FROM s JOIN f ON f.job_id = s.job_id AND f.series = s.series JOIN broken k ON k.run_id = f.run_id
          WHERE NOT EXISTS (SELECT 1 FROM broken o WHERE o.run_id = s.before_id AND o.test_id = k.test_id)
          GROUP BY 1, 2)
SELECT s.job_id, first_run_id, opened_at, resolved_at, failed_runs,
       (epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0 AS hours_to_recover,
       coalesce(new_broken_tests, 0) AS new_broken_tests
FROM s LEFT JOIN fresh ON fresh.job_id = s.job_id AND fresh.series = s.series""")

FLAKY_TESTS = """
WITH r AS (SELECT DISTINCT * FROM test_results),
c AS (SELECT *, status = 'pass' AS passing FROM r WHERE status IN ('pass', 'fail', 'warn')),
l AS (SELECT *, lag(passing) OVER (PARTITION BY test_id ORDER BY executed_at, run_id, status, landed_at) AS prev
      FROM c)
SELECT test_id, count(*) AS results, count(*) FILTER (WHERE NOT passing) AS failures,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> passing) AS flips
FROM l GROUP BY test_id HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> passing) >= 2"""

PERFORMANCE_DEGRADATION = _q(""",
ok AS (SELECT * FROM runs WHERE code = 10 AND job_id IS NOT NULL),
w AS (SELECT *,
        avg(duration_s) OVER (PARTITION BY job_id ORDER BY started_at NULLS FIRST, run_id
                              ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS trailing_avg_s,
        count(*) OVER (PARTITION BY job_id ORDER BY started_at NULLS FIRST, run_id
                       ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS prior
      FROM ok)
SELECT job_id, run_id, started_at, duration_s, trailing_avg_s, duration_s / trailing_avg_s AS ratio
FROM w WHERE prior = 10 AND duration_s > 1.5 * trailing_avg_s""")

SLA_BREACHES = _q(""",
p AS (SELECT *, timezone('Europe/Madrid',
                CAST(CAST(timezone('Europe/Madrid', started_at) AS DATE) AS TIMESTAMP) + INTERVAL 7 HOUR) AS deadline
      FROM runs WHERE environment = 'Production'),
f AS (SELECT run_id, job_id, started_at, finished_at, coalesce(code <> 10, true) AS failed,
             coalesce(duration_s > 900, false) AS too_long, coalesce(finished_at > deadline, false) AS late FROM p)
SELECT * FROM f WHERE failed OR too_long OR late""")

STREAM_DEDUPE_EVENTS = """
SELECT event_id, event_type, received_at, payload FROM run_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, event_type, payload) = 1"""

STREAM_FAILED_RUNS = _q("""
SELECT DISTINCT event_id, run_id, job_id, code AS run_status_code, finished_at FROM ev
WHERE kind = 'job.run.completed' AND NOT coalesce(code = 10, false)""")

STREAM_CATCH_UP = STREAM_FAILED_RUNS

STREAM_ATTACH_RESULTS = _q(""",
c AS (SELECT DISTINCT run_id, job_id, finished_at FROM ev WHERE kind = 'job.run.completed')
SELECT c.run_id, c.job_id, c.finished_at, r.test_id, r.status, r.landed_at
FROM c JOIN test_results r ON r.run_id = c.run_id
 AND r.landed_at >= c.finished_at AND r.landed_at <= c.finished_at + INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY c.run_id, r.test_id
                           ORDER BY r.landed_at DESC, r.status DESC, c.job_id DESC, c.finished_at DESC) = 1""")

RUN_EVENT_STREAM_MONITOR = _q(""",
f AS (SELECT run_id, arg_min(job_id, received_at) AS job_id, arg_min(job_name, received_at) AS job_name,
             arg_min(code, received_at) AS run_status_code, arg_min(finished_at, received_at) AS finished_at
      FROM ev WHERE kind = 'job.run.completed' AND NOT coalesce(code = 10, false) GROUP BY run_id),
r AS (SELECT * FROM test_results WHERE status IN ('fail', 'error'))
SELECT f.run_id, f.job_id, f.job_name, f.run_status_code, f.finished_at,
       count(DISTINCT CASE WHEN r.landed_at >= f.finished_at AND r.landed_at <= f.finished_at + INTERVAL 15 MINUTE
                           THEN r.test_id END) AS failed_tests
FROM f LEFT JOIN r ON r.run_id = f.run_id
GROUP BY f.run_id, f.job_id, f.job_name, f.run_status_code, f.finished_at""")


def _findings(first: str, last: str) -> str:
    """Recurring failures, flaky tests and slow jobs of a period, each by the statement of its own query."""
    within = lambda time: f"{time} >= TIMESTAMPTZ '{first} 00:00:00+00' AND {time} < TIMESTAMPTZ '{last} 00:00:00+00'"
    failures = RECURRING_FAILURES.replace("FROM runs WHERE", f"FROM runs WHERE {within('finished_at')} AND")
    flips = FLAKY_TESTS.replace("FROM test_results", f"FROM test_results WHERE {within('executed_at')}")
    ended = _q(f"SELECT run_id FROM runs WHERE {within('finished_at')}")
    return f"""SELECT 'recurring_failure' AS pattern, job_id AS subject, failures AS n FROM ({failures})
  UNION ALL SELECT 'flaky_test', test_id, flips FROM ({flips})
  UNION ALL SELECT 'slow_job', job_id, count(*) FROM ({PERFORMANCE_DEGRADATION}) WHERE run_id IN ({ended}) GROUP BY job_id"""


OPS_BATCH_REVIEW = f"""
SELECT pattern, subject, CASE WHEN b.n IS NULL THEN 'new' WHEN a.n IS NULL THEN 'resolved' ELSE 'ongoing' END AS status,
       coalesce(a.n, 0) AS occurrences, coalesce(b.n, 0) AS previous_occurrences
FROM ({_findings('2025-06-01', '2025-07-01')}) a FULL JOIN ({_findings('2025-05-01', '2025-06-01')}) b USING (pattern, subject)"""
