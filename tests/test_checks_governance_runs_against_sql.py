"""Quality, governance and run-monitoring jobs against DuckDB statements of the same rules, on sf0.01."""

from __future__ import annotations

import pytest

from table_compare import assert_same_rows, duck
from creditlake.plans import checks, checks_sql, governance, governance_sql, runs, runs_sql
from creditlake.plans import sources as source_jobs

CASES = [
    ("change_impact", governance.change_impact, governance_sql.CHANGE_IMPACT),
    ("check_not_null", checks.check_not_null, checks_sql.CHECK_NOT_NULL),
    ("check_unique", checks.check_unique, checks_sql.CHECK_UNIQUE),
    ("check_relationships", checks.check_relationships, checks_sql.CHECK_RELATIONSHIPS),
    ("check_accepted_values", checks.check_accepted_values, checks_sql.CHECK_ACCEPTED_VALUES),
    ("check_expression", checks.check_expression, checks_sql.CHECK_EXPRESSION),
    ("check_suite", checks.check_suite, checks_sql.CHECK_SUITE),
    ("source_freshness", checks.source_freshness, checks_sql.SOURCE_FRESHNESS),
    ("contract_enforce", checks.contract_enforce, checks_sql.CONTRACT_ENFORCE),
    ("source_scan", source_jobs.source_scan, checks_sql.SOURCE_SCAN),
    ("classify_columns", governance.classify_columns, governance_sql.CLASSIFY_COLUMNS),
    ("classification_audit", governance.classification_audit, governance_sql.CLASSIFICATION_AUDIT),
    ("unmasked_pii_exposure", governance.unmasked_pii_exposure, governance_sql.UNMASKED_PII_EXPOSURE),
    ("classification_review", governance.classification_review, governance_sql.CLASSIFICATION_REVIEW),
    ("inherit_classification", governance.inherit_classification, governance_sql.INHERIT_CLASSIFICATION),
    ("schema_drift", governance.schema_drift, governance_sql.SCHEMA_DRIFT),
    ("breaking_changes", governance.breaking_changes, governance_sql.BREAKING_CHANGES),
    ("attestation", governance.attestation, governance_sql.ATTESTATION),
    ("secret_scan", governance.secret_scan, governance_sql.SECRET_SCAN),
    ("quasi_identifier_risk", governance.quasi_identifier_risk, governance_sql.QUASI_IDENTIFIER_RISK),
    ("pii_value_scan", governance.pii_value_scan, governance_sql.PII_VALUE_SCAN),
    ("apply_masking", governance.apply_masking, governance_sql.APPLY_MASKING),
    ("dev_environment_copy", governance.dev_environment_copy, governance_sql.DEV_ENVIRONMENT_COPY),
    ("ops_batch_review", runs.ops_batch_review, runs_sql.OPS_BATCH_REVIEW),
    ("run_event_parse_quarantine", runs.run_event_parse_quarantine, runs_sql.RUN_EVENT_PARSE_QUARANTINE),
    ("recurring_failures", runs.recurring_failures, runs_sql.RECURRING_FAILURES),
    ("incident_log", runs.incident_log, runs_sql.INCIDENT_LOG),
    ("flaky_tests", runs.flaky_tests, runs_sql.FLAKY_TESTS),
    ("performance_degradation", runs.performance_degradation, runs_sql.PERFORMANCE_DEGRADATION),
    ("sla_breaches", runs.sla_breaches, runs_sql.SLA_BREACHES),
    ("stream_dedupe_events", runs.stream_dedupe_events, runs_sql.STREAM_DEDUPE_EVENTS),
    ("stream_failed_runs", runs.stream_failed_runs, runs_sql.STREAM_FAILED_RUNS),
    ("stream_attach_results", runs.stream_attach_results, runs_sql.STREAM_ATTACH_RESULTS),
    ("run_event_stream_monitor", runs.run_event_stream_monitor, runs_sql.RUN_EVENT_STREAM_MONITOR),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, con, name, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)
