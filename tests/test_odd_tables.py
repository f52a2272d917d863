"""Every job with a SQL statement of its rules, on the small book that holds nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from table_compare import assert_same_rows, duck
from test_checks_governance_runs_against_sql import CASES as QUALITY_CASES
from test_risk_against_sql import CASES as RISK_CASES

CASES = RISK_CASES + QUALITY_CASES


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, con, name, job, sql):
    assert_same_rows(job(spark, odd), con, sql)
