"""Loan-risk jobs against the same rules written as DuckDB SQL, on the sf0.01 book."""

from __future__ import annotations

import pytest
from table_compare import assert_same_rows, duck

from creditlake.plans import nightly, risk, risk_sql
from creditlake.plans import sources as source_jobs

CASES = [
    ("risk_committee_report", risk.risk_committee_report, risk_sql.RISK_COMMITTEE_REPORT),
    ("realized_lgd", risk.realized_lgd, risk_sql.REALIZED_LGD),
    ("staging_loans", risk.staging_loans, risk_sql.STAGING_LOANS),
    ("staging_loan_payments", risk.staging_loan_payments, risk_sql.STAGING_LOAN_PAYMENTS),
    ("staging_customers", risk.staging_customers, risk_sql.STAGING_CUSTOMERS),
    ("provision_seed_load", risk.provision_seed_load, risk_sql.PROVISION_SEED_LOAD),
    ("orphan_records", risk.orphan_records, risk_sql.ORPHAN_RECORDS),
    ("exclude_orphans", risk.exclude_orphans, risk_sql.EXCLUDE_ORPHANS),
    ("active_portfolio", risk.active_portfolio, risk_sql.ACTIVE_PORTFOLIO),
    ("overdue_installments", risk.overdue_installments, risk_sql.OVERDUE_INSTALLMENTS),
    ("int_loan_delinquency_bands", risk.int_loan_delinquency_bands, risk_sql.INT_LOAN_DELINQUENCY_BANDS),
    ("fct_loan_daily_snapshot", risk.fct_loan_daily_snapshot, risk_sql.FCT_LOAN_DAILY_SNAPSHOT),
    ("fct_loan_payment", risk.fct_loan_payment, risk_sql.FCT_LOAN_PAYMENT),
    ("dim_loan", risk.dim_loan, risk_sql.DIM_LOAN),
    ("dim_customer", risk.dim_customer, risk_sql.DIM_CUSTOMER),
    ("dim_branch", risk.dim_branch, risk_sql.DIM_BRANCH),
    ("npl_ratio", risk.npl_ratio, risk_sql.NPL_RATIO),
    ("total_exposure_ead", risk.total_exposure_ead, risk_sql.TOTAL_EXPOSURE_EAD),
    ("loan_provisions", risk.loan_provisions, risk_sql.LOAN_PROVISIONS),
    ("provision_by_bucket", risk.provision_by_bucket, risk_sql.PROVISION_BY_BUCKET),
    ("provision_coverage_ratio", risk.provision_coverage_ratio, risk_sql.PROVISION_COVERAGE_RATIO),
    ("loans_at_risk_count", risk.loans_at_risk_count, risk_sql.LOANS_AT_RISK_COUNT),
    ("loans_at_risk_balance", risk.loans_at_risk_balance, risk_sql.LOANS_AT_RISK_BALANCE),
    ("recovery_rate", risk.recovery_rate, risk_sql.RECOVERY_RATE),
    ("ltv_distribution", risk.ltv_distribution, risk_sql.LTV_DISTRIBUTION),
    ("lgd_proxy", risk.lgd_proxy, risk_sql.LGD_PROXY),
    ("snapshot_backfill", risk.snapshot_backfill, risk_sql.SNAPSHOT_BACKFILL),
    ("npl_trend", risk.npl_trend, risk_sql.NPL_TREND),
    ("branch_npl_ranking", risk.branch_npl_ranking, risk_sql.BRANCH_NPL_RANKING),
    ("top_loans_at_risk", risk.top_loans_at_risk, risk_sql.TOP_LOANS_AT_RISK),
    ("loan_payment_history", risk.loan_payment_history, risk_sql.LOAN_PAYMENT_HISTORY),
    ("loan_evolution", risk.loan_evolution, risk_sql.LOAN_EVOLUTION),
    ("roll_rate_matrix", risk.roll_rate_matrix, risk_sql.ROLL_RATE_MATRIX),
    ("vintage_npl", risk.vintage_npl, risk_sql.VINTAGE_NPL),
    ("exposure_concentration", risk.exposure_concentration, risk_sql.EXPOSURE_CONCENTRATION),
    ("metric_query", risk.metric_query, risk_sql.METRIC_QUERY),
    ("metric_drift", risk.metric_drift, risk_sql.METRIC_DRIFT),
    ("self_service_metrics", risk.self_service_metrics, risk_sql.SELF_SERVICE_METRICS),
    ("metric_library_audit", risk.metric_library_audit, risk_sql.METRIC_LIBRARY_AUDIT),
    ("stage_migration", risk.stage_migration, risk_sql.STAGE_MIGRATION),
    ("regulatory_base_data", risk.regulatory_base_data, risk_sql.REGULATORY_BASE_DATA),
    ("source_to_report_reconciliation", risk.source_to_report_reconciliation, risk_sql.SOURCE_TO_REPORT_RECONCILIATION),
    ("loan_state_timeline", risk.loan_state_timeline, risk_sql.LOAN_STATE_TIMELINE),
    ("nightly_risk_build", nightly.nightly_risk_build, risk_sql.NIGHTLY_RISK_BUILD),
    ("table_materialize", source_jobs.table_materialize, risk_sql.TABLE_MATERIALIZE),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, con, name, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)
