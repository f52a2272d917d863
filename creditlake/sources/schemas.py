"""Declared schemas of the lending sources, seeds and operations tables.

Schemas are declared, never inferred: a source whose stored types differ from
its declaration is refused by :func:`creditlake.sources.scan.read_declared`.
Money is ``decimal(18,2)``, rates are ``decimal(9,6)`` and timestamps are
instants (UTC on storage).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOANS = _schema(
    ("loan_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("account_id", T.StringType()),
    ("product_type", T.StringType()),
    ("origination_date", T.DateType()),
    ("maturity_date", T.DateType()),
    ("original_amount", MONEY),
    ("outstanding_balance", MONEY),
    ("interest_rate", RATE),
    ("collateral_value", MONEY),
    ("loan_status", T.StringType()),
    ("risk_rating", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

LOAN_PAYMENTS = _schema(
    ("payment_id", T.StringType()),
    ("loan_id", T.StringType()),
    ("due_date", T.DateType()),
    ("payment_date", T.DateType()),
    ("amount_due", MONEY),
    ("amount_paid", MONEY),
    ("principal_component", MONEY),
    ("interest_component", MONEY),
    ("days_past_due", T.IntegerType()),
    ("payment_status", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

CUSTOMERS = _schema(
    ("customer_id", T.StringType()),
    ("customer_type", T.StringType()),
    ("segment", T.StringType()),
    ("branch_id", T.StringType()),
    ("country", T.StringType()),
    ("registration_date", T.DateType()),
    ("is_active", T.BooleanType()),
    ("loaded_at", T.TimestampType()),
)

BRANCHES = _schema(
    ("branch_id", T.StringType()),
    ("branch_name", T.StringType()),
    ("region", T.StringType()),
    ("zone", T.StringType()),
    ("is_active", T.BooleanType()),
)

PROVISION_RATES = _schema(
    ("delinquency_bucket", T.StringType()),
    ("product_type", T.StringType()),
    ("stage", T.IntegerType()),
    ("rate", RATE),
)

LGD_RATES = _schema(
    ("product_type", T.StringType()),
    ("lgd_rate", RATE),
)

CUSTOMER_CONTACTS = _schema(
    ("customer_id", T.StringType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("dni", T.StringType()),
    ("iban", T.StringType()),
    ("home_address", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("gender", T.StringType()),
    ("nationality", T.StringType()),
    ("ip_address", T.StringType()),
    ("notes", T.StringType()),
)

RUN_EVENTS = _schema(
    ("event_id", T.StringType()),
    ("event_type", T.StringType()),
    ("received_at", T.TimestampType()),
    ("payload", T.StringType()),
)

TEST_RESULTS = _schema(
    ("run_id", T.LongType()),
    ("test_id", T.StringType()),
    ("model_name", T.StringType()),
    ("test_type", T.StringType()),
    ("severity", T.StringType()),
    ("status", T.StringType()),
    ("failures", T.IntegerType()),
    ("executed_at", T.TimestampType()),
    ("landed_at", T.TimestampType()),
    ("message", T.StringType()),
)

COLUMN_CATALOG = _schema(
    ("captured_on", T.DateType()),
    ("env", T.StringType()),
    ("table_name", T.StringType()),
    ("layer", T.StringType()),
    ("is_aggregate", T.BooleanType()),
    ("ordinal", T.IntegerType()),
    ("column_name", T.StringType()),
    ("data_type", T.StringType()),
    ("description", T.StringType()),
    ("classification", T.StringType()),
    ("pii_type", T.StringType()),
    ("masking_required", T.BooleanType()),
    ("mask_applied", T.BooleanType()),
    ("has_check", T.BooleanType()),
    ("access", T.StringType()),
    ("model_version", T.IntegerType()),
    ("deprecation_date", T.DateType()),
    ("upstream_table", T.StringType()),
    ("upstream_column", T.StringType()),
)

#: Declared schema of every table the library reads, by table name.
LOAN_STATUS_HISTORY = _schema(
    ("change_id", T.LongType()),
    ("loan_id", T.StringType()),
    ("effective_date", T.DateType()),
    ("loan_status", T.StringType()),
    ("outstanding_balance", MONEY),
    ("loaded_at", T.TimestampType()),
)

LOAN_RECOVERIES = _schema(
    ("recovery_id", T.LongType()),
    ("loan_id", T.StringType()),
    ("recovery_date", T.DateType()),
    ("amount", MONEY),
    ("channel", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

SOURCES: dict[str, T.StructType] = {
    "loans": LOANS,
    "loan_payments": LOAN_PAYMENTS,
    "customers": CUSTOMERS,
    "branches": BRANCHES,
    "provision_rates": PROVISION_RATES,
    "lgd_rates": LGD_RATES,
    "customer_contacts": CUSTOMER_CONTACTS,
    "run_events": RUN_EVENTS,
    "test_results": TEST_RESULTS,
    "column_catalog": COLUMN_CATALOG,
    "loan_status_history": LOAN_STATUS_HISTORY,
    "loan_recoveries": LOAN_RECOVERIES,
}

#: Sources whose rows carry a ``loaded_at`` load time (seeds and branches do not).
LOADED_SOURCES = ("loans", "loan_payments", "customers")
