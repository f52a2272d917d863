"""Bringing staged tables up to date with a day's rows gives what staging all rows gives."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from creditlake.operators import staging
from creditlake.sources.schemas import LOANS

OLD, NEW = (dt.datetime(2025, 6, d, 23, tzinfo=dt.timezone.utc) for d in (1, 2))


def _loan(loan_id, status, balance, loaded_at):
    given = {"loan_id": loan_id, "customer_id": "C1", "product_type": "consumer", "loan_status": status,
             "outstanding_balance": Decimal(balance), "loaded_at": loaded_at}
    return tuple(given.get(name) for name in LOANS.fieldNames())


def test_restaged_table_equals_staging_all_rows(spark):
    rows = [
        _loan("unchanged", "active", 1, OLD),
        _loan("changed", "active", 2, OLD), _loan("changed", " Closed", 3, NEW),
        _loan("now refused", "active", 4, OLD), _loan("now refused", "unheard of", 4, NEW),
        _loan("was refused", "unheard of", 5, OLD), _loan("was refused", "active", 5, NEW),
        _loan("now in conflict", "active", 6, OLD), _loan("now in conflict", "active", 7, NEW), _loan("now in conflict", "active", 8, NEW),
        _loan("new", "active", 9, NEW), _loan("new", "active", 9, NEW),
        _loan(None, "active", 10, NEW),
    ]
    raw = spark.createDataFrame(rows, LOANS)
    earlier, arrived = raw.filter(F.col("loaded_at") == F.lit(OLD)), raw.filter(F.col("loaded_at") == F.lit(NEW))
    restaged = staging.restage(staging.stage_loans(earlier).rows, arrived, "loan_id", staging.stage_loans).collect()
    assert sorted(r.loan_id for r in restaged) == ["changed", "new", "unchanged", "was refused"]
    assert set(restaged) == set(staging.stage_loans(raw).rows.collect())
