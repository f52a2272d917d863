"""DuckDB views of the sample tables and comparison of a Spark result with a SQL result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("branches", "provision_rates", "lgd_rates", "customers", "loans", "loan_payments", "customer_contacts",
          "run_events", "test_results", "column_catalog", "loan_status_history", "loan_recoveries")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql: str, cols: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in cols if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result and the SQL result hold the same rows (as multisets), column by column name."""
    cols, got = rows_of_spark(df)
    want = rows_of_sql(con, sql, cols)
    got_s, want_s = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    if got_s != want_s:
        extra = [r for r in got_s if r not in want_s][:5]
        lost = [r for r in want_s if r not in got_s][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; columns {cols}\n"
                             f"unexpected: {extra}\nmissing: {lost}")
