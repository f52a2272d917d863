"""Library metrics over small books built here: all six in one request, sliced, compared and carried from month to month."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from creditlake.operators import committee, library, snapshots

MAY, JUNE = dt.date(2025, 5, 31), dt.date(2025, 6, 30)


def facts(spark):
    book = [(dt.date(2025, 6, 15), "retail", "over_90", 500, "0.5"),  # not the month's last date
            (MAY, "retail", "current", 100, "0.01"), (JUNE, "retail", "over_90", 100, "0.5"), (JUNE, "retail", "31_60", 300, "0.1"),
            (JUNE, None, "current", None, "0.01")]
    paid = [(dt.date(2025, 6, 3), "retail", "1_30", 5, 50, 40), (dt.date(2025, 6, 20), "sme", "1_30", 9, 10, None), (dt.date(2025, 6, 21), "sme", "current", 0, 70, 70)]
    money = lambda x: None if x is None else Decimal(x)
    return {
        "portfolio": library.Fact(spark.createDataFrame([(d, s, b, money(v), Decimal(r)) for d, s, b, v, r in book],
                                                        "snapshot_date date, segment string, delinquency_bucket string, outstanding_balance decimal(18,2), provision_rate decimal(9,6)"), "snapshot_date", balances=True),
        "installments": library.Fact(spark.createDataFrame([(d, s, b, n, money(due), money(got)) for d, s, b, n, due, got in paid],
                                                           "due_date date, segment string, delinquency_bucket string, days_past_due int, amount_due decimal(18,2), amount_paid decimal(18,2)"), "due_date"),
    }


def values(rows, *keys):
    return {tuple(r[k] for k in keys): tuple(float(r[m]) if r[m] is not None else None for m in library.LIBRARY) for r in rows.collect()}


def test_all_six_metrics_in_one_request(spark):
    got = values(library.metric_table(facts(spark), library.LIBRARY, ["segment"], first=MAY, last=JUNE), "period_end", "segment")
    assert got == {  # npl, exposure, coverage, at-risk count, at-risk balance, recovery
        (MAY, "retail"): (0.0, 100.0, 0.01, 0.0, None, None),
        (JUNE, "retail"): (0.25, 400.0, 0.2, 1.0, 300.0, 0.8),
        (JUNE, None): (None, None, None, 0.0, None, None),
        (JUNE, "sme"): (None, None, None, 0.0, None, None),
    }
    quarter = values(library.metric_table(facts(spark), library.LIBRARY, [], grain="quarter", where="segment = 'retail'"), "period_end")
    assert quarter == {(JUNE,): (0.25, 400.0, 0.2, 1.0, 300.0, 0.8)}


def test_every_slicing_adds_up_to_the_same_total(spark):
    rows = library.sliced_metrics(facts(spark), library.LIBRARY, ["segment", "delinquency_bucket"], empty=0).collect()
    assert {r["sliced_by"] for r in rows} == {"", "segment", "delinquency_bucket", "segment,delinquency_bucket"}
    for end, total in ((MAY, 100), (JUNE, 400)):
        sums = {s: sum(r["total_exposure_ead"] for r in rows if r["period_end"] == end and r["sliced_by"] == s) for s in {r["sliced_by"] for r in rows}}
        assert set(sums.values()) == {total}


def test_definitions_are_compared_per_group(spark):
    npl, exposure = library.LIBRARY["npl_ratio"], library.LIBRARY["total_exposure_ead"]
    pairs = {"npl_ratio": (npl, replace(npl, numerator="if(delinquency_bucket <> 'current', outstanding_balance, 0)")), "exposure": (exposure, exposure)}
    groups = spark.createDataFrame([("retail",), ("retail",), ("sme",), (None,)], "segment string")
    rows = library.compared_metrics(facts(spark), pairs, "segment", groups).collect()
    assert {(r["metric"], r["segment"]): r["drifts"] for r in rows} == {("npl_ratio", "retail"): True, ("exposure", "retail"): False, ("npl_ratio", "sme"): False,
                                                                       ("exposure", "sme"): False, ("npl_ratio", None): False, ("exposure", None): False}


def test_stages_carry_from_month_to_month(spark):
    july = dt.date(2025, 7, 31)
    history = spark.createDataFrame([
        ("a", 1, dt.date(2025, 1, 1), "active"), ("a", 2, dt.date(2025, 6, 10), " Defaulted"), ("a", 2, dt.date(2025, 6, 10), " Defaulted"), ("a", 3, dt.date(2025, 7, 5), "ACTIVE"),
        ("b", 4, dt.date(2025, 6, 30), "defaulted"), ("b", 5, dt.date(2025, 6, 30), "closed"), ("c", 6, dt.date(2025, 6, 30), "defaulted"), (None, 7, MAY, "defaulted")],
        "loan_id string, change_id long, effective_date date, loan_status string")
    defaulted = snapshots.in_status_at(history, "defaulted", [MAY, JUNE, july])
    assert {tuple(r) for r in defaulted.collect()} == {("a", JUNE), ("c", JUNE), ("c", july)}
    book = spark.createDataFrame([(d, i, "consumer", status, b, Decimal(100)) for d, i, status, b in [
        (MAY, "a", "active", "current"), (JUNE, "a", "active", "current"), (july, "a", "active", "1_30"), (MAY, "c", "defaulted", "1_30"), (JUNE, "c", "defaulted", "1_30"), (july, "c", "defaulted", "1_30")]],
        "snapshot_date date, loan_id string, product_type string, loan_status string, delinquency_bucket string, outstanding_balance decimal(18,2)")
    rates = spark.createDataFrame([("current", None, 1, Decimal("0.01")), ("1_30", None, 1, Decimal("0.02")), ("over_90", None, 3, Decimal("0.5"))],
                                  "delinquency_bucket string, product_type string, stage int, rate decimal(9,6)")
    rows = committee.stage_migration(book, defaulted, rates, [MAY, JUNE, july]).collect()
    got = {(r["month_end"], r["from_stage"], r["to_stage"]): (r["loan_count"], float(r["provision_before"]), float(r["provision_after"]), float(r["provision_change"])) for r in rows}
    assert got == {(JUNE, 1, 3): (1, 1.0, 50.0, 49.0), (JUNE, None, 3): (1, 0.0, 50.0, 50.0), (july, 3, 1): (1, 50.0, 2.0, -48.0), (july, 3, 3): (1, 50.0, 50.0, 0.0)}
