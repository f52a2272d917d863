"""Recovery worklists: one manager per customer, even loads and gapless priorities."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from creditlake.operators.worklists import recovery_worklists
from creditlake.plans import risk

SCHEMA = "loan_id string, customer_id string, delinquency_bucket string, outstanding_balance decimal(18,2)"


def assert_even_worklists(rows, managers):
    """The rules of the worklists, checked row by row."""
    lists, loads = defaultdict(list), defaultdict(lambda: defaultdict(Decimal))
    for r in rows:
        lists[r.manager_no].append(r)
        loads[r.manager_no][r.customer_id] += max(r.outstanding_balance or Decimal(0), Decimal(0))
    assert set(lists) <= set(range(1, managers + 1))
    assert sum(len(c) for c in loads.values()) == len({r.customer_id for r in rows})
    least = min(sum(loads[m].values()) if m in loads else Decimal(0) for m in range(1, managers + 1))
    for m, customers in loads.items():
        with_load = [v for v in customers.values() if v > 0]
        assert not with_load or sum(with_load) - min(with_load) <= least
        order = sorted(lists[m], key=lambda r: (r.outstanding_balance is None, -(r.outstanding_balance or 0), r.loan_id))
        assert [r.priority for r in order] == list(range(1, len(order) + 1))


def _balances(kind: str, rng: random.Random) -> list[Decimal | None]:
    if kind == "equal":
        return [Decimal("100.00")] * 900
    if kind == "few":
        return [Decimal("5.00"), None]
    if kind == "one giant":
        return [Decimal("900000000.00")] + [Decimal(rng.randint(1, 10**5)) / 100 for _ in range(900)]
    values = [Decimal(int(rng.lognormvariate(12, 3)) + 1) / 100 for _ in range(1500)]
    return values + [None, Decimal("-3.50"), Decimal("0.00"), Decimal("-900.00")] * 3


@pytest.mark.parametrize("kind", ["equal", "few", "one giant", "spread"])
def test_loads_are_even_and_do_not_depend_on_row_order(spark, kind):
    rng = random.Random(kind)
    rows = [(f"L{i:05}", f"C{i if rng.random() < 0.7 else rng.randint(0, 40):05}", rng.choice(["31_60", "61_90"]), b)
            for i, b in enumerate(_balances(kind, rng))]
    first = recovery_worklists(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert sorted(r.loan_id for r in first) == [r[0] for r in rows]
    assert_even_worklists(first, 3)
    rng.shuffle(rows)
    assert set(recovery_worklists(spark.createDataFrame(rows, SCHEMA).repartition(5), 3).collect()) == set(first)


def test_no_loans_at_risk_give_no_worklists(spark):
    assert recovery_worklists(spark.createDataFrame([], SCHEMA), 3).collect() == []


@pytest.mark.parametrize("book", ["sf001", "odd"])
def test_every_loan_at_risk_is_on_a_worklist(spark, request, book):
    root = request.getfixturevalue(book)
    rows = risk.recovery_worklists(spark, root).collect()
    assert_even_worklists(rows, 20)
    snapshot = risk.fct_loan_daily_snapshot(spark, root).filter("delinquency_bucket in ('31_60', '61_90')")
    wanted = snapshot.select("loan_id", "customer_id", "delinquency_bucket", "outstanding_balance").collect()
    assert sorted((r.loan_id, r.customer_id, r.delinquency_bucket, str(r.outstanding_balance)) for r in rows) == sorted(
        (*r[:3], str(r.outstanding_balance)) for r in wanted)
