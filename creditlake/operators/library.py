"""The metric library: metrics as data, evaluated together, sliced freely and compared with other definitions.

A metric names a fact and says in SQL what each of its rows adds to the numerator and, for a
ratio, to the denominator. A request may mix metrics of several facts: each fact is summed by itself, the sums
meet in one table by their dimensions (null is a value like any other), and ratios divide last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.functions.buckets import AT_RISK_BUCKETS, ratio
from creditlake.operators.metrics import MONEY_SUM


@dataclass(frozen=True)
class Metric:
    """A sum (``denominator`` None) or a ratio of two sums over the rows of ``fact`` that ``rows`` selects."""

    fact: str
    numerator: str
    denominator: str | None = None
    rows: str = "true"
    type: str = MONEY_SUM

    def sums(self, name: str) -> list[Column]:
        """The metric's two sums over the fact's rows."""
        add = lambda expression: F.sum(F.when(F.expr(self.rows), F.expr(expression)))
        return [add(self.numerator).alias(f"{name}.over"), add(self.denominator or "0").alias(f"{name}.under")]

    def value(self, name: str, empty: int | None) -> Column:
        """The metric from its sums; a numerator over nothing counts as ``empty``, a count as 0, a zero denominator gives null."""
        over = F.col(f"`{name}.over`")
        if self.denominator is None:
            missing = 0 if self.type == "bigint" else empty
            return (over if missing is None else F.coalesce(over, F.lit(missing))).cast(self.type).alias(name)
        return ratio(over if empty is None else F.coalesce(over, F.lit(empty)), F.col(f"`{name}.under`")).alias(name)


@dataclass(frozen=True)
class Fact:
    """Rows to sum and their date. A fact of balances counts only on the last date of each period."""

    rows: DataFrame
    date: str
    balances: bool = False


_AT_RISK = f"delinquency_bucket in {AT_RISK_BUCKETS}"

#: The central definitions, over portfolio snapshots with their provision rates and over installments.
LIBRARY: Mapping[str, Metric] = {
    "npl_ratio": Metric("portfolio", "if(delinquency_bucket = 'over_90', outstanding_balance, 0)", "outstanding_balance"),
    "total_exposure_ead": Metric("portfolio", "outstanding_balance"),
    "provision_coverage_ratio": Metric("portfolio", "outstanding_balance * provision_rate", "outstanding_balance"),
    "loans_at_risk_count": Metric("portfolio", "1", rows=_AT_RISK, type="bigint"),
    "loans_at_risk_balance": Metric("portfolio", "outstanding_balance", rows=_AT_RISK),
    "recovery_rate": Metric("installments", "amount_paid", "amount_due", rows="days_past_due > 0"),
}


def metric_sums(facts: Mapping[str, Fact], metrics: Mapping[str, Metric], by: Sequence[str], first: dt.date | None = None,
                last: dt.date | None = None, grain: str = "month", where: str = "true") -> DataFrame:
    """Sums of all metrics by ``period_end`` and the dimensions ``by``, one table with rows of every fact.

    Periods run from the one of ``first`` to the one of ``last``. Balances don't add up over days, so a fact of balances
    is read on its last date in each period, chosen before ``where`` selects rows.
    """
    parts = []
    for name in sorted({m.fact for m in metrics.values()}):
        fact = facts[name]
        period = F.trunc(fact.date, grain)
        rows = fact.rows
        if first is not None:
            rows = rows.filter(period >= F.trunc(F.lit(first), grain))
        if last is not None:
            rows = rows.filter(period <= F.trunc(F.lit(last), grain))
        if fact.balances:
            closing = rows.groupBy(period.alias("_period")).agg(F.max(fact.date).alias(fact.date)).select(fact.date)
            # One date a period: bounded by the request, not by the data.
            rows = rows.join(F.broadcast(closing), fact.date, "left_semi")
        end = F.date_sub(F.add_months(period, {"month": 1, "quarter": 3, "year": 12}[grain]), 1)
        parts.append(rows.filter(where).groupBy(end.alias("period_end"), *by)
                     .agg(*[s for key, m in metrics.items() if m.fact == name for s in m.sums(key)]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _summed_again(metrics: Mapping[str, Metric]) -> list[Column]:
    return [F.sum(f"`{name}.{part}`").alias(f"{name}.{part}") for name in metrics for part in ("over", "under")]


def metric_table(facts: Mapping[str, Fact], metrics: Mapping[str, Metric], by: Sequence[str], empty: int | None = None, **request) -> DataFrame:
    """Several metrics side by side: one row per ``period_end`` and values of ``by`` found in any of their facts.

    ``request`` takes the periods, grain and row filter of :func:`metric_sums`.
    """
    sums = metric_sums(facts, metrics, by, **request)
    return (sums.groupBy("period_end", *by).agg(*_summed_again(metrics))
            .select("period_end", *by, *[m.value(name, empty) for name, m in metrics.items()]))


def sliced_metrics(facts: Mapping[str, Fact], metrics: Mapping[str, Metric], by: Sequence[str], empty: int | None = None, **request) -> DataFrame:
    """The metrics for every subset of ``by``: a column that isn't part of a row's slicing is null, and ``sliced_by`` names those that are.

    The facts are read once and summed by all dimensions; the other slicings add up those sums.
    """
    sums = metric_sums(facts, metrics, by, **request)
    subsets = [[d for i, d in enumerate(by) if n >> i & 1] for n in range(1 << len(by))]
    sliced_by = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in by])
    return (sums.groupingSets([["period_end", *subset] for subset in subsets], "period_end", *by)
            .agg(*_summed_again(metrics), sliced_by.alias("sliced_by"))
            .select("period_end", "sliced_by", *by, *[m.value(name, empty) for name, m in metrics.items()]))


def compared_metrics(facts: Mapping[str, Fact], pairs: Mapping[str, tuple[Metric, Metric]], by: str, groups: DataFrame | None = None,
                     tolerance: float = 1e-6, relative: bool = True) -> DataFrame:
    """Each metric's canonical and candidate definition over the same rows: metric, ``by``, both values and ``drifts``.

    All definitions over a fact are summed in one pass. ``groups`` holds the values of ``by`` to report, whether a fact
    has rows for them or not; by default, those found in any fact are. Values drift if they differ by more than
    ``tolerance`` (of the canonical one's size, if ``relative``), or if exactly one is null.
    """
    both = {f"{name}/{side}": m for name, pair in pairs.items() for side, m in zip(("canonical", "candidate"), pair, strict=True)}
    parts = [facts[fact].rows.groupBy(by).agg(*[s for name, m in both.items() if m.fact == fact for s in m.sums(name)])
             for fact in sorted({m.fact for m in both.values()})]
    if groups is not None:
        parts.append(groups.select(by, F.lit(True).alias("_wanted")).distinct())
    met = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    wanted = F.lit(True) if groups is None else F.coalesce(F.max("_wanted"), F.lit(False))
    values = (met.groupBy(by).agg(*_summed_again(both), wanted.alias("_wanted")).filter("_wanted")
              .select(by, *[m.value(name, None).cast("double").alias(name) for name, m in both.items()]))
    canonical, candidate = F.col("canonical_value"), F.col("candidate_value")
    allowed = tolerance * F.abs(canonical) if relative else F.lit(tolerance)
    apart = (F.abs(candidate - canonical) > allowed) | (canonical.isNull() != candidate.isNull())
    rows = [F.struct(F.lit(name).alias("metric"), F.col(by), F.col(f"`{name}/canonical`").alias("canonical_value"), F.col(f"`{name}/candidate`").alias("candidate_value"))
            for name in pairs]
    return values.select(F.inline(F.array(*rows))).withColumn("drifts", F.coalesce(apart, F.lit(False)))
