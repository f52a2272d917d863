"""Column catalog governance: classification, lineage inheritance, audits, drift and attestation.

The catalog is a table with one row per column of every warehouse table and
capture date. Name classification is a pure projection: the pattern list is a
literal array evaluated with higher-order functions, so it needs neither a
join nor a shuffle and scales with the catalog alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.functions.patterns import (
    CONFIDENTIAL_PATTERNS,
    DIRECT_PATTERNS,
    LABELS,
    QUASI_PATTERNS,
    ROW_LEVEL_ONLY,
)
from creditlake.session import cut_lineage

CLASS_DIRECT, CLASS_CONFIDENTIAL, CLASS_QUASI = 0, 1, 2


def pattern_table() -> list[tuple[int, str, str | None]]:
    """(class rank, pattern, category) for every name pattern; lower rank wins."""
    rows = [(CLASS_DIRECT, p, t) for t, ps in DIRECT_PATTERNS.items() for p in ps]
    rows += [(CLASS_CONFIDENTIAL, p, t) for t, ps in CONFIDENTIAL_PATTERNS.items() for p in ps]
    rows += [(CLASS_QUASI, p, "customer_id" if p == "customer_id" else None) for p in QUASI_PATTERNS]
    return rows


def _best_match(name: Column, is_aggregate: Column) -> Column:
    """The winning pattern for a column name: direct, then confidential, then quasi; longest; first."""
    candidates = F.array(*[
        F.struct(F.lit(rank).alias("rank"), F.lit(-len(p)).alias("neg_len"), F.lit(p).alias("pattern"),
                 F.lit(cat).cast("string").alias("category"))
        for rank, p, cat in pattern_table()])
    lowered = F.lower(name)
    aggregate = F.coalesce(is_aggregate, F.lit(False))
    row_level = F.array(*[F.lit(p) for p in ROW_LEVEL_ONLY])
    matches = F.filter(candidates, lambda x: F.contains(lowered, x["pattern"])
                       & ~(aggregate & F.array_contains(row_level, x["pattern"])))
    return F.array_min(matches)


def classify_columns(catalog: DataFrame) -> DataFrame:
    """Label columns by name: ``pii`` for direct identifiers, ``confidential``, or a flagged quasi-identifier.

    A quasi-identifier match leaves the classification NULL and sets
    ``quasi_identifier``, except ``customer_id`` outside aggregate tables,
    which is ``pii``. No match leaves everything NULL.
    """
    best = _best_match(F.col("column_name"), F.col("is_aggregate"))
    rank = best["rank"]
    classification = (F.when(rank == CLASS_DIRECT, F.lit("pii"))
                      .when(rank == CLASS_CONFIDENTIAL, F.lit("confidential"))
                      .when((rank == CLASS_QUASI) & (best["pattern"] == "customer_id"), F.lit("pii")))
    return catalog.select(
        "env", "table_name", "column_name",
        classification.alias("classification"),
        best["category"].alias("category"),
        best["pattern"].alias("matched_pattern"),
        F.coalesce(rank == CLASS_QUASI, F.lit(False)).alias("quasi_identifier"))


def strictness(label: Column) -> Column:
    """Strictness of a label: pii 4, confidential 3, internal 2, public 1, NULL or unknown 0."""
    out = F.lit(0)
    for i, name in enumerate(reversed(LABELS), start=1):
        out = F.when(label == name, F.lit(i)).otherwise(out)
    return out


def label_of(level: Column) -> Column:
    """Inverse of :func:`strictness`."""
    out = F.lit(None).cast("string")
    for i, name in enumerate(reversed(LABELS), start=1):
        out = F.when(level == i, F.lit(name)).otherwise(out)
    return out


def inherit_classification(catalog: DataFrame) -> DataFrame:
    """Effective label: the strictest of a column's own label and all its upstream columns' labels.

    Each column points to an ancestor and takes its label if stricter; then it
    points to that ancestor's ancestor. So the distance doubles with every round, and a
    chain of a thousand tables takes ten. A round that changes no label is the last,
    also where lineage runs in a circle. Columns without an upstream column stand aside.
    """
    scope = ["env", "captured_on"]
    current = catalog.select(*scope, "table_name", "column_name", "upstream_table", "upstream_column",
                             F.col("classification").alias("recorded"), strictness(F.col("classification")).alias("level"))
    traced = F.col("upstream_table").isNotNull() & F.col("upstream_column").isNotNull()
    while True:
        ancestors = current.select(*scope, F.col("table_name").alias("upstream_table"), F.col("column_name").alias("upstream_column"),
                                   F.col("level").alias("up_level"), F.col("upstream_table").alias("next_table"),
                                   F.col("upstream_column").alias("next_column"))
        stricter = F.coalesce(F.col("up_level") > F.col("level"), F.lit(False))
        moved = (current.filter(traced).join(ancestors, [*scope, "upstream_table", "upstream_column"], "left")
                 .select(*scope, "table_name", "column_name", F.col("next_table").alias("upstream_table"),
                         F.col("next_column").alias("upstream_column"), "recorded",
                         F.greatest("level", F.coalesce("up_level", F.lit(0))).alias("level"), stricter.alias("changed")))
        stepped = cut_lineage(moved.unionByName(current.filter(~traced).withColumn("changed", F.lit(False))))
        current = stepped.drop("changed")
        if stepped.filter("changed").isEmpty():
            return current.select("env", "table_name", "column_name", F.col("recorded").alias("recorded_classification"),
                                  label_of(F.col("level")).alias("effective_classification"))


def classification_audit(catalog: DataFrame) -> DataFrame:
    """CRITICAL findings: unlabelled mart columns, and PII-pattern columns labelled below ``pii``."""
    labelled = classify_columns(catalog).select("env", "table_name", "column_name",
                                                F.col("classification").alias("by_name"))
    rows = catalog.select("env", "table_name", "column_name", "layer", "classification").join(
        labelled, ["env", "table_name", "column_name"], "left")
    unlabelled = rows.filter((F.col("layer") == "mart") & F.col("classification").isNull()).select(
        "env", "table_name", "column_name", F.lit("unlabelled_mart_column").alias("finding"))
    below = rows.filter((F.col("by_name") == "pii") & ~F.coalesce(F.col("classification") == "pii", F.lit(False))
                        ).select("env", "table_name", "column_name", F.lit("pii_below_pii").alias("finding"))
    return unlabelled.unionByName(below).withColumn("severity", F.lit("CRITICAL"))


def _not_true(c: str) -> Column:
    return ~F.coalesce(F.col(c), F.lit(False))


def _pass_fail(c: Column) -> Column:
    return F.when(c, F.lit("PASS")).otherwise(F.lit("FAIL"))


def unmasked_pii_exposure(catalog: DataFrame) -> DataFrame:
    """Production mart PII columns lacking the masking flag or an applied mask."""
    return (catalog.filter((F.col("env") == "prod") & (F.col("layer") == "mart")
                           & (F.col("classification") == "pii")
                           & (_not_true("masking_required") | _not_true("mask_applied")))
            .select("env", "table_name", "column_name", "masking_required", "mask_applied"))


def schema_drift(declared: DataFrame, observed: DataFrame) -> DataFrame:
    """Dropped, added, retyped and probably renamed columns between two catalog captures.

    Only tables present in both captures are compared. A dropped and an added
    column of one table with the same position and type are one rename.
    """
    tables = declared.select("env", "table_name").distinct().join(
        observed.select("env", "table_name").distinct(), ["env", "table_name"], "inner")
    d = declared.join(tables, ["env", "table_name"], "left_semi").select(
        "env", "table_name", "column_name", F.col("ordinal").alias("d_ordinal"), F.col("data_type").alias("old_type"))
    o = observed.join(tables, ["env", "table_name"], "left_semi").select(
        "env", "table_name", "column_name", F.col("ordinal").alias("o_ordinal"), F.col("data_type").alias("new_type"))
    both = d.join(o, ["env", "table_name", "column_name"], "full_outer")
    retyped = both.filter(F.col("old_type").isNotNull() & F.col("new_type").isNotNull()
                          & (F.col("old_type") != F.col("new_type"))).select(
        "env", "table_name", F.lit("retyped").alias("change"), "column_name",
        F.lit(None).cast("string").alias("new_column_name"), "old_type", "new_type")
    dropped = both.filter(F.col("new_type").isNull() & F.col("o_ordinal").isNull()).select(
        "env", "table_name", "column_name", F.col("d_ordinal").alias("ordinal"), "old_type")
    added = both.filter(F.col("old_type").isNull() & F.col("d_ordinal").isNull()).select(
        "env", "table_name", F.col("column_name").alias("new_column_name"), F.col("o_ordinal").alias("ordinal"),
        F.col("new_type"))
    adds = added.select(F.col("env").alias("a_env"), F.col("table_name").alias("a_table"),
                        "new_column_name", F.col("ordinal").alias("a_ordinal"), "new_type")
    pairs = (dropped.join(adds, (F.col("env") == F.col("a_env")) & (F.col("table_name") == F.col("a_table"))
                          & (F.col("ordinal") == F.col("a_ordinal")) & (F.col("old_type") == F.col("new_type")),
                          "inner")
             .select("env", "table_name", "column_name", "new_column_name", "old_type", "new_type"))
    renamed = pairs.select("env", "table_name", F.lit("renamed").alias("change"), "column_name",
                           "new_column_name", "old_type", "new_type")
    only_dropped = dropped.join(pairs.select("env", "table_name", "column_name"),
                                ["env", "table_name", "column_name"], "left_anti").select(
        "env", "table_name", F.lit("dropped").alias("change"), "column_name",
        F.lit(None).cast("string").alias("new_column_name"), "old_type", F.lit(None).cast("string").alias("new_type"))
    only_added = added.join(pairs.select("env", "table_name", "new_column_name"),
                            ["env", "table_name", "new_column_name"], "left_anti").select(
        "env", "table_name", F.lit("added").alias("change"), F.col("new_column_name").alias("column_name"),
        "new_column_name", F.lit(None).cast("string").alias("old_type"), "new_type")
    return retyped.unionByName(renamed).unionByName(only_dropped).unionByName(only_added)


def breaking_changes(drift: DataFrame, declared: DataFrame, observed: DataFrame) -> DataFrame:
    """CRITICAL for a drop, rename or type change on a public table without a new version and deprecation date."""
    new_side = observed.groupBy("env", "table_name").agg(
        F.max(F.col("access") == "public").alias("public"),
        F.max(F.coalesce(F.col("model_version"), F.lit(0))).alias("new_version"),
        F.max("deprecation_date").alias("deprecation_date"))
    old_side = declared.groupBy("env", "table_name").agg(
        F.max(F.coalesce(F.col("model_version"), F.lit(0))).alias("old_version"))
    tables = new_side.join(old_side, ["env", "table_name"], "left")
    covered = ((F.col("new_version") > F.coalesce(F.col("old_version"), F.lit(0)))
               & F.col("deprecation_date").isNotNull())
    exposed = tables.filter(F.coalesce(F.col("public"), F.lit(False)) & ~covered).select("env", "table_name")
    return (drift.filter(F.col("change").isin("dropped", "renamed", "retyped"))
            .join(exposed, ["env", "table_name"], "left_semi")
            .select("env", "table_name", "column_name", "change", F.lit("CRITICAL").alias("severity")))


def attestation(catalog: DataFrame, coverage: float = 0.8) -> DataFrame:
    """PASS, FAIL or N/A per mart table for contract, classification, test coverage, freshness, versioning.

    Contract and freshness results are not recorded in a catalog and are
    reported N/A.
    """
    marts = catalog.filter(F.col("layer") == "mart")
    per_table = marts.groupBy("env", "table_name").agg(
        F.min(F.col("classification").isNotNull()).alias("all_labelled"),
        F.avg(F.coalesce(F.col("has_check"), F.lit(False)).cast("double")).alias("checked_share"),
        F.max(F.col("access") == "public").alias("public"),
        F.max(F.col("model_version").isNotNull()).alias("versioned"))
    results = per_table.select(
        "env", "table_name",
        F.lit("N/A").alias("contract"),
        _pass_fail(F.col("all_labelled")).alias("classification"),
        _pass_fail(F.col("checked_share") >= coverage).alias("test_coverage"),
        F.lit("N/A").alias("freshness"),
        F.when(~F.coalesce(F.col("public"), F.lit(False)), F.lit("N/A"))
        .otherwise(_pass_fail(F.coalesce(F.col("versioned"), F.lit(False)))).alias("versioning"))
    return results.unpivot(["env", "table_name"],
                           ["contract", "classification", "test_coverage", "freshness", "versioning"],
                           "check_name", "result")


def capture(catalog: DataFrame, captured_on: dt.date) -> DataFrame:
    """The catalog rows of one capture date."""
    return catalog.filter(F.col("captured_on") == F.lit(captured_on))


def change_impact(declared: DataFrame, observed: DataFrame) -> DataFrame:
    """Tables that changed between two captures and all tables built from them, with the references that break.

    ``hops`` is the fewest dependency steps to a changed table. Each round takes the tables one
    step further that were not reached before, so dependency cycles end by themselves.
    """
    table = ["env", "table_name"]
    old, new = declared.select(*table).distinct(), observed.select(*table).distinct()
    changed = (schema_drift(declared, observed).select(*table).unionByName(old.join(new, table, "left_anti"))
               .unionByName(new.join(old, table, "left_anti")).distinct())
    uses = cut_lineage(observed.filter("upstream_table is not null").select(*table, "upstream_table").distinct())
    reached = frontier = cut_lineage(changed.withColumn("hops", F.lit(0)))
    while not frontier.isEmpty():
        built = frontier.select("env", F.col("table_name").alias("upstream_table"), (F.col("hops") + 1).alias("hops"))
        frontier = cut_lineage(uses.join(built, ["env", "upstream_table"]).select(*table, "hops").distinct().join(reached, table, "left_anti"))
        reached = cut_lineage(reached.unionByName(frontier))
    columns = observed.select("env", F.col("table_name").alias("upstream_table"), F.col("column_name").alias("upstream_column"))
    broken = (observed.filter("upstream_table is not null").select(*table, "upstream_table", "upstream_column")
              .join(columns, ["env", "upstream_table", "upstream_column"], "left_anti").groupBy(*table).count())
    return (reached.join(new, table, "left_semi").join(broken, table, "left")
            .select(*table, "hops", F.coalesce("count", F.lit(0)).alias("broken_columns")))


def capture_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table as it is stored: position, name, type, row count and nulls.

    Each table is scanned once, for counts alone.
    """
    found = None
    for name, df in tables.items():
        columns = [F.struct(F.lit(name).alias("table_name"), F.lit(i).alias("ordinal"), F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("n").alias("row_count"),
                            (F.col("n") - F.col(f"n{i}")).alias("null_count")) for i, f in enumerate(df.schema.fields, 1)]
        counts = df.agg(F.count(F.lit(1)).alias("n"), *[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(df.schema.fields, 1)])
        part = counts.select(F.inline(F.array(*columns)))
        found = part if found is None else found.unionByName(part)
    return found
