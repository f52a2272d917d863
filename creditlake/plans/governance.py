"""Governance jobs: column classification, lineage, audits, drift, attestation and masking.

Catalog jobs read the column catalog; value jobs read customer contacts and
return counts, ids or masked rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import masking
from creditlake.operators import catalog, privacy
from creditlake.operators.quality import TIERS
from creditlake.session import warehouse_for
from creditlake.sources import sinks
from creditlake.sources.scan import SourceBook, read_as_stored
from creditlake.sources.schemas import SOURCES

#: The two catalog captures of the sample lake: the declared and the observed schemas.
DECLARED_ON = dt.date(2025, 6, 29)
OBSERVED_ON = dt.date(2025, 6, 30)

#: PII type of each personal-data column of customer contacts.
CONTACT_TAGS = {
    "full_name": "name",
    "email": "email",
    "phone": "phone",
    "dni": "national_id",
    "iban": "financial",
    "home_address": "address",
    "date_of_birth": "date_of_birth",
    "ip_address": "digital_id",
}

#: Columns that get pseudonyms in a copy for development.
COPY_KEYS = ("customer_id", "loan_id", "account_id", "payment_id", "email")

#: Lowest governance tier that requires the classification review.
REVIEW_TIER = "standard"


def _catalog(spark: SparkSession, root: str, on: dt.date = OBSERVED_ON) -> DataFrame:
    return catalog.capture(SourceBook(root).read(spark, "column_catalog"), on)


def _contacts(spark: SparkSession, root: str) -> DataFrame:
    return SourceBook(root).read(spark, "customer_contacts")


def classify_columns(spark: SparkSession, root: str, on: dt.date = OBSERVED_ON) -> DataFrame:
    """Name-pattern labels of every catalog column."""
    return catalog.classify_columns(_catalog(spark, root, on))


def inherit_classification(spark: SparkSession, root: str, on: dt.date = OBSERVED_ON) -> DataFrame:
    """Labels inherited through lineage; the strictest wins."""
    return catalog.inherit_classification(_catalog(spark, root, on))


def classification_audit(spark: SparkSession, root: str, on: dt.date = OBSERVED_ON) -> DataFrame:
    """Unlabelled mart columns and PII-pattern columns labelled below pii."""
    return catalog.classification_audit(_catalog(spark, root, on))


def unmasked_pii_exposure(spark: SparkSession, root: str, on: dt.date = OBSERVED_ON) -> DataFrame:
    """Production mart PII without masking."""
    return catalog.unmasked_pii_exposure(_catalog(spark, root, on))


def schema_drift(spark: SparkSession, root: str, declared_on: dt.date = DECLARED_ON,
                 observed_on: dt.date = OBSERVED_ON) -> DataFrame:
    """Column changes between the declared and observed captures."""
    return catalog.schema_drift(_catalog(spark, root, declared_on), _catalog(spark, root, observed_on))


def breaking_changes(spark: SparkSession, root: str, declared_on: dt.date = DECLARED_ON,
                     observed_on: dt.date = OBSERVED_ON) -> DataFrame:
    """Breaking changes to public tables that lack a new version and deprecation date."""
    declared, observed = _catalog(spark, root, declared_on), _catalog(spark, root, observed_on)
    return catalog.breaking_changes(catalog.schema_drift(declared, observed), declared, observed)


def attestation(spark: SparkSession, root: str, on: dt.date = OBSERVED_ON) -> DataFrame:
    """PASS, FAIL or N/A per mart table and governance check."""
    return catalog.attestation(_catalog(spark, root, on))


def sample_distinct_values(spark: SparkSession, root: str, env: str = "dev", limit: int = 100) -> DataFrame:
    """Sample values of the contact text columns that no name pattern classifies."""
    contacts = _contacts(spark, root)
    return privacy.sample_distinct_values(contacts, unclassified_text_columns(spark, contacts), limit, env)


def unclassified_text_columns(spark: SparkSession, df: DataFrame) -> list[str]:
    """Text columns of ``df`` whose names match no classification pattern (nor the quasi ones)."""
    names = spark.createDataFrame([(c, False) for c in privacy.text_columns(df)],
                                  "column_name string, is_aggregate boolean")
    labelled = catalog.classify_columns(names.select(F.lit(None).cast("string").alias("env"),
                                                     F.lit(None).cast("string").alias("table_name"), "*"))
    return [r["column_name"] for r in labelled.filter(F.col("matched_pattern").isNull()).collect()]


def pii_value_scan(spark: SparkSession, root: str) -> DataFrame:
    """Pattern-match counts over every row of every contact text column but the id."""
    contacts = _contacts(spark, root)
    return privacy.pii_value_scan(contacts, privacy.text_columns(contacts, exclude=("customer_id",)))


def quasi_identifier_risk(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Gender, nationality and birth-year combinations shared by fewer than ``k`` contacts."""
    contacts = _contacts(spark, root).select("gender", "nationality",
                                             F.year("date_of_birth").alias("birth_year"))
    return privacy.quasi_identifier_risk(contacts, ["gender", "nationality", "birth_year"], k)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Contacts whose notes hold a service token or a placeholder secret."""
    return privacy.secret_scan(_contacts(spark, root), "customer_id", "notes")


def apply_masking(spark: SparkSession, root: str) -> DataFrame:
    """Customer contacts with every personal-data column masked by its type."""
    return masking.apply_masking(_contacts(spark, root), CONTACT_TAGS)


def dev_environment_copy(spark: SparkSession, root: str, salt: str = "dev-copy", env: str = "dev_copy") -> DataFrame:
    """Copies customers, contacts, loans and payments into ``env`` without any real customer; returns the loans.

    Ids, and e-mail addresses, become pseudonyms, so every join and every orphan stays as it was.
    Other personal data is masked by its type, and free text, which may name people, is left out.
    """
    wh = warehouse_for(spark, root, env)
    copies = {}
    for table in ("customers", "customer_contacts", "loans", "loan_payments"):
        rows = SourceBook(root).read(spark, table)
        hidden = {c: masking.pseudonym(F.col(c), salt) for c in COPY_KEYS if c in rows.columns}
        if table == "customer_contacts":
            masked = masking.apply_masking(rows, {c: kind for c, kind in CONTACT_TAGS.items() if c not in hidden})
            rows = masked.withColumn("notes", F.lit(None).cast("string"))
        copies[table] = sinks.materialize(rows.withColumns(hidden), wh.path(table))
    return copies["loans"]


def classification_review(spark: SparkSession, root: str, tier: str = REVIEW_TIER, env: str = "dev",
                          on: dt.date = OBSERVED_ON) -> DataFrame:
    """The classification review: label, inherit, scan what stays unlabelled, report findings.

    Skipped (empty) below the review tier. Proposed labels and findings are
    written for review; value sampling and scanning run outside production
    only and leave nothing but counts.
    """
    schema = "env string, table_name string, column_name string, finding string, severity string"
    if TIERS.index(tier) < TIERS.index(REVIEW_TIER):
        return spark.createDataFrame([], schema)
    cat = _catalog(spark, root, on)
    wh = warehouse_for(spark, root)
    sinks.materialize(catalog.classify_columns(cat), wh.path("proposed_classification"))
    sinks.materialize(catalog.inherit_classification(cat), wh.path("inherited_classification"))
    if env != "prod":
        contacts = _contacts(spark, root)
        unlabelled = unclassified_text_columns(spark, contacts)
        sampled = (privacy.sample_distinct_values(contacts, unlabelled, env=env)
                   .groupBy("column_name").agg(F.count("*").alias("sampled_values")))
        counts = privacy.pii_value_scan(contacts, unlabelled).join(F.broadcast(sampled), "column_name", "left")
        sinks.materialize(counts.fillna(0, ["sampled_values"]), wh.path("value_scan_counts"))
    findings = catalog.classification_audit(cat).unionByName(
        catalog.unmasked_pii_exposure(cat).select("env", "table_name", "column_name",
                                                  F.lit("unmasked_pii").alias("finding"),
                                                  F.lit("CRITICAL").alias("severity")))
    return sinks.materialize(findings, wh.path("classification_findings"))


#: Words in a column's name or description that suggest personal data or confidential data.
PERSONAL_WORDS = ("email", "correo", "phone", "telefono", "nombre", "name", "address", "direccion",
                  "birth", "nacimiento", "passport", "identity", "identidad", "dni", "iban", "ip")
CONFIDENTIAL_WORDS = ("balance", "saldo", "salary", "income", "score", "rating", "provision", "collateral",
                      "exposure", "rate", "amount", "importe")
#: Words for columns that people write into freely.
FREE_TEXT_WORDS = ("notes", "notas", "note", "comment", "comments", "comentario", "comentarios", "message", "text", "texto", "remarks", "observaciones")


def column_sensitivity_judgment(spark: SparkSession, root: str, on: dt.date = OBSERVED_ON) -> DataFrame:
    """A proposed label, with its reason, for each column no name pattern classifies.

    Judged from the words of the name and the description, then the grain: words for
    personal data propose ``pii``, words for money, risk or free text, which can hold
    anything, ``confidential``; otherwise aggregate tables propose ``public`` and row-level
    tables ``internal``. Proposals are for review and never overwrite a label.
    """
    cat = _catalog(spark, root, on)
    unmatched = catalog.classify_columns(cat).filter(F.col("matched_pattern").isNull() & ~F.col("quasi_identifier"))
    rows = cat.join(unmatched.select("env", "table_name", "column_name"), ["env", "table_name", "column_name"],
                    "left_semi")
    spoken = F.lower(F.concat_ws(" ", F.regexp_replace("column_name", r"([a-z])([A-Z])", "$1 $2"), "description"))
    words = F.split(F.regexp_replace(spoken, r"[^a-z0-9áéíóúñ]+", " "), " ")
    personal = F.arrays_overlap(words, F.array(*[F.lit(w) for w in PERSONAL_WORDS]))
    confidential = F.arrays_overlap(words, F.array(*[F.lit(w) for w in CONFIDENTIAL_WORDS]))
    free_text = F.arrays_overlap(words, F.array(*[F.lit(w) for w in FREE_TEXT_WORDS])) & (F.col("data_type") == "string")
    aggregate = F.coalesce(F.col("is_aggregate"), F.lit(False))
    proposed = (F.when(personal, F.lit("pii")).when(confidential | free_text, F.lit("confidential"))
                .when(aggregate, F.lit("public")).otherwise(F.lit("internal")))
    reason = (F.when(personal, F.lit("words for personal data"))
              .when(confidential, F.lit("words for money or risk"))
              .when(free_text, F.lit("free text"))
              .when(aggregate, F.lit("aggregate grain")).otherwise(F.lit("row-level grain")))
    return rows.select("env", "table_name", "column_name", "classification",
                       proposed.alias("proposed_classification"), reason.alias("reason"))


def change_impact(spark: SparkSession, root: str, declared_on: dt.date = DECLARED_ON, observed_on: dt.date = OBSERVED_ON) -> DataFrame:
    """Tables changed since the last capture and all tables built from them."""
    return catalog.change_impact(_catalog(spark, root, declared_on), _catalog(spark, root, observed_on))


def catalog_capture(spark: SparkSession, root: str, on: dt.date = OBSERVED_ON, env: str = "prod") -> DataFrame:
    """Capture the columns of the live tables, store them by date, and report where they differ from the declared ones.

    The capture goes to ``column_captures``, a partition per date that ``schema_drift`` can compare with
    another; its drift from the declared schemas goes to ``declared_drift``.
    """
    book, wh = SourceBook(root), warehouse_for(spark, root)
    captured = catalog.capture_tables({t: read_as_stored(spark, book.path(t)) for t in sorted(SOURCES)})
    path = wh.path("column_captures")
    sinks.insert_overwrite(captured.withColumns({"captured_on": F.lit(on), "env": F.lit(env)}), path, ["captured_on"])
    stored = spark.read.parquet(path).filter(F.col("captured_on") == F.lit(on))
    declared = spark.createDataFrame([(env, t, i, f.name, f.dataType.simpleString()) for t, s in SOURCES.items() for i, f in enumerate(s.fields, 1)],
                                     "env string, table_name string, ordinal int, column_name string, data_type string")
    sinks.materialize(catalog.schema_drift(declared, stored), wh.path("declared_drift"))
    return stored.select("table_name", "ordinal", "column_name", "data_type", "row_count", "null_count")
