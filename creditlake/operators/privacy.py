"""Value-level personal-data discovery: sampling, pattern scans, k-anonymity and secrets.

Scans return counts or ids only; sampled values are returned to the caller
and never written. Sampling is refused on production.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.functions.patterns import ISO_DATE, PLACEHOLDER_SECRETS, SERVICE_TOKEN, VALUE_PATTERNS


class SamplingRefused(PermissionError):
    """Value sampling was requested where it is not allowed."""


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the string columns of ``df``, minus ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _unpivot_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("cv")
    ).select("cv.column_name", "cv.value")


def sample_distinct_values(df: DataFrame, columns: Sequence[str], limit: int = 100, env: str = "dev") -> DataFrame:
    """Up to ``limit`` distinct non-NULL values per text column, for human review.

    Values are picked by a hash, so the sample is spread over the column and
    stable across runs. The ``row_number`` filter becomes a group limit that
    runs before the shuffle, so no column ever sends more than ``limit`` rows
    per task to a single group.
    """
    if env == "prod":
        raise SamplingRefused("value sampling never runs on production")
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string")
    values = _unpivot_text(df, columns).filter(F.col("value").isNotNull()).distinct()
    pick = Window.partitionBy("column_name").orderBy(F.xxhash64("value"), "value")
    return (values.withColumn("_n", F.row_number().over(pick))
            .filter(F.col("_n") <= limit).select("column_name", "value"))


def pii_value_scan(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and PII type, how many non-NULL values match, scanning every row.

    All columns and patterns are counted in one aggregation (``count_if`` per
    pair), so only counts leave the executors. ISO dates are stripped before
    the phone pattern.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"{c}__non_null"))
        for kind, rx in VALUE_PATTERNS.items():
            value = F.regexp_replace(F.col(c), ISO_DATE, "") if kind == "phone" else F.col(c)
            aggs.append(F.count_if(value.rlike(rx)).alias(f"{c}__{kind}"))
    counted = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("pii_type"),
                 F.col(f"{c}__{kind}").alias("match_count"), F.col(f"{c}__non_null").alias("non_null_count"))
        for c in columns for kind in VALUE_PATTERNS])
    return counted.select(F.explode(rows).alias("r")).select("r.*")


def quasi_identifier_risk(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Combinations of quasi-identifier values shared by fewer than ``k`` rows (k-anonymity).

    A NULL is a value of its own. One aggregation with map-side combining.
    """
    return (df.groupBy(*columns).agg(F.count("*").alias("row_count"))
            .filter(F.col("row_count") < k))


def secret_scan(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Distinct (id, secret_kind) of rows whose text holds a service token or a placeholder secret."""
    text = F.col(text_column)
    token = df.filter(text.rlike(SERVICE_TOKEN)).select(F.col(id_column), F.lit("service_token").alias("secret_kind"))
    placeholder = F.lit(False)
    for p in PLACEHOLDER_SECRETS:
        placeholder = placeholder | F.coalesce(F.contains(text, F.lit(p)), F.lit(False))
    held = df.filter(placeholder).select(F.col(id_column), F.lit("placeholder").alias("secret_kind"))
    return token.unionByName(held).distinct()
