"""Seeds: small versioned lookup tables loaded with declared types and validated.

Rates live in seeds, never in code. A seed that breaks its rules fails the
load with no output, so no mart is ever built on a missing or doubled rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.functions.buckets import BUCKETS
from creditlake.sources.scan import read_declared
from creditlake.sources.schemas import PROVISION_RATES


class SeedError(ValueError):
    """A seed breaks one of its rules."""


def seed_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a seed with declared column types: CSV with a header (failing on bad rows) or Parquet."""
    if path.endswith(".csv"):
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    return read_declared(spark, path, schema)


def validate_provision_rates(rates: DataFrame) -> DataFrame:
    """Return ``rates`` unchanged, or raise :class:`SeedError`.

    Rules: each bucket has exactly one default row (NULL product_type); no
    (bucket, product) pair repeats; buckets are the five known ones; stage is
    1, 2 or 3; rate lies in [0, 1]. The seed is tiny, so the checks collect
    only a handful of counts.
    """
    pairs = rates.groupBy("delinquency_bucket", "product_type").agg(F.count("*").alias("n"))
    stats = rates.agg(
        F.count_if(~F.coalesce(F.col("delinquency_bucket").isin(*BUCKETS), F.lit(False))).alias("bad_bucket"),
        F.count_if(~F.coalesce(F.col("stage").isin(1, 2, 3), F.lit(False))).alias("bad_stage"),
        F.count_if(~F.coalesce(F.col("rate").between(0, 1), F.lit(False))).alias("bad_rate"),
    ).first()
    dup = pairs.filter(F.col("n") > 1).count()
    defaults = {r["delinquency_bucket"]: r["n"] for r in
                pairs.filter(F.col("product_type").isNull()).select("delinquency_bucket", "n").collect()}
    missing = [b for b in BUCKETS if defaults.get(b, 0) != 1]
    problems = []
    if stats["bad_bucket"]:
        problems.append(f"{stats['bad_bucket']} rows with an unknown bucket")
    if stats["bad_stage"]:
        problems.append(f"{stats['bad_stage']} rows with a stage outside 1-3")
    if stats["bad_rate"]:
        problems.append(f"{stats['bad_rate']} rows with a rate outside [0, 1]")
    if dup:
        problems.append(f"{dup} (bucket, product) pairs occur twice")
    if missing:
        problems.append(f"buckets without exactly one default rate: {missing}")
    if problems:
        raise SeedError("provision seed refused: " + "; ".join(problems))
    return rates


def load_provision_rates(spark: SparkSession, path: str) -> DataFrame:
    """Load and validate the provision-rate seed (bucket, optional product, stage, rate)."""
    return validate_provision_rates(seed_load(spark, path, PROVISION_RATES))
