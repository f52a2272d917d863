"""Source and sink jobs: configured scans and mart rebuilds in an environment's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators import marts
from creditlake.plans.book import LoanBook
from creditlake.session import warehouse_for
from creditlake.sources import sinks
from creditlake.sources.scan import SourceConfig, SourceLocation, source_scan as scan

#: Source system of each raw table.
SOURCE_OF = {"loans": "core_banking", "loan_payments": "core_banking", "customers": "core_banking",
             "branches": "reference_data", "provision_rates": "seeds", "lgd_rates": "seeds"}


def book_config(root: str) -> SourceConfig:
    """Configuration of a book kept as one folder: every source reads ``{root}/{table}.parquet``.

    Production and the core-banking source carry overrides whose empty fields
    fall back to the default location.
    """
    return SourceConfig(source_database=root, source_schema_prefix="",
                        overrides={"core_banking": SourceLocation(database=root)},
                        production=SourceLocation(database="", schema_prefix=""))


def source_scan(spark: SparkSession, root: str, table: str = "loans", env: str = "prod",
                config: SourceConfig | None = None) -> DataFrame:
    """Read a raw table from its configured location with its declared schema."""
    return scan(spark, config or book_config(root), SOURCE_OF[table], table, env)


def table_materialize(spark: SparkSession, root: str, env: str = "dev") -> DataFrame:
    """Rebuild dim_customer in the environment's schema, replacing what it held."""
    book = LoanBook(spark, root)
    path = warehouse_for(spark, root, env).path("dim_customer")
    return sinks.materialize(marts.dim_customer(book.customers, book.branches, book.loans), path)
