"""Spark session settings and shared locations.

Jobs read their output and checkpoint locations from the session: the
warehouse from ``spark.creditlake.warehouse`` (else Spark's own
``spark.sql.warehouse.dir``) and stream checkpoints from
``spark.checkpoint.dir``, the shared folder a cluster names for lineage cuts.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from creditlake.sources.sinks import Warehouse

T = TypeVar("T")

#: Settings every job relies on: adaptive execution (runtime broadcast of small
#: sides, skew-join splitting, partition coalescing) and a UTC session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "creditlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else ``_checkpoints`` in the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder, so that iterative jobs don't grow their plans."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to a folder of their own, so that Spark knows their size and can join few rows to a large table without a shuffle."""
    path = fresh_location(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Results of independent jobs run at the same time, so that one's last tasks don't leave the others' cores idle.

    All have ended when this returns or raises the error of the first that failed.
    """
    same_settings = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as threads:
        return [running.result() for running in [threads.submit(same_settings(job)) for job in jobs]]


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes a query's shuffle files once the query has ended, not when it next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def warehouse_root(spark: SparkSession) -> str:
    """Where jobs write tables: ``spark.creditlake.warehouse``, else ``spark.sql.warehouse.dir``."""
    return (spark.conf.get("spark.creditlake.warehouse", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def warehouse_for(spark: SparkSession, source_root: str, env: str = "dev") -> Warehouse:
    """The warehouse of the book read from ``source_root``.

    Each source root gets its own schema prefix, so marts built from two
    different books never overwrite each other.
    """
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:10]
    return Warehouse(warehouse_root(spark), prefix=f"creditlake_{tag}", env=env)


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint root for one run of a stream or job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
