"""Helpers the corpus operators share: reading documents, cutting lineage, slicing Arrow batches."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text a vectorised kernel works on at once, so that its arrays stay in the processor's cache.
SLICE_BYTES = 1 << 18


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, which the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder of its own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not (context.master == "local" or context.master.startswith("local[")):
                raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
            folder = tempfile.mkdtemp(prefix="creditlake-checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder, so that a lost executor never means starting over."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def text_or_empty(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def slices(lengths: list[int], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts that hold about ``limit`` bytes together; a longer text is alone."""
    first, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > limit:
            yield first, i
            first, held = i, 0
        held += n
    if first < len(lengths):
        yield first, len(lengths)
