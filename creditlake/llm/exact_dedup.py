"""Exact deduplication by skew-safe combining.

Copies meet in three steps, each of which groups by the digest and the full
text, never by the digest alone:

1. each task combines the copies it reads itself (Spark's partial aggregation),
2. what is left of a text is spread over salts and combined within each salt,
3. the winners of the salts are combined globally.

A text with a billion copies so reaches the last step as one row per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.common import cut_lineage, text_or_empty


def sha256(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text, 256)


def _combine(rows: DataFrame, best: Column, merged: Column, salts: int) -> DataFrame:
    """Rows (digest, text, best, group_size), one per different text; ``best`` picks within and ``merged`` across salts."""
    salted = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "salt", "text").agg(best.alias("best"), F.count(F.lit(1)).alias("copies")))
    return salted.groupBy("digest", "text").agg(merged.alias("best"), F.sum("copies").alias("group_size"))


def copy_groups(docs: DataFrame, salts: int = 32, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row of ``docs``: which row of its group of equal texts stays.

    Returns doc_id, keep_id (largest doc_id of the group), group_size, kept and
    text_sha256. Null texts count as empty. Rows without a doc_id are never the
    one that stays while their group has an id; a group without any id has a null
    keep_id and keeps its rows. Rows that repeat an id and its text are one
    document delivered twice: all carry the same decision. Other columns of
    ``docs`` are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("digest", digest(F.col("text")))
    groups = cut_lineage(_combine(texts, F.max("doc_id"), F.max("best"), salts)
                         .select("digest", F.col("best").alias("keep_id"), "group_size"))
    clashing = cut_lineage(groups.groupBy("digest").count().filter("count > 1").select("digest"))
    members = texts.withColumn("text_sha256", sha256(F.col("text")))
    if clashing.isEmpty():
        judged = members.drop("text").join(groups, "digest")
    else:  # different texts share a digest: those are told apart by their content once more
        shared = members.join(clashing, "digest", "left_semi")
        by_text = _combine(shared, F.max("doc_id"), F.max("best"), salts).withColumnRenamed("best", "keep_id")
        alone = members.drop("text").join(groups.join(clashing, "digest", "left_anti"), "digest")
        judged = alone.unionByName(shared.join(by_text, ["digest", "text"]).drop("text"))
    kept = F.col("keep_id").isNull() | F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return judged.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, salts: int = 32) -> DataFrame:
    """``docs`` with exactly one row per different text, the one with the largest doc_id, all columns unchanged.

    A null and an empty text are equal. The surviving row travels with its text
    through the same three steps, so no join brings it back.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    order = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"))
    others = docs.select(F.struct(order.alias("rank"), whole.alias("row")).alias("held"), text_or_empty().alias("text"))
    slim = others.select("text", F.col("held.rank").alias("rank"),
                         F.col("held.row").dropFields("text").alias("row"), F.col("held.row.text").isNull().alias("was_null"))
    rows = slim.select("text", F.struct("rank", "row", "was_null").alias("held")).withColumn("digest", sha256(F.col("text")))
    kept = _combine(rows, F.max_by("held", "held.rank"), F.max_by("best", "best.rank"), salts)
    text = F.when(~F.col("best.was_null"), F.col("text"))
    return kept.select(*[(text if c == "text" else F.col("best.row")[c]).alias(c) for c in docs.columns])
