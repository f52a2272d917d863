"""Mixing sources to target weights.

Every document gets a hash-random key. Within its source the documents stand in
the order of that key; a distributed prefix sum of their sizes tells where the
source's budget ends. Budgets above a source's size repeat it for whole epochs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditlake.llm.common import cut_lineage, text_or_empty

#: Ranges of the random key per source; each is summed and sorted on its own.
KEY_BITS = 12


def count_words(text: Column) -> Column:
    """Number of maximal runs of characters other than space, tab and the line-break characters."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Per source (columns source_key, source_size): its target size.

    Sources in code point order, the null source last, take the weights in turn.
    Together the targets are ``share`` times all sizes. No target exceeds
    ``repeats`` times its source; what is cut off goes to the others by weight.
    That fixed point is ``min(cap, level * weight)`` for one common level, found by
    walking the sources in the order in which they reach their caps. The table has
    one short row per source.
    """
    turn = F.row_number().over(W.orderBy(F.col("source_key") == "", "source_key")) - 1
    table = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (turn % len(weights) + 1).cast("int")))
             .withColumn("cap", F.col("source_size") * float(repeats)))
    everything = W.partitionBy()
    before = W.orderBy(F.col("cap") / F.col("weight"), "source_key").rowsBetween(W.unboundedPreceding, -1)
    table = (table.withColumn("budget", F.sum("source_size").over(everything) * float(share))
             .withColumn("capped", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
             .withColumn("level", (F.col("budget") - F.col("capped")) / F.col("open_weight")))
    # The first source whose cap is out of reach fixes the level; without one, all are at their caps.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("capped", "level"))).over(everything)
    return (table.withColumn("at", level)
            .select("source_key", "source_size",
                    F.coalesce(F.least("cap", F.col("at.level") * F.col("weight")), F.col("cap")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: float = 2.0,
                seed: int = 7) -> DataFrame:
    """How much of every document the mix takes.

    Returns doc_id, text_md5, source, size (words; null text: 0), source_size, target and
    taken. ``taken`` counts repeats: whole epochs of the source plus, for the
    documents before the cut, one more time; the document on the cut gives just the
    words that are left, so each source's sum is its target rounded down. The order
    depends on ``seed`` and doc_id alone, and on the text where a doc_id is null or
    repeated, so reruns agree. Repeated rows count as separate documents; a source
    without words has target 0.
    """
    digest = F.md5(text_or_empty())
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.when(F.col("doc_id").isNull(), digest))  # nulls leave the hash as it is
    sized = cut_lineage(docs.select(
        "doc_id", digest.alias("text_md5"), "source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
        count_words(text_or_empty()).alias("size"), key.alias("key"))
        .withColumn("range", F.shiftrightunsigned("key", 64 - KEY_BITS)))
    ranges = sized.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size")), weights, share, repeats)
    earlier = W.partitionBy("source_key").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = (ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets, "source_key").drop("range_size"))
    within = W.partitionBy("source_key", "range").orderBy("key", "doc_id", "size", "text_md5").rowsBetween(W.unboundedPreceding, 0)
    placed = sized.withColumn("through", F.sum("size").over(within)).join(starts, ["source_key", "range"])
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size")
    start = F.col("range_start") + F.col("through") - F.col("size")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), left - start))
    return placed.select("doc_id", "text_md5", "source", "size", "source_size", "target",
                         (epochs * F.col("size") + extra).cast("long").alias("taken"))


def whole_documents(mix: DataFrame) -> DataFrame:
    """The mix with the document on each source's cut taken whole or not at all, whichever is nearer to the target."""
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0)
    return mix.withColumn("taken", (copies * F.col("size")).cast("long"))


def emit_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it; the rest of a cut is its first words.

    ``mix`` has one row per document with doc_id, text_md5, size and taken. A doc_id may be null or
    stand for several texts, but no two documents may agree in both. Documents of which nothing is taken go.
    """
    amounts = mix.filter("taken > 0").select(F.col("doc_id").alias("mix_id"), F.col("text_md5").alias("mix_md5"), F.col("size").alias("mix_size"), F.col("taken").alias("mix_taken"))
    rest = F.col("mix_taken") % F.col("mix_size")
    whole = (F.col("mix_taken") / F.col("mix_size")).cast("int")
    lefts = F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>"))
    shares = amounts.select("mix_id", "mix_md5", F.explode(F.concat(F.array_repeat(F.lit(-1).cast("long"), whole), lefts)).alias("mix_words"))
    # The gap before a word belongs to it, so the first n words are one match of n gap-word pairs.
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(F.col("mix_words") < 0, F.col("text")).otherwise(F.array_join(F.slice(words, F.lit(1), F.greatest(F.col("mix_words"), F.lit(0)).cast("int")), ""))
    joined = docs.join(shares, docs["doc_id"].eqNullSafe(shares["mix_id"]) & (F.md5(text_or_empty()) == shares["mix_md5"]))
    return joined.select(*[cut.alias(c) if c == "text" else docs[c] for c in docs.columns])
