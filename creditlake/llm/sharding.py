"""Balanced sharding of indivisible groups by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays in one shard. Blocks of
groups are partitioned in parallel; each block leaves a partial partition of one
sum per shard. The partial partitions are then differenced in the same way, so many
at a time in each task, level by level: the two with the largest spread are joined
in opposite order until one is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditlake.llm.common import cut_lineage, text_or_empty

#: Groups that one task partitions.
GROUPS_PER_BLOCK = 50_000
#: Partial partitions that one task joins.
BLOCKS_AT_ONCE = 2_000
#: Ranges of documents in which the places within a shard are counted.
SLOT_RANGES = 256


def difference(partials: Sequence[Sequence[int]]) -> list[list[int]]:
    """For each partial partition (its sums), the part that each of its sums goes to.

    The partial partition with the largest spread meets the one with the next
    largest, largest sum with smallest, until one remains.
    """
    heap: list[tuple] = []
    for i, sums in enumerate(partials):
        ordered = sorted((int(s), k) for k, s in enumerate(sums))
        low = ordered[0][0]
        heap.append((low - ordered[-1][0], i, [s - low for s, _ in ordered], [((i, k),) for _, k in ordered]))
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        _, _, sums, held = heapq.heappop(heap)
        _, _, others, theirs = heapq.heappop(heap)
        joined = sorted(((a + b, k) for k, (a, b) in enumerate(zip(sums, reversed(others), strict=True))))
        low, last = joined[0][0], len(sums) - 1
        heapq.heappush(heap, (low - joined[-1][0], serial, [s - low for s, _ in joined], [(held[k], theirs[last - k]) for _, k in joined]))
        serial += 1
    parts = [[0] * len(sums) for sums in partials]
    for part, tree in enumerate(heap[0][3] if heap else []):
        stack = [tree]
        while stack:
            node = stack.pop()
            if len(node) == 1:
                parts[node[0][0]][node[0][1]] = part
            else:
                stack.extend(node)
    return parts


def _split_block(shards: int):
    def split(groups: pd.DataFrame) -> pd.DataFrame:
        parts = difference([[0] * (shards - 1) + [size] for size in groups["bytes"]])
        return groups.assign(part=[p[-1] for p in parts])[["block", "digest", "bytes", "part"]]
    return split


def _join_blocks(shards: int):
    def join(sums: pd.DataFrame) -> pd.DataFrame:
        table = sums.pivot_table(index="block", columns="part", values="bytes", fill_value=0, aggfunc="sum")
        table = table.reindex(columns=range(shards), fill_value=0)
        parts = difference(table.astype("int64").values.tolist())
        rows = [(int(sums["joined"].iloc[0]), int(b), k, s) for b, row in zip(table.index, parts, strict=True) for k, s in enumerate(row)]
        return pd.DataFrame(rows, columns=["joined", "block", "part", "shard"])
    return join


def _shard_of_parts(sums: DataFrame, blocks: int, shards: int, blocks_at_once: int) -> DataFrame:
    """Shard of each block's parts; ``sums`` has block, part and bytes for ``blocks`` blocks."""
    routes = None
    while True:
        step = (sums.withColumn("joined", F.floor(F.col("block") / blocks_at_once).cast("int")).groupBy("joined")
                .applyInPandas(_join_blocks(shards), "joined int, block int, part int, shard int"))
        blocks = -(-blocks // blocks_at_once)
        if blocks > 1:
            step = cut_lineage(step)
            sums = (sums.join(step, ["block", "part"]).groupBy(F.col("joined").alias("block"), F.col("shard").alias("part"))
                    .agg(F.sum("bytes").alias("bytes")))
        if routes is None:
            routes = step.withColumnsRenamed({"block": "first_block", "part": "first_part"})
        else:
            routes = (routes.withColumnsRenamed({"joined": "block", "shard": "part"}).join(step, ["block", "part"])
                      .select("first_block", "first_part", "joined", "shard"))
        if blocks <= 1:
            return routes.select(F.col("first_block").alias("block"), F.col("first_part").alias("part"), "shard")


def balanced_shards(docs: DataFrame, shards: int = 24, groups_per_block: int = GROUPS_PER_BLOCK,
                    blocks_at_once: int = BLOCKS_AT_ONCE) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes (null: none) plus 8. Equal texts
    (null and empty are equal) share a shard, so one group above a shard's fair
    share makes its shard the largest and the others stay even. Returns doc_id,
    size, text_crc32, law ('bytes'), shard, slot (gapless from 0 in each shard, in no
    promised order) and grown_shard (null: adding a shard deals all groups anew).
    Repeated rows count as documents of their own.
    """
    text = text_or_empty()
    rows = cut_lineage(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                                   F.unhex(F.sha2(text, 256)).alias("digest")))
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    blocks = max(1, -(-rows.count() // groups_per_block))
    split = cut_lineage(groups.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(blocks)).cast("int"))
                        .groupBy("block").applyInPandas(_split_block(shards), "block int, digest binary, bytes long, part int"))
    # One row per block and part: a few numbers for each GROUPS_PER_BLOCK texts.
    sums = split.groupBy("block", "part").agg(F.sum("bytes").alias("bytes"))
    places = _shard_of_parts(sums, blocks, shards, blocks_at_once)
    homes = split.join(places, ["block", "part"]).select("digest", "shard")
    placed = cut_lineage(rows.join(homes, "digest").select("doc_id", "size", "text_crc32", "shard",
                                                         F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SLOT_RANGES)).alias("range")))
    earlier = W.partitionBy("shard").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "range").count()
              .select("shard", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")))
    rank = F.row_number().over(W.partitionBy("shard", "range").orderBy("doc_id"))
    return (placed.withColumn("rank", rank).join(starts, ["shard", "range"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("rank") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
