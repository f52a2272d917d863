"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments, each an index of its own. If two codes differ in fewer than
``segments * (radius + 1)`` bits, some segment of theirs differs in at most ``radius`` bits.
So the search probes all segments within a radius, and a query is finished once its
k-th neighbour lies within the distance that this radius is sure to cover. The others go on
with a larger radius: only the new flips are probed, and the nearest codes found so far are kept.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditlake.llm.common import cut_lineage

BITS = 64
#: Segments don't get longer than this, since the number of flips within a radius grows with their length.
LONGEST_SEGMENT = 21


def sign_code(vector: str = "embedding") -> Column:
    """64-bit code of a vector: bit i is set if component i is positive; null for null or other lengths."""
    bits = F.transform(F.col(vector), lambda v, i: F.when(v > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(vector) == BITS, code)


def _segment(code: Column, number: int, width: int) -> Column:
    last = number * width + width > BITS - width  # the last segment takes the bits that are left
    size = BITS - number * width if last else width
    return F.shiftrightunsigned(code, number * width).bitwiseAND(F.lit((1 << size) - 1 if size < BITS else -1).cast("long"))


def _probes(queries: DataFrame, segment: int, width: int, size: int, radius: int) -> DataFrame:
    """The values of a segment that differ from each query's in exactly ``radius`` bits, made bit by bit in the tasks."""
    flipped = queries.select("query", F.lit(0).cast("long").alias("flip"), F.lit(0).alias("next"))
    for left in range(radius, 0, -1):
        flipped = (flipped.select("query", "flip", F.explode(F.sequence(F.col("next"), F.lit(size - left))).alias("bit"))
                   .select("query", F.col("flip").bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("flip"), (F.col("bit") + 1).alias("next")))
    return flipped.select("query", F.lit(segment).alias("segment"), _segment(F.col("query"), segment, width).bitwiseXOR(F.col("flip")).alias("value"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, segments: int | None = None) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to every row of ``queries`` by Hamming distance, exactly.

    Both tables have id and a 64-bit code. Returns query_id, rank from 1, id and distance;
    equal distances go by id. A row never finds its own id. Rows without a code are
    neither found nor answered; with fewer than ``k`` others, all are returned. Equal codes are
    searched once, however many rows share them. ``segments`` follows the number of
    codes if not given, so that a probe meets about one of them.
    """
    rows = codes.select("id", "code").filter("code is not null")
    # More than k+1 rows of one code can't all be among the nearest k, the query's own row included.
    members = cut_lineage(rows.withColumn("turn", F.row_number().over(W.partitionBy("code").orderBy("id"))).filter(F.col("turn") <= k + 1).drop("turn"))
    distinct = cut_lineage(members.groupBy("code").agg(F.count(F.lit(1)).alias("rows")))
    total = distinct.count()
    segments = segments or BITS // min(LONGEST_SEGMENT, max(8, math.ceil(math.log2(total + 2))))
    width = BITS // segments
    sizes = [width] * (segments - 1) + [BITS - width * (segments - 1)]
    index = distinct.select("code", "rows", F.inline(F.array(*[
        F.struct(F.lit(s).alias("segment"), _segment(F.col("code"), s, width).alias("value")) for s in range(segments)])))
    # Equal queries are searched once too.
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).filter("query is not null")
    waiting = cut_lineage(asked.select("query").distinct())
    found = kept = None
    for radius in range(max(sizes) + 1):
        covered = min(BITS, segments * (radius + 1) - 1)
        probes = reduce(DataFrame.unionByName, [_probes(waiting, s, width, size, radius) for s, size in enumerate(sizes) if radius <= size])
        apart = F.col("query").bitwiseXOR(F.col("code"))
        # A code counts for the segment that agrees best, the first of equals, so it is met once in the whole search.
        best = F.lit(True)
        for s in range(segments):
            differ = F.bit_count(_segment(apart, s, width))
            best = best & ((F.col("p.segment") == s) | (differ > radius) | ((differ == radius) & (F.col("p.segment") < s)))
        same = (F.col("p.segment") == F.col("i.segment")) & (F.col("p.value") == F.col("i.value"))
        pairs = probes.alias("p").join(index.alias("i"), same & best).select("query", "code", "rows", F.bit_count(apart).alias("distance"))
        if kept is not None:
            pairs = pairs.unionByName(kept.join(waiting, "query", "left_semi"))
        # Further codes than the nearest k+1, ties included, can't be neighbours at any radius.
        kept = cut_lineage(pairs.withColumn("place", F.rank().over(W.partitionBy("query").orderBy("distance"))).filter(F.col("place") <= k + 1).drop("place"))
        sure = kept.filter(F.col("distance") <= covered)
        done = sure.groupBy("query").agg(F.sum("rows").alias("n")).filter((F.col("n") > k) | F.lit(covered >= BITS)).select("query")
        part = sure.join(done, "query", "left_semi").drop("rows")
        found = part if found is None else found.unionByName(part)
        waiting = cut_lineage(waiting.join(done, "query", "left_anti"))
        if covered >= BITS or waiting.isEmpty():
            break
    # Only codes within the distance that fills k+1 rows can matter; one window per query and its few codes.
    ranked = W.partitionBy("query_id").orderBy("distance", "id")
    near = found.withColumn("turn", F.row_number().over(W.partitionBy("query").orderBy("distance", "code")))
    limit = near.groupBy("query").agg(F.max(F.when(F.col("turn") <= k + 1, F.col("distance"))).alias("most"))
    close = near.join(limit, "query").filter("distance <= most").select("query", "code", "distance")
    return (asked.join(close, "query").join(members, "code").filter("id <> query_id")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))
