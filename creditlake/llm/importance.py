"""Importance resampling towards a target distribution, with exact integer weights by bit-sliced aggregation.

A text's features (words and pairs of words) fall into hashed buckets. A bucket's gain says how much
more common it is in the target texts than in the corpus, and a text's weight is its average gain.

To sum gains times counts, a text's counts are cut into bit planes: plane i holds bit i of
all 10,000 counts. The gains are cut likewise, as two's complement. Each pair of planes is ANDed, its ones are
counted, and the count is worth a power of two. The sums are exact however long the text is.

The draw adds Gumbel noise to the weights, so that the highest scores are a sample without replacement
in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditlake.llm.common import cut_lineage, slices, text_or_empty

BUCKETS = 10_000
#: Lower-cases A-Z and makes everything but letters, digits and characters beyond ASCII a space.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and of every two consecutive words joined by a space."""
    words = text.translate(_WORDS).split()
    sums = list(map(zlib.crc32, words))
    pairs = map(zlib.crc32, [b" " + w for w in words[1:]], sums)
    return len(words), np.fromiter((*sums, *pairs), "u4", max(2 * len(words) - 1, 0)) % BUCKETS


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task counts what it reads; 10,000 sums reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, "i8")
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held], pa.int64())], ["bucket", "n"])

    totals = np.zeros(BUCKETS, "i8")
    for row in texts.select(text_or_empty().cast("binary")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed shares of each bucket, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], "i8")


def planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit i of every value in plane i, along a new second-last axis, 64 values to a word."""
    padded = np.zeros((*values.shape[:-1], -(-values.shape[-1] // 64) * 64), values.dtype)
    padded[..., :values.shape[-1]] = values
    return np.stack([np.packbits((padded >> i & 1).astype(bool), axis=-1).view("u8") for i in range(bits)], axis=-2)


class SlicedGains:
    """Gains as bit planes; the last plane is the sign's and counts negative."""

    def __init__(self, gains: np.ndarray):
        bits = int(np.abs(gains).max(initial=1)).bit_length() + 1
        self.planes = planes(gains, bits)
        self.worth = np.array([1 << i for i in range(bits - 1)] + [-(1 << (bits - 1))], "i8")

    def total(self, counts: np.ndarray) -> np.ndarray:
        """Sum of counts times gains for each row of ``counts``, a text's count in every bucket."""
        sums = np.zeros(len(counts), "i8")
        for i in range(int(counts.max(initial=0)).bit_length()):
            held = planes(counts >> i, 1)
            sums += (np.bitwise_count(held & self.planes).sum(axis=-1, dtype="i8") @ self.worth) << i
        return sums


def text_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the average gain of a text's features rounded down; 0 without features."""
    shared = docs.sparkSession.sparkContext.broadcast(SlicedGains(gains))  # 10,000 gains, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            words, features, weights = [], [], []
            for a, b in slices([1] * len(texts), 8):  # 8 rows of counts stay in the processor's cache
                found = [feature_buckets(t) for t in texts[a:b]]
                counts = np.stack([np.bincount(buckets, minlength=BUCKETS) for _, buckets in found])
                sizes = counts.sum(axis=1)
                words += [n for n, _ in found]
                features.append(sizes)
                weights.append(shared.value.total(counts.astype("u4" if sizes.max() < 1 << 32 else "u8")) // np.maximum(sizes, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(np.concatenate(features or [[]]), pa.int64()),
                                              pa.array(np.concatenate(weights or [[]]), pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().cast("binary")).mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Thousandths of standard Gumbel noise from a hash of seed and doc_id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draws ``percent`` of the documents with ``least_words`` words or more, those like the target texts more often.

    Returns doc_id, n_features, weight, score and rank for every row of ``docs``; rank runs from 1 in order of falling
    score, equal scores by doc_id, and is null for rows not drawn. A null text is empty and has weight 0. A null
    doc_id draws like an empty one and comes first among equals; rows that repeat an id are drawn apart, in any
    order among themselves. Without target texts only the corpus's own shares and the noise count.
    """
    scored = text_weights(docs, bucket_gains(bucket_totals(docs), bucket_totals(target)))
    rows = cut_lineage(scored.select("doc_id", "n_features", "weight", (F.col("weight") + gumbel_noise(seed)).alias("score"),
                                     (F.col("n_words") >= least_words).alias("eligible")))
    # Scores are thousandths of logarithms: some ten thousand different ones at most, however many documents there are.
    per_score = rows.filter("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    ahead = per_score.select("score", F.coalesce(F.sum("n").over(W.orderBy(F.desc("score")).rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    drawn = rows.filter("eligible").count() * percent // 100
    place = F.col("ahead") + F.row_number().over(W.partitionBy("score").orderBy("doc_id"))
    reached = F.col("eligible") & (F.col("ahead") < drawn)
    ranked = rows.join(F.broadcast(ahead), "score", "left")
    candidates = ranked.filter(reached).select("doc_id", "n_features", "weight", "score", place.cast("long").alias("place"))
    rest = ranked.filter(~F.coalesce(reached, F.lit(False))).select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("place"))
    return candidates.unionByName(rest).select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
