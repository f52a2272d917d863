"""SimHash near-duplicates found by covering locality-sensitive hashing.

Bit i of a fingerprint gets a nonzero vector m(i) of radius+1 bits. For each
nonzero vector v, a table's mask keeps the bits whose m(i) has an odd number of ones
in common with v. Any ``radius`` differing bits leave some v orthogonal to all their
vectors, so each pair within the radius agrees under that table's whole mask: no
pair can be missed.

Within a table, fingerprints that share a bucket are linked through the values
one flipped bit away. Two fingerprints are at most two bits apart exactly if they
share such a value, and at most 65 fingerprints have any one value, so a bucket of any
size is linked with a fixed number of rows for each fingerprint and without pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.llm.common import cut_lineage, text_or_empty
from creditlake.llm.components import connected_components

BITS = 64
RADIUS = 2
#: Shingle hashes that are counted at once.
HASHES_AT_ONCE = 1 << 15


def covering_masks(radius: int = RADIUS) -> list[int]:
    """One mask per nonzero vector of radius+1 bits; the bits' own vectors take turns."""
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if (v & (i % vectors + 1)).bit_count() % 2) for v in range(1, vectors + 1)]


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()  # on bytes: only A-Z change, only space and \x09-\x0d part words
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle, len(words))
    first = [0, *(ends[: len(words) - k] + 1).tolist()]
    last = ends[k - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, "int64")
    for at in range(0, len(first), HASHES_AT_ONCE):
        some = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first[some], last[some], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(ones * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), "u8", len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("i8"))], ["doc_id", "fingerprint"])

    result = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", text_or_empty().cast("binary").alias("text")).mapInArrow(run, result)


def fingerprint_links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``radius`` (1 or 2) bits apart, directly or over others as close.

    ``values`` holds distinct fingerprints. The number of rows follows the number of fingerprints.
    """
    if radius not in (1, 2):
        raise ValueError("The radius is 1 or 2 bits.")
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in covering_masks(radius)]
    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(m).cast("long").alias("mask")) for t, m in enumerate(signed)])
    tabled = (values.select("fingerprint", F.inline(tables))
              .withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    shared = tabled.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("table", "bucket")
    met = tabled.join(shared, ["table", "bucket"], "left_semi")
    if radius == 1:  # one of the two is the other's neighbour; only true fingerprints may stand for a group
        near = met.select("table", "fingerprint", F.explode(_values_near()).alias("near"))
        return near.join(values.select(F.col("fingerprint").alias("near")), "near", "left_semi").select(
            F.col("fingerprint").alias("a"), F.col("near").alias("b")).filter("a <> b").distinct()
    near = met.select("table", "fingerprint", F.explode(_values_near(F.col("mask"))).alias("near"))
    return (near.groupBy("table", "near").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("top"), F.collect_list("fingerprint").alias("all"))
            .filter("b <> top").select(F.explode("all").alias("a"), "b").filter("a <> b").distinct())


def _values_near(mask=None):
    """The fingerprint itself and those one bit away; with a mask, only bits outside it, in which bucket mates differ."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << i) - (1 << BITS) if i == BITS - 1 else 1 << i).cast("long") for i in range(BITS)])
    if mask is not None:
        flips = F.filter(flips, lambda b: b.bitwiseAND(mask) == 0)
    return F.transform(flips, lambda b: F.col("fingerprint").bitwiseXOR(b))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = RADIUS) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    that can be reached. Null texts, empty texts and texts of white space have
    fingerprint zero and are linked like any others. Fewer words than a shingle
    count as one shingle. Rows without a doc_id keep a component of the ids they are
    linked to, null if there is none. Repeated rows stay repeated.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    smallest = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    reach = connected_components(fingerprint_links(smallest.select("fingerprint"), radius))
    joined = smallest.join(reach.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    roots = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    homes = joined.join(roots, "component").select("fingerprint", "component_id")
    return marked.join(homes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest doc_id; no two rows may agree in doc_id and text.

    Rows are told apart by doc_id and text, so a null or repeated doc_id takes no other text along.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.xxhash64(text_or_empty()).alias("text"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, radius)
    dropped = groups.filter("doc_id <> component_id").select("doc_id.*").toDF("dropped_last", "dropped_id", "dropped_text")
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (F.xxhash64(text_or_empty()) == dropped["dropped_text"]), "left_anti")
