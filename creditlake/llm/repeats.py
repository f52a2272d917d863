"""Repeated passages by a depth-limited radix sort of suffixes.

Two strings of ``depth`` bytes are equal exactly if a sort of all suffixes that looks no
deeper than ``depth`` leaves them in one group. The sort runs most significant digit
first:

* The leading digit deals suffixes to tasks. It is the smallest hash of any
  ``GRAM`` bytes within the suffix's first ``depth`` bytes: equal strings have equal
  ones, and neighbouring suffixes mostly share theirs, so they travel as one stretch of text.
  Only digits that occur at two places go on; most text stops here, as three numbers
  for some 170 bytes.
* Each task sorts its suffixes by four more digits, each the hash of the next quarter
  of the string, and drops a suffix as soon as it is alone in its group.

A digit that very many stretches share is salted. Its groups then meet once more as
one row per string and salt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.common import cut_lineage, slices, text_or_empty

DEPTH = 400
GRAM = 64
#: Stretches with one leading digit that one task sorts.
STRETCHES_AT_ONCE = 20_000
#: Tasks that the texts with one leading digit are spread over while looking for digits that come again.
DIGIT_TASKS = 16
#: Bytes of stretches sorted together.
SORT_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype="u8")


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of the ``width`` bytes from each position, by doubling."""
    if len(data) < width:
        return np.zeros(0, "u8")
    power, size = BYTES[data], 1
    done, found = 0, None
    while True:
        if width & size:  # hashes of this size are the next part of the windows
            part = power[done:done + len(data) - width + 1]
            found = part if found is None else found * _power(size) + part
            done += size
        if size * 2 > width:
            return found
        power = power[:-size] * _power(size) + power[size:]
        size *= 2


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` keys from each position."""
    size = 1
    while size * 2 <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[:len(keys) - (width - size)], keys[width - size:])


def leading_digits(texts: list[bytes], depth: int = DEPTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Stretches of suffixes with one leading digit: text number, digit, first and last suffix, first and last place of the digit."""
    sizes = np.array([len(t) for t in texts], "int64")
    starts = np.cumsum(sizes) - sizes
    hashes = _mix(window_hashes(np.frombuffer(b"".join(texts), "u1"), gram))
    if sizes.sum() < depth:
        return tuple(np.zeros(0, "int64") for _ in range(6))
    places = np.arange(len(hashes), dtype="u8")
    # The place in the lower half makes the leftmost of equal hashes the smallest.
    least = _smallest((hashes & np.uint64(0xFFFFFFFF00000000)) | places, depth - gram + 1) & np.uint64(0xFFFFFFFF)
    valid = np.zeros(len(least) + 1, "int8")
    long = sizes >= depth
    np.add.at(valid, starts[long], 1)
    np.add.at(valid, (starts + sizes - depth + 1)[long], -1)
    at = np.flatnonzero(np.cumsum(valid[:-1]))
    place = least[at].astype("int64")
    digit = hashes[place]
    new = np.ones(len(at), bool)
    new[1:] = (digit[1:] != digit[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    owner = np.searchsorted(starts, at[first], side="right") - 1
    shift = starts[owner]
    # Texts shorter than the depth hold no suffix; the next text may begin right after one.
    return owner, digit[first].view("int64"), at[first] - shift, at[last] - shift, place[first] - shift, place[last] - shift


def repeated_suffixes(texts: list[bytes], group: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of at least ``depth`` bytes: text number, position, string hash, and whether the string comes again in the group."""
    sizes = np.array([len(t) for t in texts], "int64")
    starts = np.cumsum(sizes) - sizes
    count = sizes - depth + 1
    owner = np.repeat(np.arange(len(texts)), count)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = starts[owner] + inner
    data = np.frombuffer(b"".join(texts), "u1")
    cuts = [depth * k // 4 for k in range(5)]
    key = _mix(group.astype("int64").view("u8")[owner] + np.uint64(1))
    alive = np.arange(len(owner))
    again = np.zeros(len(owner), bool)
    for a, b in zip(cuts, cuts[1:], strict=False):
        digit = window_hashes(data, b - a)
        key = _mix(key * BASE + digit[at + a])
        values = key[alive]
        order = np.argsort(values)
        ordered = values[order]
        same = ordered[1:] == ordered[:-1]
        twice = np.zeros(len(order), bool)
        twice[1:] |= same
        twice[:-1] |= same
        alive = alive[np.sort(order[twice])]
    again[alive] = True
    return owner, inner, key.view("int64"), again


def _sort_groups(depth: int):
    """Sorts the stretches of each leading digit; rows come ordered by digit and salt."""
    def settle(rows: list[tuple]) -> pa.RecordBatch | None:
        texts = [r[5] for r in rows]
        group = np.array([r[0] for r in rows], "int64")
        owner, inner, key, again = repeated_suffixes(texts, group, depth)
        doc = np.array([r[3] for r in rows], "int64")
        base = np.array([r[4] for r in rows], "int64")
        salted = np.array([r[2] for r in rows], bool)
        # Neighbouring repeated suffixes cover one interval.
        hit = np.flatnonzero(again)
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
        first, last = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
        found = [doc[owner[first]], base[owner[first]] + inner[first], base[owner[last]] + inner[last] + depth, np.zeros(len(first), "int64")]
        if salted.any():  # a string of a salted digit may come again under another salt: one row stands for it here
            mine = np.flatnonzero(salted[owner])
            _, index = np.unique(key[mine], return_index=True)
            one = mine[index]
            start = base[owner[one]] + inner[one]
            found = [np.concatenate(p) for p in zip(found, [doc[owner[one]], start, start + depth, key[one]], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["text_no", "start", "end", "string"]) if len(found[0]) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SORT_BYTES and row[:2] != held[-1][:2]:
                    if (out := settle(held)) is not None:
                        yield out
                    held, size = [], 0
                held.append(row)
                size += len(row[5])
        if held and (out := settle(held)) is not None:
            yield out
    return run


def repeated_intervals(texts: DataFrame, originals: DataFrame, depth: int = DEPTH, stretches_at_once: int = STRETCHES_AT_ONCE) -> DataFrame:
    """Intervals (text_no, start, end) that together cover all strings of ``depth`` bytes that start at another place too.

    ``texts`` has rows (text_no, data). ``originals`` holds the text_no that stands for each
    different text: only those are compared and returned, so copies are no other place here.
    """
    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column(2).to_pylist()
            for a, b in slices([len(t) for t in data]):
                owner, *found = leading_digits(data[a:b], depth)
                rows = pa.array(owner + a)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, found)],
                                                 ["text_no", "content", "digit", "first", "last", "place", "last_place"])

    found = cut_lineage(texts.filter(F.octet_length("data") >= depth).select("text_no", F.xxhash64("data").alias("content"), "data")
                        .mapInArrow(digits, "text_no long, content long, digit long, first long, last long, place long, last_place long"))
    shared = (found.groupBy("digit").agg(F.min("content").alias("a"), F.max("content").alias("b"),
                                         F.min("place").alias("p"), F.max("last_place").alias("q"))
              .filter("a <> b or p <> q").select("digit"))
    # A very common passage has one leading digit in very many texts, which meet in as many tasks.
    spread = F.pmod(F.xxhash64("text_no"), F.lit(DIGIT_TASKS)).cast("int")
    tasks = F.explode(F.sequence(F.lit(0), F.lit(DIGIT_TASKS - 1))).alias("task")
    met = cut_lineage(found.select("text_no", "digit", "first", "last", spread.alias("task")).join(shared.select("digit", tasks), ["digit", "task"], "left_semi")
                      .join(originals, "text_no", "left_semi"))
    common = (met.groupBy("digit").count().filter(F.col("count") > stretches_at_once)
              .select("digit", F.ceil(F.col("count") / stretches_at_once).alias("salts"), tasks))
    stretches = (met.join(common, ["digit", "task"], "left")
                 .withColumn("salt", F.coalesce(F.pmod(F.xxhash64("text_no", "first"), F.col("salts")), F.lit(0)))
                 .groupBy("text_no").agg(F.collect_list(F.struct("digit", "salt", F.col("salts").isNotNull().alias("salted"), "first", "last")).alias("stretches")))
    cut = F.expr(f"substring(data, cast(s.first as int) + 1, cast(s.last - s.first as int) + {depth})")
    dealt = (texts.join(stretches, "text_no")
             .select("text_no", "data", F.explode("stretches").alias("s"))
             .select("s.digit", "s.salt", "s.salted", "text_no", F.col("s.first").alias("first"), cut.alias("data"))
             .repartition("digit", "salt").sortWithinPartitions("digit", "salt"))
    ordered = cut_lineage(dealt.mapInArrow(_sort_groups(depth), "text_no long, start long, end long, string long"))
    standing = ordered.filter("string <> 0")
    again = standing.groupBy("string").count().filter("count > 1").select("string")
    return ordered.filter("string = 0").drop("string").unionByName(standing.join(again, "string", "left_semi").drop("string"))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, digests = [], [], []
        for data, intervals in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            kept, at, n, runs = hashlib.sha256(), 0, 0, 0
            for start, end in sorted((i["start"], i["end"]) for i in intervals):
                if start > at or not runs:
                    kept.update(data[at:start])
                    runs += 1
                    at = start
                n += max(0, end - at)
                at = max(at, end)
            kept.update(data[at:])
            removed.append(n)
            spans.append(runs)
            digests.append(kept.hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                                         ["text_no", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """What remains of each text without its repeated passages.

    A byte goes if a string of ``depth`` bytes that covers it also starts anywhere else, in
    this or another text; strings never cross texts, and all are judged on the input. Texts are
    UTF-8 bytes; null is empty. Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept_sha256 of the remaining bytes. Texts with copies of at least
    ``depth`` bytes go whole. Repeated rows are copies of each other; rows that share a doc_id but not their text
    are texts of their own. A doc_id is a whole number, and rows without one are known by their text.
    """
    text = text_or_empty()
    number = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text))
    rows = cut_lineage(docs.select("doc_id", number.alias("text_no"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("text_sha256")))
    texts = docs.select(number.alias("text_no"), text.cast("binary").alias("data"))
    several = cut_lineage(rows.groupBy("text_no").agg(F.min("text_sha256").alias("a"), F.max("text_sha256").alias("b")).filter("a <> b").select("text_no", F.lit(True).alias("several")))
    if not several.isEmpty():  # one doc_id stands for different texts: these are numbered by their text as well
        own = lambda digest: F.when(F.col("several"), F.xxhash64("text_no", digest)).otherwise(F.col("text_no")).alias("text_no")
        rows = rows.join(several, "text_no", "left").select("doc_id", own(F.col("text_sha256")), "n_bytes", "text_sha256")
        texts = texts.join(several, "text_no", "left").select(own(F.sha2("data", 256)), "data")
    groups = rows.groupBy("text_sha256").agg(F.min("text_no").alias("original"), F.count(F.lit(1)).alias("copies"))
    covered = (repeated_intervals(texts, groups.select(F.col("original").alias("text_no")), depth)
               .groupBy("text_no").agg(F.collect_list(F.struct("start", "end")).alias("intervals")))
    alone = groups.filter("copies = 1").select(F.col("original").alias("text_no"))  # others go whole or not at all
    stripped = (texts.join(covered.join(alone, "text_no", "left_semi"), "text_no")
                .mapInArrow(_strip, "text_no long, n_removed long, n_spans long, kept_sha256 string"))
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= depth)
    return (rows.join(groups, "text_sha256").join(stripped, "text_no", "left")
            .select("doc_id", "n_bytes",
                    F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "text_sha256")).alias("kept_sha256")))
