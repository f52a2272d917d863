"""Exact and near copies, repeated passages and components against plain-Python versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import xxhash
from corpus_rows import documents, odd_texts, prose
from pyspark.sql import functions as F

from creditlake.llm import exact_dedup, repeats, simhash
from creditlake.llm.components import connected_components


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.crc32(text) % 3], ids=["sha256", "colliding"])
def test_copies_are_told_by_content(spark, digest):
    texts = odd_texts()
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    got = {r["doc_id"]: r for r in exact_dedup.copy_groups(documents(spark, texts, extra=True), salts=3, digest=digest).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(ids), len(ids), i == max(ids))
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_copies_keeps_one_whole_row_each(spark):
    texts = odd_texts()
    docs = documents(spark, texts, extra=True)
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    want = {}
    for row in docs.collect():
        old = want.get(row["text"] or "")
        want[row["text"] or ""] = row if old is None or row["doc_id"] > old["doc_id"] else old
    assert sorted(kept.collect(), key=lambda r: r["doc_id"]) == sorted(want.values(), key=lambda r: r["doc_id"])
    assert exact_dedup.drop_copies(docs.limit(0)).count() == exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_rows_without_id_never_displace_one_with_an_id(spark):
    docs = spark.createDataFrame([(None, "same"), (4, "same"), (None, "alone")], "doc_id long, text string")
    assert {(r["doc_id"], r["text"]) for r in exact_dedup.drop_copies(docs).collect()} == {(4, "same"), (None, "alone")}
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in exact_dedup.copy_groups(docs).collect()} == {(None, 4, False), (4, 4, True), (None, None, True)}


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    texts = odd_texts()[:16] + [prose(9, 400) + f" {w}" for w in ("one", "two", "three", "four")] + [prose(9, 400)]
    prints = [plain_fingerprint(t) for t in texts]
    reach = list(range(len(texts)))
    for _ in texts:
        for i in reach:
            for j in range(len(texts)):
                if (prints[i] ^ prints[j]).bit_count() <= 2:
                    reach[i] = reach[j] = min(reach[i], reach[j])
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts, extra=True)).collect()}
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == reach
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("radius", [1, 2])
def test_every_pair_within_the_radius_is_linked(spark, radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), k)) for c in centres for k in (0, 1, 2, 3) for _ in range(4)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), radius)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    home = {v: v for v in signed}
    root = lambda v: v if home[v] == v else root(home[v])
    ordered = sorted(signed)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius:
                x, y = root(a), root(b)
                home[max(x, y)] = min(x, y)
    sizes = Counter(root(v) for v in signed)
    assert got == {v: root(v) for v in signed if sizes[root(v)] > 1}


def test_masks_cover_every_choice_of_two_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_components_of_chains_rings_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(500, i) for i in range(501, 560)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (9, 8), (8, 9), (9, 8), (3, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 181)}, **{i: 500 for i in range(500, 560)}, 8: 8, 9: 8}


def plain_repeats(texts: list[str | None], depth: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + depth] for d in data for i in range(len(d) - depth + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - depth + 1):
            if seen[d[i:i + depth]] > 1:
                gone[i:i + depth] = b"\1" * depth
        kept = bytes(c for c, g in zip(d, gone, strict=True) if not g)
        rows.append((len(d), sum(gone), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1])), hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("at_once", [20_000, 3], ids=["one sort per digit", "salted digits"])
def test_repeated_passages(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeats.repeated_intervals, "__defaults__", (repeats.DEPTH, at_once))
    passage, other = prose(50, 90), prose(51, 64)
    texts = [t for t in odd_texts() if len(t or "") < 9_000] + [
        prose(60, 50) + passage + prose(61, 50), passage + prose(62, 20), prose(63, 100) + passage, passage[:399], passage[:400], passage[1:401] + "é",
        other[:400] + prose(64, 30) + other[:400], "ab" * 220, "é" * 250, prose(65, 12) * 30, *[prose(70 + i, 30) + passage + prose(90 + i, 30) for i in range(8)]]
    got = {r["doc_id"]: tuple(r)[1:] for r in repeats.remove_repeats(documents(spark, texts, extra=True)).collect()}
    assert [got[i] for i in range(len(texts))] == plain_repeats(texts, 400)


def test_repeats_of_no_rows_and_of_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "x" * 500), (None, "y" * 100), (None, None), (5, prose(5, 200))], "doc_id long, text string")
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    assert sorted((r["n_bytes"], r["n_removed"]) for r in repeats.remove_repeats(docs).collect()) == [(0, 0), (100, 0), (500, 500), (len(prose(5, 200)), 0)]


def test_one_id_for_several_texts(spark):
    passage = prose(50, 80)[:450]
    texts = [(5, prose(1, 90)), (5, passage + prose(2, 60)), (5, prose(3, 40) + passage), (6, prose(4, 90)), (5, prose(1, 90)), (6, "")]
    rows = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in rows) == sorted((i, *plain) for (i, _), plain in zip(texts, plain_repeats([t for _, t in texts], 400), strict=True))


def test_planted_passages_go_and_clean_texts_stay(spark):
    passages = [prose(100 + i, 75) for i in range(4)]  # over 50 words and over 400 bytes each
    short = " ".join("abcdef"[i % 6] * 5 for i in range(52))  # over 50 words, yet shorter than a passage has to be
    texts = [f"{prose(i, 30 + i)}\n{p}\n{prose(900 + i, 30)}" for i, p in enumerate(passages * 3)] + [f"{prose(i, 60)} {short}" for i in (40, 41)] + [prose(i, 200) for i in range(60, 70)]
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert len(short) < 400 <= min(map(len, passages))
    assert all(rows[i]["n_spans"] == 1 and rows[i]["n_removed"] >= len(passages[i % 4]) for i in range(12))
    assert all(rows[i]["n_removed"] == 0 for i in range(12, len(texts)))


def test_near_copies_with_null_and_repeated_ids(spark):
    long = prose(9, 600)
    rows = [(None, long), (7, long + " end"), (7, prose(8, 500)), (3, prose(7, 500)), (None, prose(6, 500)), (8, long + " fin"), (8, None)]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], rows[2], rows[3], rows[4], rows[6]]))
