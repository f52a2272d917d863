"""Mixing, sharding and packing: budgets, balance and an exact round trip of the tokens."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import documents, odd_texts, prose
from tokenizers import Tokenizer

from creditlake.llm import mixing, packing, sharding
from creditlake.llm.queries import tokenizer_path


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, repeats=2.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, target = share * sum(sizes.values()), dict.fromkeys(order, 0.0)
    free = set(order)
    while free:
        left = total - sum(target[s] for s in order if s not in free)
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > repeats * sizes[s]}
        target.update({s: repeats * sizes[s] for s in over} if over else {s: level * weight[s] for s in free})
        free = free - over if over else set()
    return target


def test_mix_meets_each_budget(spark):
    texts = odd_texts() + [prose(i, 20 + 13 * i) for i in range(60)]
    docs = documents(spark, texts, extra=True)
    rows = mixing.mix_sources(docs).collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert {r["doc_id"]: r["size"] for r in rows} == dict(enumerate(words))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sorted(mixing.mix_sources(docs.repartition(5)).collect()) == sorted(rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_emitted_mix_holds_the_words_taken(spark):
    docs = documents(spark, odd_texts() + [prose(i, 20 + 13 * i) for i in range(30)], extra=True)
    mix = mixing.mix_sources(docs)
    out = mixing.emit_mix(docs, mix)
    assert out.columns == docs.columns
    words = defaultdict(int)
    for r in out.select("doc_id", "text").collect():
        words[r["doc_id"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
    assert dict(words) == {r["doc_id"]: r["taken"] for r in mix.collect() if r["taken"]}


@pytest.mark.parametrize("per_block,at_once", [(10_000, 2_000), (9, 2_000), (9, 8)], ids=["one block", "one level", "several levels"])
def test_shards_are_even_and_gapless(spark, per_block, at_once):
    texts = odd_texts()[:16] + [prose(i % 150, 20 + i % 150) for i in range(400)]
    rows = sharding.balanced_shards(documents(spark, texts, extra=True), shards=6, groups_per_block=per_block, blocks_at_once=at_once).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    held, homes, slots = defaultdict(int), defaultdict(set), defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        held[r["shard"]] += r["size"]
        homes[data].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(held.values()) - min(held.values()) <= 0.005 * sum(held.values()) / 6


def test_differencing_beats_dealing_in_turn():
    sizes = [8, 7, 6, 5, 4]
    parts = [p[-1] for p in sharding.difference([[0, s] for s in sizes])]
    assert abs(sum(s if p else -s for s, p in zip(sizes, parts, strict=True))) == 2  # what the method gives for these sizes
    assert sharding.difference([]) == []


def test_no_documents_fill_no_shard(spark):
    assert sharding.balanced_shards(documents(spark, ["a"]).limit(0)).count() == 0


def test_pieces_give_the_tokens_back(spark):
    texts = odd_texts() + ["It's 5'RE don't\x1cstop<|endoftext|>now", "Σίσυφος ΟΔΟΣ İi é ́x", "<|ENDOFTEXT|>"]
    coder = Tokenizer.from_file(tokenizer_path())
    rows = packing.pack_documents(documents(spark, texts, extra=True), tokenizer_path()).collect()
    pieces, bins = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]][r["piece"]] = r
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 1]
        cuts = [ids[a:a + 4096] for a in range(0, len(ids), 4096)]
        assert [(pieces[i][k]["start"], pieces[i][k]["length"], pieces[i][k]["ids_crc32"]) for k in range(len(pieces[i]))] == [
            (4096 * k, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cuts)], text
    for held in bins.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(bins) <= sum(r["length"] for r in rows) // 4096 + 2
    assert packing.pack_documents(documents(spark, texts).limit(0), tokenizer_path()).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(3).integers(1, 700, 500)
    home, offset = packing.best_fit(lengths, (1000, 4, 500_000), rule=rule)
    for b in set(home):
        mine = lengths[home == b]
        assert mine.sum() <= 1000 and len(mine) <= 4 and (mine ** 2).sum() <= 500_000
        assert sorted(offset[home == b]) == sorted(np.cumsum(mine[np.argsort(offset[home == b])]) - mine[np.argsort(offset[home == b])])
    with pytest.raises(ValueError):
        packing.best_fit(np.array([30]), (1000, 4, 800))


def test_tokenizer_folder_can_be_named():
    assert tokenizer_path("/vocab") == os.path.join("/vocab", "word_bpe_49k.json")
