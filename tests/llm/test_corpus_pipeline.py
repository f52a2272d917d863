"""The corpus pipeline on odd documents: what each stage keeps, and its columns."""

from __future__ import annotations

from collections import Counter

from corpus_rows import SCHEMA, documents, odd_texts, prose

import corpus_pipeline
from creditlake.llm import mixing


def test_stages_pass_whole_documents_on(spark):
    docs = documents(spark, odd_texts() + [prose(i, 60) for i in range(40)] + [prose(7, 60)])
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == columns
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    assert {0, 1, 2, 3, 19}.isdisjoint(kept["language"]) and len(kept["language"]) == 56
    assert 10 not in kept["exact_copies"] and {11, 60}.issubset(kept["exact_copies"]) and len(set(kept["exact_copies"])) == len(kept["exact_copies"])
    assert set(kept["near_copies"]) < set(kept["exact_copies"])
    assert set(kept["mixing"]) <= set(kept["near_copies"])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(kept["mixing"])


def test_null_and_repeated_ids_pass_every_stage(spark):
    texts = [prose(i, 60) for i in range(8)]
    ids = [None, None, 5, 5, 1, 2, 3, 4]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in zip(ids, texts, strict=True)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
    taken = Counter(r["text"] for r in docs.collect())
    assert set(texts) <= set(taken) and max(taken.values()) <= 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert Counter(r["doc_id"] for r in packed) == Counter(r["doc_id"] for r in docs.collect())


def test_missing_languages_are_filled_in_and_only_wordless_texts_go(spark):
    docs = documents(spark, [prose(i, 60) for i in range(20)] + ["42 !", None])
    kept = {r["doc_id"]: r for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    given = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept) == set(range(20)) and all(r["lang"] in ("en", "de") and r["text"] == given[i]["text"] for i, r in kept.items())
    assert all(kept[i]["lang"] == r["lang"] for i, r in given.items() if i in kept and r["lang"])


def test_mixed_documents_are_whole(spark):
    docs = documents(spark, [prose(i, 30 + 7 * i) for i in range(24)])
    size = {r["text"]: len(r["text"].split()) for r in docs.collect()}
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {r["text"] for r in mixed} <= set(size)
    words, target = Counter(), {r["source"]: r["target"] for r in mixing.mix_sources(docs).collect()}
    for r in mixed:
        words[r["source"]] += size[r["text"]]
    assert all(abs(words[s] - target[s]) <= max(size.values()) / 2 + 1 for s in target)


def test_whole_run(spark, tmp_path):
    documents(spark, odd_texts()).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_no_documents(spark):
    docs = documents(spark, ["a"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
