"""From raw documents to packed training sequences, one stored stage at a time.

Each stage takes (spark, docs, sf_dir), works on all documents the stage before it
kept and returns those that go on, with the columns of ``documents``; the last one returns the
packed pieces. ``run`` stores every stage's result as Parquet in the shared checkpoint
folder and goes on from there, so a stage that fails never repeats the ones before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from creditlake.llm import exact_dedup, language_id, mixing, packing, simhash
from creditlake.llm.common import checkpoint_folder, cut_lineage
from creditlake.llm.queries import tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any letters, for which no language can be told, and labels those without a language."""
    return language_id.keep_known_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the largest doc_id of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest doc_id, of each group of near-duplicates."""
    return simhash.drop_near_copies(docs, shingle=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source to its target share: documents come whole, once or repeatedly, or not at all."""
    return mixing.emit_mix(docs, cut_lineage(mixing.whole_documents(mixing.mix_sources(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the mixed documents into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
