"""Corpus jobs: each takes (spark, root), reads the tables it needs whole, and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm import (exact_dedup, hamming_search, importance, language_id, mixing, packing, quality, repeats,
                            secret_spans, sharding, simhash, toxicity)
from creditlake.llm.common import read_table


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file that documents are packed with, in ``folder`` or else in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings by sign code for every embedding whose id is divisible by 50."""
    codes = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), hamming_search.sign_code().alias("code"))
    found = hamming_search.nearest_codes(codes, codes.filter("id % 50 = 0"), k=10)
    return found.withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labels of those not held out."""
    return language_id.identify_languages(read_table(spark, root, "documents"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.copy_groups(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the passages of 400 bytes or more that occur elsewhere."""
    return repeats.remove_repeats(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good, learned from the rated ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    docs = read_table(spark, root, "documents")
    model = quality.fit_grades(docs, read_table(spark, root, "labels").select("doc_id", grade.alias("grade")))
    return quality.grade_documents(docs, model)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Spans of likely secrets in every document."""
    return secret_spans.find_secrets(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path())


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return sharding.balanced_shards(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_sources(read_table(spark, root, "documents")).drop("source", "text_md5")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    return importance.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of those not held out."""
    return toxicity.document_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
