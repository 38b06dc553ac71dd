"""Preparation of a training corpus: from raw documents to a mixed, shuffled set of texts.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again for the next one. All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskrecon.llm import corpus, decontamination, line_dedup, quality, simhash, source_mixing


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return quality.accepted(docs, corpus.read(spark, root, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that stand in an earlier document or place."""
    return line_dedup.drop_repeated_runs(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents without benchmark items."""
    return decontamination.clean_documents(docs, corpus.read(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their weights, in shuffled shards."""
    return source_mixing.mixed_corpus(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = corpus.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, root), name)
    return docs
