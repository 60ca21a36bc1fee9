"""Prepare a text corpus: from raw documents to shards for training.

Documents in no known language go, one document of each group of near-duplicates stays,
documents with benchmark passages go, the sources are mixed to their target weights, and
the mix is dealt into shards that all match it. Every stage works on the whole result of
the one before, written as a table, so a lost executor or a failed stage repeats only its
own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.llm.decontamination import clean_documents
from starload.llm.language import identified_documents, train
from starload.llm.mixing import mix_documents
from starload.llm.near_duplicates import unique_documents
from starload.llm.queries import held_out
from starload.llm.sharding import shard_documents
from starload.session import store
from starload.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, judged by a model learnt from the labelled ones."""
    return identified_documents(docs, train(docs.where(~held_out())))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return unique_documents(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't make up a twentieth of."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return shard_documents(docs)


STAGES = [
    ("languages", known_languages),
    ("near-duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the written shards."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
