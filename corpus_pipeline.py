"""From raw documents to a tokenised training mix, stage by stage.

Each stage takes what the one before kept. Its result is written to the cluster's
shared folder and read back, so a lost executor never costs more than one stage. What a
stage wrote on its way is deleted once its result is there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nocturne.llm.common import temporary_tables
from nocturne.llm.exact_dedup import drop_exact_duplicates
from nocturne.llm.mixing import mixed_documents
from nocturne.llm.pieces import MODEL, encode_pieces
from nocturne.llm.quality_rules import drop_low_quality
from nocturne.llm.simhash import drop_near_duplicates
from nocturne.session import scratch_path
from nocturne.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return drop_low_quality(docs, from_files=True)


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return drop_exact_duplicates(docs, from_files=True)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, from_files=True)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs, from_files=True)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document of the mix, and the text that they decode to."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            found = stage(spark, docs, tables_dir)
            path = scratch_path(spark, name.replace(" ", "-"))
            found.write.parquet(path)
        docs = spark.read.schema(found.schema).parquet(path)
    return docs
