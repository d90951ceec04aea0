"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. ``run`` writes every stage's result
to the cluster's shared folder before the next begins, so a lost executor never
costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.llm.exact_duplicates import drop_exact_copies
from plateflow.llm.near_duplicates import drop_near_copies
from plateflow.llm.packing import pack_examples
from plateflow.llm.quality import drop_low_quality
from plateflow.llm.queries import read, tokenizer_file, trusted_ids
from plateflow.llm.source_mix import mix_sources
from plateflow.llm.staging import stage


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds improbable for their language."""
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are equal but for white space, keep the longest."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share at least four fifths of their runs of five words, keep the one with the smallest id."""
    return drop_near_copies(docs, min_percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources and thin out large ones, in random order."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 4096."""
    return pack_examples(docs, tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read(spark, sf_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir))
    return docs
