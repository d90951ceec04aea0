"""The package's jobs over a folder of tables, with results reduced to ids, counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.backoff_scores import backoff_scores
from plateflow.llm.boilerplate_lines import drop_shared_lines
from plateflow.llm.exact_duplicates import exact_copies
from plateflow.llm.fill_in_middle import rearranged, restored
from plateflow.llm.importance_sampling import importance_ranks
from plateflow.llm.length_histogram import length_histogram
from plateflow.llm.near_duplicates import near_copies
from plateflow.llm.packing import pack_examples
from plateflow.llm.personal_data import personal_data
from plateflow.llm.source_mix import mix_sources
from plateflow.llm.vector_duplicates import vector_copies
from plateflow.sources.store import join_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that were labelled as good and not toxic."""
    return read(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a backoff model of the others."""
    return backoff_scores(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and nearly equal direction."""
    return vector_copies(read(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the lines that many sources share."""
    return drop_shared_lines(read(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per language for every encoded length as a context limit."""
    return length_histogram(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), group_col="lang")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    found = exact_copies(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data or words that reveal it."""
    found = personal_data(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nearly all their runs of five words."""
    return near_copies(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in random order, with small sources repeated and large ones thinned out."""
    return mix_sources(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document's tokens lies in sequences of 4096, with a checksum of its ids."""
    pieces = pack_examples(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Documents ranked by how much their words resemble those of the benchmark; a tenth is drawn."""
    ranks = importance_ranks(read(spark, folder, "documents"), read(spark, folder, "benchmark"), max_words=1)
    return ranks.withColumnRenamed("id", "doc_id")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents are cut to have their middle moved to the end, with digests of the result and of the text rebuilt from it."""
    new = read(spark, folder, "documents").select("doc_id", rearranged(F.col("doc_id"), F.col("text")).alias("new")).select("doc_id", "new.*")
    return new.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("text", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
