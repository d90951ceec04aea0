"""Intermediate tables in the cluster's shared folder, and column names that don't clash."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plateflow.sources.store import join_path, shared_folder


def new_folder(spark: SparkSession) -> str:
    """A path in the shared folder that no other run uses."""
    return join_path(shared_folder(spark), "corpus", uuid.uuid4().hex)


def stage(df: DataFrame) -> DataFrame:
    """Write the rows as a Parquet table in the shared folder and read them from there.

    Later jobs start from the written rows: lost executors cost only their own
    tasks, and values that depend on task order are fixed once written.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base
