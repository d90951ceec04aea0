"""Connected components of a link table that may have any number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.staging import stage


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the links, to see when they stop changing."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``, in any order, repeated or not.
    Each step joins every node's larger neighbours, then its smaller ones, to its
    smallest neighbour, until only stars around the smallest nodes are left. The
    number of links never grows and the steps grow with the logarithm of the
    largest component; each step is written, so a lost executor repeats little.
    """
    edges = stage(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written, so that the join below is dealt anew and a node with very many links can be split.
        least = stage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # The smallest node of a star keeps no link of its own above; its neighbours keep theirs to it.
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stage(small.where("a <> b").unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    heads = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(heads)
