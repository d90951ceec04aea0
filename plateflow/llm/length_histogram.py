"""Token counts of a corpus for every context limit, from an exact histogram of lengths.

Each document is encoded once and only its length is kept. There are few distinct
lengths, so sums over the histogram answer any question about limits: how many
tokens remain if texts are cut at a limit, how many documents fit, and quantiles.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the byte-pair vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 20


def encoded_length(encode, text: str, part_chars: int = PART_CHARS) -> int:
    """Number of tokens; parts end before a space between letters, where tokens always end."""
    total = at = 0
    while at < len(text):
        end = at + part_chars
        while end < len(text) and not (text[end] == " " and text[end - 1].isalpha() and text[end + 1 : end + 2].isalpha()):
            end += 1
        total += len(encode(text[at:end]))
        at = end
    return total


def length_histogram(docs: DataFrame, ranks_path: str, text_col: str = "text", group_col: str | None = None) -> DataFrame:
    """Documents per encoded length: group, n_tokens, documents and sums for that length as a limit.

    ``ranks_path`` is a file of byte-pair ranks. With ``n_tokens`` as the context
    limit, ``fitting`` documents need no cut and ``truncated_tokens`` are left in
    all when longer ones are cut; ``all_documents`` and ``all_tokens`` are the
    group's totals. A null text has no tokens, a null group is a group, and rows
    that repeat count each time.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        encode = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary
        for batch in batches:
            lengths = [encoded_length(encode, x.as_py() or "") for x in batch["text"]]
            yield pa.RecordBatch.from_pydict({"group": batch["group"], "n_tokens": pa.array(lengths, pa.int64())})

    group = F.col(group_col).cast("string") if group_col else F.lit("all")
    lengths = docs.select(group.alias("group"), F.col(text_col).alias("text")).mapInArrow(run, "group string, n_tokens long")
    counts = lengths.groupBy("group", "n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    up = Window.partitionBy("group").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy("group")
    tokens = F.col("n_tokens") * F.col("documents")
    sums = counts.withColumns({
        "fitting": F.sum("documents").over(up),
        "fitting_tokens": F.sum(tokens).over(up),
        "all_documents": F.sum("documents").over(every),
        "all_tokens": F.sum(tokens).over(every),
    })
    cut = (F.col("all_documents") - F.col("fitting")) * F.col("n_tokens")
    return sums.withColumn("truncated_tokens", F.col("fitting_tokens") + cut).drop("fitting_tokens")


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Per group and context limit: documents that fit, and tokens left when longer ones are cut."""
    wanted = histogram.sparkSession.createDataFrame([(x,) for x in limits], "context_limit long")
    fits = F.when(F.col("n_tokens") <= F.col("context_limit"), F.col("n_tokens"))
    last = histogram.crossJoin(F.broadcast(wanted)).groupBy("context_limit", "group").agg(
        F.max_by(F.struct("n_tokens", "fitting", "truncated_tokens"), fits).alias("x"), F.max("all_documents").alias("all_documents"))
    more = (F.col("all_documents") - F.col("x.fitting")) * (F.col("context_limit") - F.col("x.n_tokens"))
    # Where no document fits, each is cut to the limit.
    return last.select("context_limit", "group", F.coalesce("x.fitting", F.lit(0)).alias("fitting"), F.coalesce(
        F.col("x.truncated_tokens") + more, F.col("all_documents") * F.col("context_limit")).alias("truncated_tokens"))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """Per group and share: the smallest length that at least that share of the documents don't exceed."""
    wanted = F.explode(F.array(*map(F.lit, shares))).alias("share")
    rows = histogram.select("group", "n_tokens", "fitting", "all_documents", wanted)
    return rows.where("fitting >= share * all_documents").groupBy("group", "share").agg(F.min("n_tokens").alias("n_tokens"))
