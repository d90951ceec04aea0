"""Exact copies of texts, found by digest, with frequent digests settled without a shuffle.

A Misra-Gries summary names every digest that holds more than a given share of
the rows. Their groups are counted exactly, and the few winners go to all tasks,
which label their rows where they are. Only the other digests are shuffled, so
no shuffle partition receives a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.staging import free_name, stage

#: A digest with more than this share of all rows is certain to be in the summary,
#: which has at most ``1 / FREQUENT_SHARE`` entries, whatever the input's size.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its ASCII white space, in lower-case hex; null counts as empty.

    Not as bytes: the summary of frequent values takes equal byte arrays for different ones.
    """
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def _winners(rows: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", "row_no"))
    return rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and digest.

    Texts that are equal without white space form a group; the longest original
    stays, of equally long ones the smallest id. A null text equals an empty one.
    Rows that repeat an id and its text are copies like any other, and just one of
    them has ``kept``. A row without an id stays only if no equally long one has an
    id. Other columns are ignored; no rows in give no rows out.
    """
    rows = stage(docs.select(
        F.col(id_col).alias("id"),
        text_digest(F.col(text_col)).alias("digest"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        F.monotonically_increasing_id().alias("row_no"),
    ))
    frequent = rows.freqItems(["digest"], FREQUENT_SHARE).select(F.explode(F.array_distinct("digest_freqItems")).alias("digest"))
    # At most 1 / FREQUENT_SHARE rows; written, since a second summary may name other digests.
    settled = stage(_winners(rows.join(F.broadcast(frequent), "digest")))
    common = rows.join(F.broadcast(settled), "digest")
    rest = rows.join(F.broadcast(settled.select("digest")), "digest", "left_anti")
    found = common.unionByName(rest.join(_winners(rest), "digest"))
    return found.select(
        "id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("best.row_no")).alias("kept"),
        "digest",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    digest, kept_id, kept_digest = (free_name(docs, x) for x in ("digest", "kept_id", "kept_digest"))
    kept = exact_copies(docs, id_col, text_col).where("kept").select(
        F.col("id").alias(kept_id), F.col("digest").alias(kept_digest))
    marked = docs.withColumn(digest, text_digest(F.col(text_col)))
    same = F.col(id_col).eqNullSafe(F.col(kept_id)) & (F.col(digest) == F.col(kept_digest))
    # Rows that repeat an id and its text all match; the join has put them side by side.
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, digest]).drop(digest)
