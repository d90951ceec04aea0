"""Lines that many sites share, such as menus and notices, and documents without them.

Every distinct line gets a HyperLogLog sketch of the sites it occurs on; sketches
merge in the aggregation, so a line on millions of pages costs no more memory
than one on ten. Only lines whose estimate is near the threshold are counted
exactly. Built-in Spark functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.staging import free_name, stage

#: Sites on which a line must occur to be boilerplate.
MIN_SITES = 10
#: Estimates further than this from the threshold decide by themselves; it is over six
#: standard errors of a sketch with 2**12 registers.
MARGIN = 0.1
_LOG2_REGISTERS = 12


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """Hash of the line without white space at its ends; null for a blank line."""
    bare = F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines that occur on at least ``min_sites`` distinct sites.

    ``lines`` has the columns ``key`` and ``site``; a null site is no site.
    """
    spread = stage(lines.where("site is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_LOG2_REGISTERS))).alias("sites"),
    ).where((F.col("n") >= min_sites) & (F.col("sites") >= min_sites * (1 - MARGIN) - 1)))
    clear = F.col("sites") > min_sites * (1 + MARGIN) + 1
    near = lines.join(spread.where(~clear).select("key"), "key", "left_semi").where("site is not null")
    exact = near.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites)
    return spread.where(clear).select("key").unionByName(exact.select("key"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      site_col: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with shared lines taken out of the texts, and a column ``lines_removed``.

    Lines are compared without white space at their ends; blank lines stay. A null
    text stays null. Rows that repeat an id are cleaned alike. If ``docs`` has a
    column ``lines_removed``, the new one gets a leading underscore.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"),
                       F.explode(F.array_distinct(F.transform(_lines(F.col(text_col)), _key))).alias("key"))
    lines = stage(rows.where("key is not null"))
    shared = stage(shared_lines(lines.select("key", "site"), min_sites))
    of_id, found, removed = (free_name(docs, x) for x in ("of_id", "shared_keys", "lines_removed"))
    by_doc = lines.join(shared, "key", "left_semi").groupBy(F.col("id").alias(of_id)).agg(F.collect_set("key").alias(found))
    marked = docs.join(by_doc, F.col(id_col).eqNullSafe(F.col(of_id)), "left")
    kept = F.filter(_lines(F.col(text_col)), lambda line: ~F.coalesce(F.array_contains(found, _key(line)), F.lit(False)))
    cleaned = F.when(F.col(found).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    count = F.when(F.col(found).isNull(), 0).otherwise(F.size(_lines(F.col(text_col))) - F.size(kept))
    return marked.select(*(cleaned.alias(c) if c == text_col else F.col(c) for c in docs.columns), count.alias(removed))
