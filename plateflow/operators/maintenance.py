"""Erasure and delisting: the cascade rules of the source database as Spark jobs.

Erasing a user removes the profile and all of that user's events and orders
(delete cascade). Delisting a restaurant removes it from the catalogue and
clears its id on events and orders without dropping them (set NULL). Both are
anti/left joins against the small, distinct set of affected keys, and both
write their result to a new folder, never over their own input, so a rerun on
the output changes nothing further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.sources.store import join_path, write_table


def _count(df: DataFrame) -> int:
    return df.count()


def erased_user_ids(erasures: DataFrame) -> DataFrame:
    """Distinct requested user ids, whatever the time, reason or repetition."""
    return erasures.select("user_id").filter(F.col("user_id").isNotNull()).distinct()


def without_users(df: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``user_id`` is not among ``user_ids``."""
    return df.join(user_ids, on="user_id", how="left_anti")


def erase_users(
    erasures: DataFrame, clean_users: DataFrame, clean_events: DataFrame, clean_orders: DataFrame,
    out_folder: str,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rewrites the three clean tables without erased users under ``out_folder``.

    Returns the report (table_name, rows_before, rows_erased, rows_after) and
    the rewritten tables.
    """
    spark = clean_users.sparkSession
    ids = erased_user_ids(erasures)
    rows, written = [], {}
    for name, df in (("clean_users", clean_users), ("clean_events", clean_events), ("clean_orders", clean_orders)):
        before = _count(df)
        out = write_table(without_users(df, ids), join_path(out_folder, name))
        after = _count(out)
        written[name] = out
        rows.append((name, before, before - after, after))
    report = spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"
    )
    return report, written


def delisted_ids(delistings: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Distinct delisted restaurant ids that are in the catalogue."""
    ids = delistings.select("restaurant_id").filter(F.col("restaurant_id").isNotNull()).distinct()
    return ids.join(restaurants.select("restaurant_id"), on="restaurant_id", how="left_semi")


def clear_restaurant(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Sets ``restaurant_id`` to NULL where it names one of ``ids``; adds ``_cleared``."""
    flagged = ids.withColumn("_cleared", F.lit(True))
    joined = df.join(flagged, on="restaurant_id", how="left")
    cleared = F.coalesce(F.col("_cleared"), F.lit(False))
    return joined.select(
        *[
            F.when(cleared, F.lit(None).cast("long")).otherwise(F.col(c)).alias(c) if c == "restaurant_id" else F.col(c)
            for c in df.columns
        ],
        cleared.alias("_cleared"),
    )


def delist_restaurants(
    delistings: DataFrame, restaurants: DataFrame, clean_events: DataFrame, clean_orders: DataFrame,
    out_folder: str,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rewrites restaurants, clean events and clean orders under ``out_folder``.

    Returns the report (table_name, rows_after, rows_changed) and the tables.
    """
    spark = restaurants.sparkSession
    ids = delisted_ids(delistings, restaurants)
    written: dict[str, DataFrame] = {}
    rows = []
    before = _count(restaurants)
    rest = write_table(restaurants.join(ids, on="restaurant_id", how="left_anti"), join_path(out_folder, "restaurants"))
    written["restaurants"] = rest
    after = _count(rest)
    rows.append(("restaurants", after, before - after))
    for name, df in (("clean_events", clean_events), ("clean_orders", clean_orders)):
        out = write_table(clear_restaurant(df, ids).drop("_cleared"), join_path(out_folder, name))
        changed = df.join(ids, on="restaurant_id", how="left_semi").count()
        written[name] = out
        rows.append((name, _count(out), changed))
    report = spark.createDataFrame(rows, "table_name string, rows_after bigint, rows_changed bigint")
    return report, written
