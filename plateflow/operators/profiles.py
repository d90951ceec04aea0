"""Every version of a user's profile with the time it held, and the orders placed under it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import normalize_label

#: A change in any of these makes a new version.
TRACKED = ("device", "acquisition_channel", "age", "gender", "city")


def profile_versions(profiles: DataFrame) -> DataFrame:
    """One row per user and version: the tracked values, ``valid_from`` and ``valid_to`` (exclusive).

    ``profiles`` are all landed rows, copies included. A copy or another spelling
    starts no version; a return to earlier values does. The first version also
    holds for all time before it (NULL ``valid_from``), the last one still holds
    (NULL ``valid_to``).
    """
    in_order = Window.partitionBy("user_id").orderBy("loaded_at")
    values = F.struct(*TRACKED)
    tidy = profiles.filter(F.col("user_id").isNotNull()).select("user_id", "loaded_at", *[
        F.col(c) if c == "age" else normalize_label(F.col(c)).alias(c) for c in TRACKED])
    starts = tidy.withColumn("same", values.eqNullSafe(F.lag(values).over(in_order))).filter(~F.col("same"))
    version = F.row_number().over(in_order)
    return starts.select(
        "user_id", version.alias("version"), *TRACKED,
        F.when(version > 1, F.col("loaded_at")).alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to"))


def credit_to_versions(versions: DataFrame, paid_orders: DataFrame) -> DataFrame:
    """``versions`` with the number and value of the orders that were placed while each one held.

    ``paid_orders`` are successful and have a time. Each order of a known user counts once.
    """
    placed = F.col("order_datetime")
    held = F.coalesce(F.col("valid_from") <= placed, F.lit(True)) & F.coalesce(placed < F.col("valid_to"), F.lit(True))
    sales = (
        paid_orders.select("user_id", "order_datetime", "order_value")
        .join(versions.select("user_id", "version", "valid_from", "valid_to"), on="user_id", how="inner")
        .filter(held).groupBy("user_id", "version")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue"))
    )
    return versions.join(sales, on=["user_id", "version"], how="left").select(
        *versions.columns, F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))
