"""The best customers, by how recently, how often and for how much they order.

A buyer's place among all others follows from how many have each value. Values are
counted first and then added up in levels that share their leading digits: only the
levels, whose number is bounded, are ever sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import cents, idiv, pct, to_scaled_decimal

#: Leading digits that values of a level share.
LEADING = 4


def level_of(value: Column) -> Column:
    """A number that never falls as the integer ``value`` rises, with at most 10**LEADING results for each length."""
    size = F.abs(value)
    scale = F.greatest(F.length(size.cast("string")) - LEADING, F.lit(0))
    return F.signum(value).cast("long") * (scale * 10**LEADING + idiv(size, F.pow(F.lit(10), scale)))


def standings(buyers: DataFrame, value: str) -> DataFrame:
    """Per distinct ``value``: buyers with a smaller one (``worse``) and their cents, next to all buyers and cents."""
    values = buyers.groupBy(value).agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("c")).withColumn("level", level_of(F.col(value)))
    before = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = values.groupBy("level").agg(F.sum("n").alias("n"), F.sum("c").alias("c")).select(
        "level", *[F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"{x}_below") for x in "nc"],
        *[F.sum(x).over(whole).alias(f"{x}_all") for x in "nc"])
    inside = Window.partitionBy("level").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return values.select(value, "level", *[F.coalesce(F.sum(x).over(inside), F.lit(0)).alias(f"{x}_inside") for x in "nc"]).join(
        levels, on="level", how="inner").select(
        value, (F.col("n_below") + F.col("n_inside")).alias("worse"), "n_all",
        (F.col("c_below") + F.col("c_inside")).alias("worse_cents"), "c_all")


def customer_value_scores(paid_orders: DataFrame) -> DataFrame:
    """One row per buyer: last order, orders, revenue, a score from 1 to 5 for each, and a revenue share.

    Buyers with equal values have equal scores. ``revenue_share_pct`` is what buyers
    with at least this buyer's revenue bring of all revenue.
    """
    buyers = paid_orders.groupBy("user_id").agg(
        F.max(F.to_date("order_datetime")).alias("last_order_date"), F.count(F.lit(1)).alias("orders"),
        F.sum(cents(F.col("order_value"))).alias("cents")).withColumn("day", F.unix_date("last_order_date").cast("long"))
    out = buyers
    score = 1 + idiv(F.col("worse") * 5, F.col("n_all"))
    for value, name in (("day", "recency_score"), ("orders", "frequency_score")):
        out = out.join(standings(buyers, value).select(value, score.cast("int").alias(name)), on=value, how="inner")
    share = pct(F.col("c_all") - F.col("worse_cents"), F.col("c_all"))
    by_revenue = standings(buyers.withColumn("revenue_cents", F.col("cents")), "revenue_cents").select(
        F.col("revenue_cents").alias("cents"), score.cast("int").alias("monetary_score"), share.alias("revenue_share_pct"))
    return out.join(by_revenue, on="cents", how="inner").select(
        "user_id", "last_order_date", "orders", to_scaled_decimal(F.col("cents"), 2).cast("decimal(20,2)").alias("revenue"),
        "recency_score", "frequency_score", "monetary_score", "revenue_share_pct")
