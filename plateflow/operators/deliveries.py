"""How punctual each restaurant's deliveries are, and whether late ones cost customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import round_ratio

#: Days in which a customer counts as having returned.
RETURN_DAYS = 56


def order_days(paid_orders: DataFrame) -> DataFrame:
    """One row per user and day with orders: the day's last order time and the next day with orders.

    A user's window holds days, not orders, so the calendar bounds it however much one account orders.
    """
    days = paid_orders.groupBy("user_id", F.to_date("order_datetime").alias("day")).agg(F.max("order_datetime").alias("last_order"))
    return days.withColumn("next_day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))


def restaurant_delivery_report(paid_orders: DataFrame, restaurants: DataFrame, return_days: int = RETURN_DAYS) -> DataFrame:
    """Per restaurant: deliveries, late ones, mean delay, and customers who ordered again after late and punctual ones.

    A delivery is late if it took longer than the restaurant usually needs. Whether a
    customer came back, to any restaurant, is counted only for deliveries old enough
    that the whole of ``return_days`` has been seen since. ``paid_orders`` are
    successful and have a time; those without a restaurant or a delivery time count
    only as returns.
    """
    last_day = paid_orders.select(F.max(F.to_date("order_datetime"))).scalar()
    delivered = paid_orders.filter(F.col("restaurant_id").isNotNull() & (F.col("delivery_time_min") > 0)).select(
        "user_id", "restaurant_id", "order_datetime", "delivery_time_min", F.to_date("order_datetime").alias("day"))
    again = (F.col("order_datetime") < F.col("last_order")) | (F.datediff("next_day", "day") <= return_days)
    delay = F.col("delivery_time_min") - F.col("avg_delivery_min")
    late, followed, returned = F.col("delay") > 0, F.col("followed"), F.col("returned")
    return (
        delivered.join(order_days(paid_orders), on=["user_id", "day"], how="inner")
        .join(restaurants.select("restaurant_id", "avg_delivery_min"), on="restaurant_id", how="inner")
        .select("restaurant_id", delay.alias("delay"), F.coalesce(again, F.lit(False)).alias("returned"),
                (F.datediff(last_day, "day") >= return_days).alias("followed"))
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"), F.count_if(late).alias("late_deliveries"),
            round_ratio(F.sum("delay"), F.count(F.lit(1)), 2).cast("decimal(18,2)").alias("avg_delay_min"),
            F.count_if(followed & ~late).alias("on_time_followed"), F.count_if(followed & ~late & returned).alias("on_time_returned"),
            F.count_if(followed & late).alias("late_followed"), F.count_if(followed & late & returned).alias("late_returned"),
        )
    )
