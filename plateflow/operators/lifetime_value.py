"""Revenue per signed-up user over the weeks after signup, by acquisition channel and cohort.

Orders are summed per user and day, then per user into one column for each week, so
the groups are built from one row per user, whatever a user ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions import cents, idiv, round_ratio, to_scaled_decimal

LAST_WEEK = 8


def weekly_orders(cohorts: DataFrame, paid_orders: DataFrame, last_week: int = LAST_WEEK) -> DataFrame:
    """Per user: orders ``n<w>`` and their cents ``c<w>`` in each week, counted from the cohort's Monday."""
    by_day = paid_orders.groupBy("user_id", F.to_date("order_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("order_value"))).alias("c"))
    since = F.datediff("day", "cohort_start_date")
    weeks = by_day.join(cohorts, on="user_id", how="inner").filter(since >= 0).withColumn("week", idiv(since, 7))
    return weeks.filter(F.col("week") <= last_week).groupBy("user_id").agg(*[
        F.sum(F.when(F.col("week") == w, F.col(c)).otherwise(0)).alias(f"{c}{w}") for c in "nc" for w in range(last_week + 1)])


def channel_lifetime_value(cohorts: DataFrame, segments: DataFrame, paid_orders: DataFrame, last_week: int = LAST_WEEK) -> DataFrame:
    """Per channel, cohort and week: users, buyers, repeat buyers, revenue and revenue per user, all up to that week.

    Weeks that begin after the last order have no row, so unfinished history never
    looks like a loss of customers. ``paid_orders`` are successful and have a time.
    """
    users = cohorts.join(segments.select("user_id", "acquisition_channel"), on="user_id", how="inner").join(
        weekly_orders(cohorts, paid_orders, last_week), on="user_id", how="left")
    sums = []
    for w in range(last_week + 1):
        n, c = (sum((F.coalesce(f"{x}{i}", F.lit(0)) for i in range(w + 1)), F.lit(0)) for x in "nc")
        sums += [F.count_if(n >= 1).alias(f"_buyers{w}"), F.count_if(n >= 2).alias(f"_repeat{w}"), F.sum(c).alias(f"_cents{w}")]
    groups = users.groupBy("acquisition_channel", "cohort_start_date").agg(F.count(F.lit(1)).alias("users"), *sums)
    rows = F.array(*[F.struct(
        F.lit(w).alias("week_index"), F.col(f"_buyers{w}").alias("buyers"), F.col(f"_repeat{w}").alias("repeat_buyers"),
        F.col(f"_cents{w}").alias("_cents")) for w in range(last_week + 1)])
    last_day = paid_orders.select(F.max(F.to_date("order_datetime"))).scalar()
    return groups.select("acquisition_channel", "cohort_start_date", "users", F.inline(rows)).filter(
        F.date_add("cohort_start_date", F.col("week_index") * 7) <= last_day
    ).select(
        "acquisition_channel", "cohort_start_date", "week_index", "users", "buyers", "repeat_buyers",
        to_scaled_decimal(F.col("_cents"), 2).cast("decimal(20,2)").alias("revenue"),
        round_ratio(F.col("_cents"), F.col("users") * 100, 2).cast("decimal(18,2)").alias("revenue_per_user"),
    )
