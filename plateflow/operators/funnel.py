"""Conversion funnel over first stage times.

A user reaches a stage by ever emitting one of its event types, in any order
and any session; the funnel counts are therefore independent and a step rate
can exceed 100%. Payment has two sources: the payment event and, as a
fallback by priority (not by earliest time), the first successful order.

Everything is aggregated to one row per user before any join, and the joins
are all on ``user_id``, so the three per-user tables share one partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from plateflow.functions import minutes_between, pct, round_ratio

# Funnel stages and the event types that reach them, in funnel order.
DEFAULT_STAGES: dict[str, tuple[str, ...]] = {
    "browse": ("browse_restaurant",),
    "view": ("view_menu",),
    "addcart": ("add_to_cart",),
    "checkout": ("start_checkout",),
    "payment": ("payment_success", "order_complete"),
}

FIRST_STAGE_COLUMNS = [
    "user_id", "t_signup", "t_browse", "t_view", "t_addcart", "t_checkout", "t_payment",
    "first_order_time_from_orders", "t_first_payment_canonical",
]

# The five step rates: (name, numerator count, denominator count).
RATE_STEPS = [
    ("pct_signup_to_browse", "n_browsed", "total_users"),
    ("pct_browse_to_view", "n_viewed", "n_browsed"),
    ("pct_view_to_addcart", "n_addcart", "n_viewed"),
    ("pct_addcart_to_checkout", "n_checkout", "n_addcart"),
    ("pct_checkout_to_payment", "n_payment", "n_checkout"),
]

# Adjacent steps for elapsed-time statistics: (step, from column, to column).
TIME_STEPS = [
    ("signup_to_browse", "t_signup", "t_browse"),
    ("browse_to_view", "t_browse", "t_view"),
    ("view_to_addcart", "t_view", "t_addcart"),
    ("addcart_to_checkout", "t_addcart", "t_checkout"),
    ("checkout_to_payment", "t_checkout", "t_first_payment_canonical"),
]


def first_stage_times(timed_events: DataFrame, stages: dict[str, tuple[str, ...]] = DEFAULT_STAGES) -> DataFrame:
    """Per user with a timed event, the earliest time of each stage (``t_<stage>``)."""
    ts = F.col("event_datetime")
    aggs = [
        F.min(F.when(F.col("event_type").isin(*types), ts)).alias(f"t_{name}")
        for name, types in stages.items()
    ]
    return timed_events.groupBy("user_id").agg(*aggs)


def first_successful_order(clean_orders: DataFrame) -> DataFrame:
    """Per user, the earliest ``order_datetime`` among successful orders with a time."""
    return (
        clean_orders.filter((F.col("success") == 1) & F.col("order_datetime").isNotNull())
        .groupBy("user_id")
        .agg(F.min("order_datetime").alias("first_order_time_from_orders"))
    )


def user_first_stages(clean_users: DataFrame, stage_times: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Every clean user with signup time, stage times and the canonical payment time.

    ``t_first_payment_canonical`` is the payment event time when present, else
    the first successful order time.
    """
    users = clean_users.select("user_id", F.col("signup_datetime").alias("t_signup"))
    out = users.join(stage_times, on="user_id", how="left").join(first_orders, on="user_id", how="left")
    return out.select(
        "user_id", "t_signup", "t_browse", "t_view", "t_addcart", "t_checkout", "t_payment",
        "first_order_time_from_orders",
        F.coalesce(F.col("t_payment"), F.col("first_order_time_from_orders")).alias(
            "t_first_payment_canonical"
        ),
    )


def _count_set(c: str) -> Column:
    return F.count_if(F.col(c).isNotNull()).cast("long")


def stage_reach(first_stages: DataFrame) -> DataFrame:
    """One row: all users and users reaching each stage (payment: event or order)."""
    return first_stages.agg(
        F.count(F.lit(1)).alias("total_users"),
        _count_set("t_browse").alias("n_browsed"),
        _count_set("t_view").alias("n_viewed"),
        _count_set("t_addcart").alias("n_addcart"),
        _count_set("t_checkout").alias("n_checkout"),
        F.count_if(F.col("t_payment").isNotNull() | F.col("first_order_time_from_orders").isNotNull())
        .cast("long")
        .alias("n_payment_or_order"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Adds the five step rates (percent, 2 decimals, NULL on a zero denominator)."""
    return counts.select(
        "*", *[pct(F.col(num), F.col(den)).alias(name) for name, num, den in RATE_STEPS]
    )


def funnel_counts(first_stages: DataFrame, group_by: list[str] | None = None, total: str = "total_users") -> DataFrame:
    """Stage counts, optionally per group; payment uses ``t_first_payment_canonical``."""
    aggs = [
        F.count(F.lit(1)).alias(total),
        _count_set("t_browse").alias("n_browsed"),
        _count_set("t_view").alias("n_viewed"),
        _count_set("t_addcart").alias("n_addcart"),
        _count_set("t_checkout").alias("n_checkout"),
        _count_set("t_first_payment_canonical").alias("n_payment"),
    ]
    grouped = first_stages.groupBy(*group_by) if group_by else first_stages
    return grouped.agg(*aggs)


def funnel_summary(first_stages: DataFrame, snapshot_date: Column) -> DataFrame:
    """One dated row: seven counts and five step conversion rates over all users."""
    counts = first_stages.agg(
        F.count(F.lit(1)).alias("total_users"),
        _count_set("t_signup").alias("n_signed_up"),
        _count_set("t_browse").alias("n_browsed"),
        _count_set("t_view").alias("n_viewed"),
        _count_set("t_addcart").alias("n_addcart"),
        _count_set("t_checkout").alias("n_checkout"),
        _count_set("t_first_payment_canonical").alias("n_payment"),
    )
    return with_rates(counts).select(snapshot_date.cast("date").alias("snapshot_date"), *counts.columns,
                                     *[name for name, _, _ in RATE_STEPS])


def step_minutes(first_stages: DataFrame) -> DataFrame:
    """Long form ``(step, minutes)`` for every user having both times of a step."""
    parts = F.array(*[
        F.struct(F.lit(step).alias("step"), minutes_between(F.col(a), F.col(b)).alias("minutes"))
        for step, a, b in TIME_STEPS
    ])
    return (
        first_stages.select(F.inline(parts))
        .filter(F.col("minutes").isNotNull())
    )


def _all_steps(spark) -> DataFrame:
    return spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(TIME_STEPS)], "step_order int, step string")


def time_to_step_stats(first_stages: DataFrame) -> DataFrame:
    """Per adjacent step: users with both times, mean, median and quartiles of elapsed minutes.

    Exact quantiles by linear interpolation at position ``q * (n - 1)``
    (``percentile``); its state is a map of distinct minute values, bounded
    by the length of the history. All five steps appear, empty ones with 0
    users and NULL statistics.
    """
    stats = step_minutes(first_stages).groupBy("step").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("minutes").alias("_sum"),
        F.percentile(F.col("minutes"), [0.5, 0.25, 0.75]).alias("_q"),
    )
    steps = _all_steps(first_stages.sparkSession)
    out = steps.join(stats, on="step", how="left")

    def q(i: int) -> Column:
        return F.round(F.col("_q")[i].cast(DecimalType(38, 6)), 2).cast(DecimalType(18, 2))

    return out.orderBy("step_order").select(
        "step",
        F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"),
        round_ratio(F.col("_sum"), F.col("n_users"), 2).cast(DecimalType(18, 2)).alias("avg_minutes"),
        q(0).alias("median_minutes"),
        q(1).alias("p25_minutes"),
        q(2).alias("p75_minutes"),
    )


def approx_time_to_step_quantiles(first_stages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of elapsed minutes per step with bounded rank error.

    ``percentile_approx`` returns values of the list whose rank error is at
    most ``n / accuracy``; the default keeps it far below 1% of the users.
    Its state is a fixed-size sketch per step, whatever the history length.
    """
    stats = step_minutes(first_stages).groupBy("step").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.percentile_approx(F.col("minutes"), [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    steps = _all_steps(first_stages.sparkSession)
    out = steps.join(stats, on="step", how="left")
    return out.orderBy("step_order").select(
        "step",
        F.coalesce(F.col("n_users"), F.lit(0)).cast("long").alias("n_users"),
        F.col("_q")[0].cast("long").alias("p25_minutes"),
        F.col("_q")[1].cast("long").alias("median_minutes"),
        F.col("_q")[2].cast("long").alias("p75_minutes"),
    )


def checkout_abandonment(funnel: DataFrame) -> DataFrame:
    """Share of checkout starters who never pay: 100 minus the checkout-to-payment rate."""
    return funnel.select(
        "n_checkout",
        "n_payment",
        F.when(
            F.col("n_checkout") != 0,
            (F.lit(100) - F.col("pct_checkout_to_payment")).cast(DecimalType(18, 2)),
        ).alias("abandonment_pct"),
    )
