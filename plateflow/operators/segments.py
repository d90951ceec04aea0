"""User segments: funnel, revenue and retention per value of five dimensions.

Each dimension is taken separately. Instead of one scan per dimension, users
are unpivoted to ``(segment_type, segment_value)`` rows and grouped once, so
all five breakdowns share one expand and one shuffle. Orders are aggregated to
one row per user before meeting the user table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from plateflow.functions import cents, pct, round_ratio, to_scaled_decimal
from plateflow.operators.cohorts import WEEKS, active_days, user_weeks
from plateflow.operators.funnel import RATE_STEPS, funnel_counts

DIMENSIONS = ("device", "acquisition_channel", "gender", "city", "age_group")

def age_group(age: Column) -> Column:
    """Inclusive age bands; NULL or under 18 is ``unknown``."""
    return (
        F.when(age.between(18, 24), F.lit("18-24"))
        .when(age.between(25, 34), F.lit("25-34"))
        .when(age.between(35, 44), F.lit("35-44"))
        .when(age >= 45, F.lit("45+"))
        .otherwise(F.lit("unknown"))
    )


def user_segments(clean_users: DataFrame, first_stages: DataFrame) -> DataFrame:
    """Per clean user: stage times with profile fallbacks, filled labels and an age band."""
    u = clean_users.alias("u")
    f = first_stages.alias("f")
    joined = u.join(f, on="user_id", how="left")
    signup = F.coalesce(
        F.col("f.t_signup"), F.col("u.signup_datetime"), F.to_timestamp_ntz(F.col("u.signup_date"))
    )
    paid = F.coalesce(F.col("f.t_first_payment_canonical"), F.col("u.first_order_datetime"))
    return joined.select(
        "user_id",
        signup.alias("signup_datetime"),
        paid.alias("t_first_payment_canonical"),
        *[F.col(f"f.{c}").alias(c) for c in ("t_browse", "t_view", "t_addcart", "t_checkout", "t_payment")],
        F.coalesce(F.col("u.device"), F.lit("UNKNOWN")).alias("device"),
        F.coalesce(F.col("u.acquisition_channel"), F.lit("UNKNOWN")).alias("acquisition_channel"),
        F.coalesce(F.col("u.gender"), F.lit("unknown")).alias("gender"),
        F.coalesce(F.col("u.city"), F.lit("unknown")).alias("city"),
        age_group(F.col("u.age")).alias("age_group"),
    )


def unpivot_segments(df: DataFrame, dims=DIMENSIONS, keep: list[str] | None = None) -> DataFrame:
    """One row per input row and dimension: ``segment_type``, ``segment_value`` plus ``keep``."""
    keep = keep or [c for c in df.columns if c not in dims]
    pairs = F.array(*[
        F.struct(F.lit(d).alias("segment_type"), F.col(d).cast("string").alias("segment_value"))
        for d in dims
    ])
    return df.select(*keep, F.inline(pairs))


def crossed_dimension(segments: DataFrame, dims: tuple[str, ...], sep: str = "|") -> tuple[DataFrame, str]:
    """Adds one crossed dimension ``<a>_x_<b>`` whose value joins the labels with ``sep``."""
    name = "_x_".join(dims)
    return segments.withColumn(name, F.concat_ws(sep, *[F.col(d) for d in dims])), name


def segment_funnel(segments: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Funnel counts and the five step rates for every segment value."""
    long = unpivot_segments(segments, dims)
    counts = funnel_counts(long, ["segment_type", "segment_value"], total="n_users")
    rates = [
        pct(F.col(num if num != "total_users" else "n_users"), F.col(den if den != "total_users" else "n_users")).alias(name)
        for name, num, den in RATE_STEPS
    ]
    return counts.select(
        "segment_type", "segment_value", "n_users", "n_browsed", "n_viewed", "n_addcart",
        "n_checkout", "n_payment", *rates,
    )


def age_channel_funnel(segments: DataFrame) -> DataFrame:
    """Segment funnel for age band crossed with acquisition channel."""
    crossed, name = crossed_dimension(segments, ("age_group", "acquisition_channel"))
    return segment_funnel(crossed, (name,))


def _successful(clean_orders: DataFrame, timed: bool) -> DataFrame:
    cond = F.col("success") == 1
    if timed:
        cond = cond & F.col("order_datetime").isNotNull()
    return clean_orders.filter(cond)


def orders_per_user(clean_orders: DataFrame) -> DataFrame:
    """Successful orders and their value per user (value as integer cents)."""
    return _successful(clean_orders, timed=False).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(cents(F.col("order_value"))).alias("revenue_cents"),
    )


def device_revenue(segments: DataFrame, clean_orders: DataFrame, dim: str = "device") -> DataFrame:
    """Successful orders, revenue and mean order value per device label with orders."""
    per_user = orders_per_user(clean_orders)
    joined = segments.select("user_id", dim).join(per_user, on="user_id", how="inner")
    agg = joined.groupBy(dim).agg(
        F.sum("orders").alias("orders"), F.sum("revenue_cents").alias("_cents")
    )
    return agg.select(
        F.lit(dim).alias("segment_type"),
        F.col(dim).alias("segment_value"),
        F.col("orders").cast("long").alias("orders"),
        to_scaled_decimal(F.col("_cents"), 2).cast(DecimalType(20, 2)).alias("revenue"),
        round_ratio(F.col("_cents"), F.col("orders") * 100, 6).cast(DecimalType(14, 6)).alias(
            "avg_order_value"
        ),
    )


def segment_revenue(segments: DataFrame, clean_orders: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Per segment: buyers, orders, revenue and three ratios (two over all segment users)."""
    per_user = orders_per_user(clean_orders)
    users = segments.select("user_id", *dims).join(per_user, on="user_id", how="left")
    long = unpivot_segments(users, dims, keep=["user_id", "orders", "revenue_cents"])
    agg = long.groupBy("segment_type", "segment_value").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("orders") > 0).cast("long").alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("_cents"),
    )
    return agg.select(
        "segment_type",
        "segment_value",
        "n_users",
        "buyers",
        "orders",
        to_scaled_decimal(F.col("_cents"), 2).cast(DecimalType(20, 2)).alias("revenue"),
        round_ratio(F.col("_cents"), F.col("orders") * 100, 2).cast(DecimalType(18, 2)).alias("avg_order_value"),
        round_ratio(F.col("orders"), F.col("n_users"), 2).cast(DecimalType(18, 2)).alias("orders_per_user"),
        pct(F.col("buyers"), F.col("n_users")).alias("buyer_pct"),
    )


def segment_retention(segments: DataFrame, cohorts: DataFrame, timed_events: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Per segment: users, then active users and retention % for weeks 1-8 from the cohort Monday."""
    uw = user_weeks(cohorts, active_days(timed_events))
    flags = uw.groupBy("user_id").agg(
        *[F.max((F.col("week_index") == k).cast("int")).alias(f"_w{k}") for k in WEEKS]
    )
    users = segments.select("user_id", *dims).join(flags, on="user_id", how="left")
    long = unpivot_segments(users, dims, keep=["user_id"] + [f"_w{k}" for k in WEEKS])
    agg = long.groupBy("segment_type", "segment_value").agg(
        F.count(F.lit(1)).alias("n_users"),
        *[F.coalesce(F.sum(f"_w{k}"), F.lit(0)).cast("long").alias(f"week_{k}_active") for k in WEEKS],
    )
    cols = ["segment_type", "segment_value", "n_users"]
    for k in WEEKS:
        cols += [
            F.col(f"week_{k}_active"),
            pct(F.col(f"week_{k}_active"), F.col("n_users")).alias(f"week_{k}_retention_pct"),
        ]
    return agg.select(*cols)


def segment_daily_metrics(segments: DataFrame, clean_orders: DataFrame, dim: str = "device") -> DataFrame:
    """Per order day and label: successful orders, revenue and distinct buyers.

    Orders are first reduced to one row per user and day, which is also what
    makes the buyer count a plain count.
    """
    paid = _successful(clean_orders, timed=True)
    per_user_day = paid.groupBy("user_id", F.to_date("order_datetime").alias("order_date")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(cents(F.col("order_value"))).alias("_cents")
    )
    joined = per_user_day.join(segments.select("user_id", dim), on="user_id", how="inner")
    agg = joined.groupBy("order_date", dim).agg(
        F.sum("_orders").alias("orders"),
        F.sum("_cents").alias("_cents"),
        F.count(F.lit(1)).alias("active_users"),
    )
    return agg.select(
        "order_date",
        F.col(dim).alias(dim),
        F.col("orders").cast("long").alias("orders"),
        to_scaled_decimal(F.col("_cents"), 2).cast(DecimalType(20, 2)).alias("revenue"),
        F.col("active_users").cast("long").alias("active_users"),
    )


def approx_segment_reach(segments: DataFrame, dims=DIMENSIONS, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct users reaching each stage per segment (HyperLogLog++).

    ``rsd`` is the relative standard deviation of each estimate; at 0.005 the
    5% bound is ten standard deviations, for a fixed-size sketch per segment. An empty stage estimates to 0.
    """
    long = unpivot_segments(segments, dims)

    def reach(c: str) -> Column:
        return F.approx_count_distinct(F.when(F.col(c).isNotNull(), F.col("user_id")), rsd).cast("double")

    return long.groupBy("segment_type", "segment_value").agg(
        F.count(F.lit(1)).alias("n_users"),
        reach("t_browse").alias("approx_browsed"),
        reach("t_view").alias("approx_viewed"),
        reach("t_addcart").alias("approx_addcart"),
        reach("t_checkout").alias("approx_checkout"),
        reach("t_first_payment_canonical").alias("approx_payment"),
    )


def restaurant_category_funnel(timed_events: DataFrame, clean_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per restaurant category: users who browsed, viewed a menu, added to cart and
    started checkout at one of its restaurants, with successful orders and revenue.

    Events and orders without a restaurant are left out. Events are reduced to
    one row per (category, user) with stage flags before counting, so each
    count is a plain sum and a heavy user adds one row per category.
    """
    cats = restaurants.select("restaurant_id", F.rtrim(F.lower("restaurant_category")).alias("category"))
    stages = {"browsed": "browse_restaurant", "viewed": "view_menu", "added": "add_to_cart", "checked_out": "start_checkout"}
    per_user = (
        timed_events.filter(F.col("restaurant_id").isNotNull())
        .join(cats, on="restaurant_id", how="inner")
        .groupBy("category", "user_id")
        .agg(*[F.max((F.col("event_type") == t).cast("int")).alias(f"_{n}") for n, t in stages.items()])
    )
    reach = per_user.groupBy("category").agg(
        *[F.sum(f"_{n}").cast("long").alias(f"n_{n}") for n in stages]
    )
    paid = (
        clean_orders.filter((F.col("success") == 1) & F.col("restaurant_id").isNotNull())
        .join(cats, on="restaurant_id", how="inner")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(cents(F.col("order_value"))).alias("_cents"))
    )
    out = reach.join(paid, on="category", how="full")
    return out.select(
        "category",
        *[F.coalesce(F.col(f"n_{n}"), F.lit(0)).cast("long").alias(f"n_{n}") for n in stages],
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        to_scaled_decimal(F.coalesce(F.col("_cents"), F.lit(0)), 2).cast(DecimalType(20, 2)).alias("revenue"),
        pct(F.coalesce(F.col("n_viewed"), F.lit(0)), F.coalesce(F.col("n_browsed"), F.lit(0))).alias("pct_browse_to_view"),
    )
