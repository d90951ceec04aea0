"""Daily metrics, trailing baselines and anomaly flags.

Baselines are the mean of the previous seven *rows* of a series, not seven
calendar days, and exclude the current row: a day without activity has no row
and is skipped, so a total outage is never flagged. One earlier row is enough
for a baseline. Flags compare strictly against the stored, rounded baseline.

Windows here run over day-grain series (one row per day, or per segment and
day), never over events or users, so their size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from plateflow.functions import (
    NORMAL,
    anomaly_flag,
    cents,
    idiv,
    pct,
    round_ratio,
    to_scaled_decimal,
)
from plateflow.operators.segments import DIMENSIONS, unpivot_segments
from plateflow.operators.sessions import chunk_minutes, gap_starts_session

TRAILING_ROWS = 7

STAGE_EVENT_COUNTS = {
    "browse_events": ("browse_restaurant",),
    "view_events": ("view_menu",),
    "addcart_events": ("add_to_cart",),
    "checkout_events": ("start_checkout",),
}
PAYMENT_TYPES = ("payment_success", "order_complete")


def trailing(order_by: str, partition_by: list[str] | None = None, n: int = TRAILING_ROWS):
    """The window of the ``n`` rows before the current one."""
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    return w.orderBy(order_by).rowsBetween(-n, -1)


def trailing_mean(value: str, window, scale: int) -> Column:
    """Mean of integer ``value`` over ``window``, rounded half away from zero; NULL if empty."""
    return round_ratio(F.sum(value).over(window), F.count(value).over(window), scale)


def activity_chunks(
    timed_events: DataFrame, stages: dict[str, tuple[str, ...]], gap_minutes: int = 30, keep: tuple[str, ...] = (),
    per: tuple[str, ...] = (),
) -> DataFrame:
    """Events reduced to one row per day, user and half hour, ready to be summed by day.

    ``sessions`` is 1 where a session starts or goes on from the day before, and
    ``active_users`` is 1 on a user's first row of the day. Events of one half
    hour are never a session apart, so a day's sessions follow from the gaps
    between its half hours; no event of another day is needed, and the window
    sorts at most 48 rows of a user. ``keep`` may name ``user_id``. Events that differ
    in a column of ``per`` are reduced apart.
    """
    t = F.col("event_datetime")
    minutes = chunk_minutes(gap_minutes)
    chunks = timed_events.groupBy(
        *per, F.to_date(t).alias("activity_date"), "user_id", idiv(F.hour(t) * 60 + F.minute(t), minutes).alias("_chunk")
    ).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.count(F.lit(1)).alias("total_events"),
        *[F.count_if(F.col("event_type").isin(*types)).alias(name) for name, types in stages.items()],
    )
    before = F.lag("_last").over(Window.partitionBy(*per, "activity_date", "user_id").orderBy("_chunk"))
    return chunks.withColumn("_before", before).select(
        *per, "activity_date", *keep, "total_events",
        F.col("_before").isNull().cast("long").alias("active_users"),
        gap_starts_session(F.col("_before"), F.col("_first"), gap_minutes).cast("long").alias("sessions"),
        *stages,
    )


def daily_activity(
    timed_events: DataFrame, stages: dict[str, tuple[str, ...]] = STAGE_EVENT_COUNTS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per activity day: events, active users, sessions and events of the four pre-payment stages.

    A session that crosses midnight counts on both days. With ``user_id`` in ``keep``, each user's days are counted apart.
    """
    names = ["total_events", "active_users", "sessions", *stages]
    chunks = activity_chunks(timed_events, stages, keep=keep)
    return chunks.groupBy(*keep, "activity_date").agg(*[F.sum(c).alias(c) for c in names])


def day_totals(timed_events: DataFrame) -> DataFrame:
    """:func:`daily_activity` with ``payment_events`` as well: all that :func:`daily_kpis` needs to know of the events."""
    return daily_activity(timed_events, STAGE_EVENT_COUNTS | {"payment_events": PAYMENT_TYPES})


def daily_baselines(daily: DataFrame, n: int = TRAILING_ROWS) -> DataFrame:
    """Adds the mean of the previous ``n`` rows (4 decimals) for events, users and sessions."""
    w = trailing("activity_date", n=n)
    return daily.select(
        "activity_date", "total_events", "active_users", "sessions",
        trailing_mean("total_events", w, 4).cast(DecimalType(24, 4)).alias("baseline_events"),
        trailing_mean("active_users", w, 4).cast(DecimalType(24, 4)).alias("baseline_users"),
        trailing_mean("sessions", w, 4).cast(DecimalType(24, 4)).alias("baseline_sessions"),
    )


def daily_anomaly_flags(baselines: DataFrame, high: str = "1.5", low: str = "0.5") -> DataFrame:
    """Adds SPIKE / DROP / NORMAL flags for events, users and sessions."""
    return baselines.select(
        "*",
        anomaly_flag(F.col("total_events"), F.col("baseline_events"), high, low).alias("event_anomaly_flag"),
        anomaly_flag(F.col("active_users"), F.col("baseline_users"), high, low).alias("user_anomaly_flag"),
        anomaly_flag(F.col("sessions"), F.col("baseline_sessions"), high, low).alias("session_anomaly_flag"),
    )


def anomaly_alerts(flags: DataFrame) -> DataFrame:
    """One alert per day with any non-normal platform flag, describing all three flags."""
    any_flag = (
        (F.col("event_anomaly_flag") != NORMAL)
        | (F.col("user_anomaly_flag") != NORMAL)
        | (F.col("session_anomaly_flag") != NORMAL)
    )
    return flags.filter(any_flag).select(
        "activity_date",
        F.lit("Platform activity anomaly").alias("insight_type"),
        F.concat(
            F.lit("Events anomaly = "), F.col("event_anomaly_flag"),
            F.lit(", Users anomaly = "), F.col("user_anomaly_flag"),
            F.lit(", Sessions anomaly = "), F.col("session_anomaly_flag"),
        ).alias("description"),
    )


def segment_baselines(segment_daily: DataFrame, dim: str = "device", n: int = TRAILING_ROWS) -> DataFrame:
    """Per label, the mean of its previous ``n`` rows for orders, revenue (6 decimals) and buyers."""
    w = trailing("order_date", [dim], n)
    rev_cents = cents(F.col("revenue"))
    revenue_mean = round_ratio(F.sum(rev_cents).over(w), F.count("revenue").over(w) * 100, 6)
    return segment_daily.select(
        "order_date", dim, "orders", "revenue", "active_users",
        trailing_mean("orders", w, 4).cast(DecimalType(24, 4)).alias("baseline_orders"),
        revenue_mean.cast(DecimalType(24, 6)).alias("baseline_revenue"),
        trailing_mean("active_users", w, 4).cast(DecimalType(24, 4)).alias("baseline_users"),
    )


def segment_anomaly_flags(baselines: DataFrame, high: str = "1.5", low: str = "0.5") -> DataFrame:
    """Flags orders and revenue against the label's baseline; buyers get no flag."""
    return baselines.select(
        "*",
        anomaly_flag(F.col("orders"), F.col("baseline_orders"), high, low).alias("orders_anomaly"),
        anomaly_flag(F.col("revenue"), F.col("baseline_revenue"), high, low).alias("revenue_anomaly"),
    )


def segment_event_alerts(
    sessionized: DataFrame, segments: DataFrame, dim: str = "city",
    event_types: tuple[str, ...] = ("start_checkout",), metric: str = "checkout_events",
    n: int = TRAILING_ROWS, high: str = "1.5", low: str = "0.5",
) -> DataFrame:
    """Per label and day with any event, events of ``event_types`` against the label's baseline."""
    per_user_day = sessionized.groupBy("user_id", F.to_date("event_datetime").alias("activity_date")).agg(
        F.count_if(F.col("event_type").isin(*event_types)).alias("_n")
    )
    joined = per_user_day.join(segments.select("user_id", dim), on="user_id", how="inner")
    daily = joined.groupBy(dim, "activity_date").agg(F.sum("_n").cast("long").alias(metric))
    w = trailing("activity_date", [dim], n)
    base = trailing_mean(metric, w, 4).cast(DecimalType(24, 4))
    out = daily.select(dim, "activity_date", metric, base.alias("baseline_checkouts"))
    return out.select("*", anomaly_flag(F.col(metric), F.col("baseline_checkouts"), high, low).alias("checkout_flag"))


# --- KPI table ----------------------------------------------------------------------

BASELINE_METRICS = [
    "signups", "active_users", "total_events", "sessions", "orders", "revenue",
    "avg_order_value", "pct_browse_to_view",
]


def daily_kpis(
    clean_users: DataFrame, timed_events: DataFrame, clean_orders: DataFrame, days: DataFrame | None = None,
    per: tuple[str, ...] = (), totals: DataFrame | None = None,
) -> DataFrame:
    """Per day with a signup, an event or a successful order: the platform KPIs.

    ``pct_checkout_to_payment`` is payment-stage events (payment_success or
    order_complete) per start_checkout event that day. Missing counts are 0,
    undefined ratios NULL. Each ``activity_date`` of ``days`` gets a row in any case.
    All tables may have the columns ``per``; rows that differ there are counted apart.
    With ``totals``, the :func:`day_totals` of the events, these aren't read again.
    """
    day = F.coalesce(F.to_date(F.col("signup_datetime")), F.col("signup_date"))
    signups = clean_users.filter(day.isNotNull()).select(
        *per, day.alias("activity_date"), F.lit(1).alias("signups"), (F.col("churn_7d") == 1).cast("int").alias("_churned")
    )
    activity = totals
    if activity is None:
        activity = activity_chunks(timed_events, STAGE_EVENT_COUNTS | {"payment_events": PAYMENT_TYPES}, per=per)
    paid = clean_orders.filter((F.col("success") == 1) & F.col("order_datetime").isNotNull()).select(
        *per, F.to_date("order_datetime").alias("activity_date"), F.lit(1).alias("orders"),
        cents(F.col("order_value")).alias("_cents"),
    )
    # One table of addends, summed once by day, instead of three aggregates joined.
    addends = signups.unionByName(activity, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True)
    if days is not None:
        addends = addends.unionByName(days.select(*per, "activity_date"), allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in addends.columns if c not in (*per, "activity_date")]
    by_day = addends.groupBy(*per, "activity_date").agg(*sums)

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return by_day.select(
        *per,
        "activity_date",
        zero("signups").alias("signups"),
        zero("active_users").alias("active_users"),
        zero("total_events").alias("total_events"),
        zero("sessions").alias("sessions"),
        zero("orders").alias("orders"),
        to_scaled_decimal(zero("_cents"), 2).cast(DecimalType(20, 2)).alias("revenue"),
        round_ratio(zero("_cents"), zero("orders") * 100, 2).cast(DecimalType(18, 2)).alias("avg_order_value"),
        pct(zero("payment_events"), zero("checkout_events")).alias("pct_checkout_to_payment"),
        pct(zero("view_events"), zero("browse_events")).alias("pct_browse_to_view"),
        pct(zero("_churned"), zero("signups")).alias("churn_7d_pct"),
    )


def kpi_long(kpis: DataFrame, metrics: list[str] = BASELINE_METRICS) -> DataFrame:
    """``(activity_date, metric, value)`` with every value as ``decimal(20,2)``."""
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast(DecimalType(20, 2)).alias("value"))
        for m in metrics
    ])
    return kpis.select("activity_date", F.inline(pairs))


def trailing_decimal_baseline(long: DataFrame, order_by: str, partition_by: list[str], n: int = TRAILING_ROWS) -> DataFrame:
    """Adds ``n_obs`` (non-NULL values among the previous ``n`` rows) and their 2-decimal mean."""
    w = trailing(order_by, partition_by, n)
    n_obs = F.count("value").over(w)
    total_cents = F.sum(cents(F.col("value"))).over(w)
    return long.select(
        "*",
        round_ratio(total_cents, n_obs * 100, 2).cast(DecimalType(20, 2)).alias("baseline"),
        n_obs.cast("int").alias("n_obs"),
    )


def kpi_baselines(kpis: DataFrame, metrics: list[str] = BASELINE_METRICS, n: int = TRAILING_ROWS) -> DataFrame:
    """Per day and KPI: value, 2-decimal mean of the previous ``n`` rows and their count."""
    out = trailing_decimal_baseline(kpi_long(kpis, metrics), "activity_date", ["metric"], n)
    return out.select("activity_date", "metric", "value", "baseline", "n_obs")


def deviation_pct(value: Column, baseline: Column) -> Column:
    """``100 * (value - baseline) / baseline`` on 2-decimal inputs, 2 decimals; NULL on 0 or NULL."""
    return round_ratio(cents(value) - cents(baseline), cents(baseline), 2, factor=100).cast(DecimalType(18, 2))


def with_deviation(df: DataFrame, high: str = "1.5", low: str = "0.5") -> DataFrame:
    return df.select(
        "*",
        deviation_pct(F.col("value"), F.col("baseline")).alias("deviation_pct"),
        anomaly_flag(F.col("value"), F.col("baseline"), high, low).alias("flag"),
    )


def kpi_deviations(kpi_base: DataFrame) -> DataFrame:
    """Per day and KPI: percent deviation from the rounded baseline and a flag."""
    return with_deviation(kpi_base).select(
        "activity_date", "metric", "value", "baseline", "deviation_pct", "flag"
    )


def segment_deviations(segments: DataFrame, clean_orders: DataFrame, dims=DIMENSIONS, n: int = TRAILING_ROWS) -> DataFrame:
    """Per day, segment and order metric (orders, revenue): deviation from the segment's baseline."""
    paid = clean_orders.filter((F.col("success") == 1) & F.col("order_datetime").isNotNull())
    per_user_day = paid.groupBy("user_id", F.to_date("order_datetime").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(cents(F.col("order_value"))).alias("_cents")
    )
    users = segments.select("user_id", *dims).join(per_user_day, on="user_id", how="inner")
    long = unpivot_segments(users, dims, keep=["activity_date", "_orders", "_cents"])
    daily = long.groupBy("activity_date", "segment_type", "segment_value").agg(
        F.sum("_orders").alias("_orders"), F.sum("_cents").alias("_cents")
    )
    metrics = F.array(
        F.struct(F.lit("orders").alias("metric"), F.col("_orders").cast(DecimalType(20, 2)).alias("value")),
        F.struct(F.lit("revenue").alias("metric"), to_scaled_decimal(F.col("_cents"), 2).cast(DecimalType(20, 2)).alias("value")),
    )
    series = daily.select("activity_date", "segment_type", "segment_value", F.inline(metrics))
    based = trailing_decimal_baseline(series, "activity_date", ["segment_type", "segment_value", "metric"], n)
    return with_deviation(based).select(
        "activity_date", "segment_type", "segment_value", "metric", "value", "baseline",
        "deviation_pct", "flag",
    )


def approx_daily_active_users(sessionized: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact events and HyperLogLog++ estimates of users and sessions per day.

    Sketch state per day is fixed-size, so the aggregation never holds the
    distinct values themselves; ``rsd`` is the relative standard deviation
    (0.005 keeps a 5% bound at ten standard deviations).
    """
    return sessionized.groupBy(F.to_date("event_datetime").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_active_users"),
        F.approx_count_distinct("session_id_generated", rsd).cast("double").alias("approx_sessions"),
    )
