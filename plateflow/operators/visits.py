"""What each visit brought: journey, cart value, and the orders that came from it.

An order belongs to the visit during which, or at most one visit timeout after
which, it was placed. Visits never overlap and pause for no longer than the timeout,
so the order's visit is the one with the user's latest event before it, and that
event lies at most two half hours back. Orders therefore meet visits on user and
half hour, and how far a journey got is worked out minute by minute first: no task
ever sees all events or orders of one user, however heavy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions import idiv, seconds_between
from plateflow.operators.metrics import PAYMENT_TYPES
from plateflow.operators.sessions import chunk_minutes, numbered_chunks, session_id, wall_clock_chunk

#: Event types of the journey's stages, in their order.
JOURNEY = (("browse_restaurant",), ("view_menu",), ("add_to_cart",), ("start_checkout",), PAYMENT_TYPES)


def journey_stage(event_type: Column) -> Column:
    """Number of the journey's stage from 1, NULL for other events."""
    return F.coalesce(*[F.when(event_type.isin(*types), F.lit(i)) for i, types in enumerate(JOURNEY, 1)])


def _advance(events: Column) -> Column:
    """For each number of stages reached before these ordered events, the number reached after them."""
    start = F.array(*[F.lit(i) for i in range(len(JOURNEY) + 1)])
    return F.aggregate(events, start, lambda reached, event: F.transform(
        reached, lambda n: F.when(n + 1 == event["stage"], event["stage"]).otherwise(n)))


def event_minutes(timed_events: DataFrame) -> DataFrame:
    """Events reduced to one row per user and minute.

    Has the first and last event time, the cart value, whether checkout and payment
    events occurred, and ``advance``: how far the journey gets by this minute's events.
    """
    t = F.col("event_datetime")
    stage = journey_stage(F.col("event_type"))
    in_order = F.array_sort(F.collect_list(F.when(
        stage.isNotNull(), F.struct(t.alias("t"), "event_id", stage.alias("stage")))))
    cart = F.when(F.col("event_type") == "add_to_cart", F.col("product_price") * F.col("quantity"))
    return timed_events.groupBy("user_id", wall_clock_chunk(t, 1).alias("minute")).agg(
        F.min(t).alias("first_event"), F.max(t).alias("last_event"), F.sum(cart).alias("cart_value"),
        F.bool_or(F.col("event_type") == "start_checkout").alias("checkout"),
        F.bool_or(F.col("event_type").isin(*PAYMENT_TYPES)).alias("payment"),
        _advance(in_order).alias("advance"),
    )


def with_visits(minutes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The rows of :func:`event_minutes` with their visit, the session that ``sessions.sessionize`` gives their events."""
    minutes = minutes.withColumn("_chunk", wall_clock_chunk(F.col("first_event"), gap_minutes))
    chunks = minutes.groupBy("user_id", "_chunk").agg(
        F.min("first_event").alias("_first_ts"), F.max("last_event").alias("_last_ts"))
    visits = numbered_chunks(chunks, gap_minutes).select(
        "user_id", "_chunk", session_id(F.col("user_id"), F.col("_session_no")).alias("session_id_generated"))
    return minutes.join(visits, on=["user_id", "_chunk"]).select(
        "user_id", "session_id_generated", *[c for c in minutes.columns if c not in ("user_id", "_chunk")])


def visit_minutes(timed_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit and minute with events, as in :func:`event_minutes`."""
    return with_visits(event_minutes(timed_events), gap_minutes)


def credit_orders(paid_orders: DataFrame, minutes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Every order with the visit it came from (``session_id_generated``), NULL if it came from none.

    ``paid_orders`` have one row per ``order_id`` and a non-NULL ``order_datetime``.
    """
    size = chunk_minutes(gap_minutes)
    # All events of a user in one chunk belong to one visit.
    chunks = minutes.groupBy("user_id", idiv(F.col("minute"), size).alias("_chunk"), "session_id_generated").agg(
        F.min("first_event").alias("_first"), F.max("last_event").alias("_last"))
    limit = (gap_minutes + 1) * 60
    back = -(-(limit - 1) // (size * 60))
    own = wall_clock_chunk(F.col("order_datetime"), gap_minutes)
    orders = paid_orders.select("order_id", "user_id", "order_datetime", "order_value",
                                F.explode(F.sequence(own - back, own)).alias("_chunk"))
    placed = F.col("order_datetime")
    near = (F.col("_first") <= placed) & (seconds_between(F.col("_last"), placed) < limit)
    return orders.join(chunks, on=["user_id", "_chunk"], how="left").groupBy(
        "order_id", "user_id", "order_datetime", "order_value"
    ).agg(F.max_by("session_id_generated", F.when(near, F.col("_chunk"))).alias("session_id_generated"))


def visit_revenue(minutes: DataFrame, credited: DataFrame) -> DataFrame:
    """One row per visit: journey depth, cart value, its orders and revenue, and whether checkout was abandoned."""
    pieces = F.array_sort(F.collect_list(F.struct("minute", "advance")))
    visits = minutes.groupBy("session_id_generated", "user_id").agg(
        F.aggregate(pieces, F.lit(0), lambda depth, piece: F.element_at(piece["advance"], depth + 1)).alias("journey_depth"),
        F.sum("cart_value").alias("cart_value"), F.bool_or("checkout").alias("checkout"), F.bool_or("payment").alias("payment"),
    )
    sales = credited.filter(F.col("session_id_generated").isNotNull()).groupBy("session_id_generated").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue"))
    return visits.join(sales, on="session_id_generated", how="left").select(
        "session_id_generated", "user_id", "journey_depth",
        F.coalesce("cart_value", F.lit(0)).cast("decimal(38,2)").alias("cart_value"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        (F.col("checkout") & ~F.col("payment") & F.col("orders").isNull()).alias("abandoned"),
    )
