"""Where users go next within a visit.

The event before each one is looked up within its half hour, and for the first of a
half hour in a table with one row per user and half hour, so a heavy user is spread
over many tasks. Everything after that works on one row per pair of event types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import pct, seconds_between
from plateflow.operators.sessions import wall_clock_chunk


def step_before(sessionized: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each event's type as ``to_step``, that of the event before it in the visit as ``from_step``, and the seconds between.

    Both are NULL for the first event of a visit.
    """
    in_order = F.struct("event_datetime", "event_id")
    events = sessionized.withColumn("_chunk", wall_clock_chunk(F.col("event_datetime"), gap_minutes))
    chunks = events.groupBy("user_id", "_chunk").agg(F.max_by("event_type", in_order).alias("_last")).select(
        "user_id", "_chunk", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_chunk")).alias("_earlier"))
    local = F.lag("event_type").over(Window.partitionBy("user_id", "_chunk").orderBy("event_datetime", "event_id"))
    follows = F.col("is_new_session") == 0
    return events.withColumn("_local", local).join(chunks, on=["user_id", "_chunk"], how="inner").select(
        F.when(follows, F.coalesce("_local", "_earlier")).alias("from_step"), F.col("event_type").alias("to_step"),
        F.when(follows, seconds_between(F.col("prev_event_dt"), F.col("event_datetime"))).alias("seconds"))


def visit_step_flow(sessionized: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per pair of event types that follow one another: how often, their share of what follows the first, and the median pause.

    A visit's start has no ``from_step``, its end no ``to_step``.
    """
    # A pause within a visit has few possible lengths, so the exact median keeps a small table of them.
    moves = step_before(sessionized, gap_minutes).groupBy("from_step", "to_step").agg(
        F.count(F.lit(1)).alias("transitions"), F.median("seconds").cast("decimal(20,1)").alias("median_seconds"))
    # Every event is entered once and left once; what isn't left for another event ends the visit.
    entered = moves.select(F.col("to_step").alias("from_step"), F.col("transitions").alias("n"))
    left = moves.filter(F.col("from_step").isNotNull()).select("from_step", (-F.col("transitions")).alias("n"))
    ends = entered.unionByName(left).groupBy("from_step").agg(F.sum("n").alias("transitions")).filter(F.col("transitions") > 0)
    every = moves.unionByName(ends, allowMissingColumns=True)
    share = pct(F.col("transitions"), F.sum("transitions").over(Window.partitionBy("from_step")))
    return every.select("from_step", "to_step", "transitions", share.alias("share_pct"), "median_seconds")
