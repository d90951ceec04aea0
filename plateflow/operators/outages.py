"""Hours in which a stage of the funnel broke down or fell silent.

Daily flags compare days that have events, so a total outage never shows there.
Here the calendar has every hour from the first event to the last, and each hour is
compared with the same hour of the days before. All windows run over hours, whose
number the calendar bounds.
"""

from __future__ import annotations

from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import idiv, round_ratio
from plateflow.operators.metrics import PAYMENT_TYPES
from plateflow.operators.sessions import wall_clock_chunk

#: Stages that are watched, and their event types.
WATCHED = {
    "browse_restaurant": ("browse_restaurant",), "view_menu": ("view_menu",), "add_to_cart": ("add_to_cart",),
    "start_checkout": ("start_checkout",), "payment": PAYMENT_TYPES,
}


def hourly_stage_events(timed_events: DataFrame, stages: dict[str, tuple[str, ...]] = WATCHED) -> DataFrame:
    """Events per stage for every hour (``hour``, counted since 1970) from the first event of any type to the last."""
    counts = timed_events.groupBy(wall_clock_chunk(F.col("event_datetime"), 60).alias("hour")).agg(
        *[F.count_if(F.col("event_type").isin(*types)).alias(name) for name, types in stages.items()])
    calendar = counts.agg(F.min("hour").alias("_from"), F.max("hour").alias("_to")).select(
        F.explode(F.sequence("_from", "_to")).alias("hour"))
    rows = F.array(*[F.struct(F.lit(name).alias("stage"), F.coalesce(name, F.lit(0)).alias("events")) for name in stages])
    return calendar.join(counts, on="hour", how="left").select("hour", F.inline(rows))


def outage_incidents(hourly: DataFrame, days: int = 7) -> DataFrame:
    """Runs of hours in which a stage had less than half the events it usually has.

    The baseline is the mean of the same clock hour on the ``days`` days before, as
    far as the calendar reaches back. Means are kept as fractions with a common
    denominator, so nothing is rounded before the last step.
    """
    unit = lcm(*range(1, days + 1))
    before = Window.partitionBy("stage", F.col("hour") % 24).orderBy("hour").rowsBetween(-days, -1)
    usual, n = F.sum("events").over(before), F.count("events").over(before)
    compared = hourly.select("stage", "hour", "events", usual.alias("_usual"), n.alias("_n"))
    down = compared.filter((F.col("_n") > 0) & (2 * F.col("events") * F.col("_n") < F.col("_usual")))
    run = F.col("hour") - F.row_number().over(Window.partitionBy("stage").orderBy("hour"))
    found = down.withColumn("_run", run).groupBy("stage", "_run").agg(
        F.min("hour").alias("_from"), F.count(F.lit(1)).alias("hours"), F.sum("events").alias("events"),
        F.sum(idiv(F.col("_usual") * unit, F.col("_n"))).alias("_expected"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return found.select(
        "stage",
        F.timestamp_add("HOUR", F.col("_from"), epoch).alias("started_at"),
        F.timestamp_add("HOUR", F.col("_from") + F.col("hours"), epoch).alias("ended_at"),
        "hours", "events",
        round_ratio(F.col("_expected"), F.lit(unit), 2).cast("decimal(24,2)").alias("expected_events"),
    )
