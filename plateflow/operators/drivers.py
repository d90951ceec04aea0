"""Which user segments drove a day's alert.

Events are summed per user and day, then per segment and day, for the days that
alerts compare. From there on tables have one row per day and segment. A change is
split exactly: the segments of one dimension add up to the platform's change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import NORMAL, round_ratio
from plateflow.operators.metrics import activity_chunks, trailing
from plateflow.operators.segments import DIMENSIONS, unpivot_segments

#: Alert metrics with their columns of daily values and of flags.
METRICS = {
    "events": ("total_events", "event_anomaly_flag"),
    "users": ("active_users", "user_anomaly_flag"),
    "sessions": ("sessions", "session_anomaly_flag"),
}


def alert_days(flags: DataFrame) -> DataFrame:
    """Per alert and day compared by it: activity_date, metric, flag, ``day`` and the number of baseline days."""
    earlier = flags.withColumn("_before", F.collect_list("activity_date").over(trailing("activity_date")))
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(flag).alias("flag")) for m, (_, flag) in METRICS.items()])
    alerts = earlier.select("activity_date", "_before", F.inline(rows)).filter(F.col("flag") != NORMAL)
    return alerts.select("activity_date", "metric", "flag", F.size("_before").alias("n_days"),
                         F.explode(F.concat("_before", F.array("activity_date"))).alias("day"))


def segment_activity(timed_events: DataFrame, segments: DataFrame, days: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Events, users and sessions per ``day`` and segment, for the given days."""
    values = [column for column, _ in METRICS.values()]
    on_days = timed_events.join(days.select("day").distinct(), F.to_date("event_datetime") == F.col("day"), "left_semi")
    per_user = activity_chunks(on_days, {}, keep=("user_id",)).groupBy("user_id", F.col("activity_date").alias("day")).agg(
        *[F.sum(c).alias(c) for c in values])
    users = per_user.join(segments.select("user_id", *dims), on="user_id", how="inner")
    long = unpivot_segments(users, dims, keep=["day", *values])
    return long.groupBy("day", "segment_type", "segment_value").agg(*[F.sum(c).alias(c) for c in values])


def alert_drivers(days: DataFrame, activity: DataFrame) -> DataFrame:
    """Per alert and segment: value, baseline, change and its share of the change over all segments of the dimension.

    ``days`` come from :func:`alert_days`, ``activity`` from :func:`segment_activity`.
    A segment without events on a baseline day counts as 0 there.
    """
    amount = F.coalesce(*[F.when(F.col("metric") == m, F.col(column)) for m, (column, _) in METRICS.items()])
    today = F.col("day") == F.col("activity_date")
    alert = ["activity_date", "metric", "flag", "n_days"]
    sums = days.join(activity, on="day", how="inner").groupBy(*alert, "segment_type", "segment_value").agg(
        F.sum(F.when(today, amount).otherwise(0)).alias("value"), F.sum(F.when(today, 0).otherwise(amount)).alias("_before"))
    # All changes are multiples of one baseline day's share, so they stay whole numbers until they are rounded.
    n = F.col("n_days")
    change = F.col("value") * n - F.col("_before")
    every = F.sum(change).over(Window.partitionBy("activity_date", "metric", "segment_type"))

    def rounded(part: Column) -> Column:
        return round_ratio(part, n, 4).cast("decimal(24,4)")

    return sums.select(
        "activity_date", "metric", "segment_type", "segment_value", "flag", "value",
        rounded(F.col("_before")).alias("baseline"), rounded(change).alias("change"),
        round_ratio(change, every, 2, factor=100).cast("decimal(18,2)").alias("contribution_pct"),
    )
