"""The chance that a user falls silent, learned from how earlier behaviour turned out.

Users are looked at twice: as they were one period before the given day, which shows what
became of them since, and as they are on that day. A logistic regression learns from the
first look and rates the second, so nothing dated later can enter a probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions import seconds_between

BEHAVIOUR = ("silence", "active_days", "recent_days", "orders", "age")
RECENT_DAYS = 28


def user_days(timed_events: DataFrame, paid_orders: DataFrame) -> DataFrame:
    """One row per user and day: time of the last event, NULL without any, and the number of successful orders."""
    seen = timed_events.select("user_id", F.col("event_datetime").alias("at"), F.col("event_datetime").alias("last_event"), F.lit(0).alias("order"))
    bought = paid_orders.select("user_id", F.col("order_datetime").alias("at"), F.lit(None).cast("timestamp_ntz").alias("last_event"), F.lit(1).alias("order"))
    return seen.unionByName(bought).groupBy("user_id", F.to_date("at").alias("day")).agg(
        F.max("last_event").alias("last_event"), F.sum("order").alias("orders"))


def behaviour_before(days: DataFrame, as_of: dt.date, horizon_days: int) -> DataFrame:
    """Each user with an event before ``as_of``: ``BEHAVIOUR`` until then, and whether they ``returned`` within the horizon.

    Counts and durations are logarithms, since the first few days and orders say most.
    """
    day, start = F.col("day"), F.lit(as_of)
    active, before = F.col("last_event").isNotNull(), day < start
    until = (day >= start) & (day < F.lit(as_of + dt.timedelta(days=horizon_days)))
    midnight = start.cast("timestamp_ntz")
    looked = days.groupBy("user_id").agg(
        F.max(F.when(before, F.col("last_event"))).alias("last"),
        F.min(F.when(before & active, day)).alias("first"),
        F.count_if(before & active).alias("active_days"),
        F.count_if(before & active & (day >= F.lit(as_of - dt.timedelta(days=RECENT_DAYS)))).alias("recent_days"),
        F.sum(F.when(before, F.col("orders")).otherwise(0)).alias("orders"),
        F.bool_or(active & until).alias("returned"),
    ).filter(F.col("last").isNotNull())
    return looked.select(
        "user_id", "returned", F.log1p(seconds_between(F.col("last"), midnight) / 86400).alias("silence"),
        *[F.log1p(c).alias(c) for c in ("active_days", "recent_days", "orders")], F.log1p(F.datediff(start, "first")).alias("age"))


def churn_risk(days: DataFrame, as_of: dt.date, horizon_days: int = 56) -> DataFrame:
    """Each user seen before ``as_of``: ``churn_probability`` of no event within the horizon, and whether they ``returned``.

    One made-up user of each outcome joins those learned from. So no user is ever certain to
    return or not, and with nothing to learn from, all have a probability of one half.
    """
    past = behaviour_before(days, as_of - dt.timedelta(days=horizon_days), horizon_days)
    outcomes = past.select(*BEHAVIOUR, F.when(F.col("returned"), 0.0).otherwise(1.0).alias("silent"))
    typical = outcomes.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in BEHAVIOUR])
    made_up = typical.withColumn("silent", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
    gather = VectorAssembler(inputCols=list(BEHAVIOUR), outputCol="behaviour")
    learner = LogisticRegression(featuresCol="behaviour", labelCol="silent", probabilityCol="chances", regParam=1e-4)
    model = learner.fit(gather.transform(outcomes.unionByName(made_up)))
    rated = model.transform(gather.transform(behaviour_before(days, as_of, horizon_days)))
    # Rounded, because the order in which tasks add up what they learn shows in the last digits.
    return rated.select("user_id", F.round(vector_to_array("chances")[1], 6).alias("churn_probability"), "returned")
