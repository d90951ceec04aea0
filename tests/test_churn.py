"""Churn probabilities: held-out quality, and that nothing dated later enters them. Changed rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plateflow.operators import churn
from plateflow.plans.clickstream import Clickstream
from tests.conftest import sf_folder

AS_OF = dt.date(2025, 5, 12)


def area(scores):
    """Area under the ROC curve of (score, silent) pairs, ties counted half."""
    scores = sorted(scores)
    total, i = 0.0, 0
    while i < len(scores):
        j = i
        while j < len(scores) and scores[j][0] == scores[i][0]:
            j += 1
        total += sum(s for _, s in scores[i:j]) * (i + j + 1) / 2
        i = j
    silent = sum(s for _, s in scores)
    return (total - silent * (silent + 1) / 2) / (silent * (len(scores) - silent))


def test_quality_and_independence_of_the_future(spark, tmp_path):
    cs = Clickstream(spark, sf_folder("sf0.01"))
    churn.user_days(cs.timed_events, cs.paid_orders).write.parquet(str(tmp_path / "days"))
    days = spark.read.parquet(str(tmp_path / "days"))
    rows = churn.churn_risk(days, AS_OF).collect()
    last = {r[0]: r[1] for r in days.filter(F.col("day") < F.lit(AS_OF)).groupBy("user_id").agg(F.max("last_event")).collect() if r[1]}
    back = {r[0] for r in days.filter(F.col("day").between(F.lit(AS_OF), F.lit(AS_OF + dt.timedelta(days=55))) & F.col("last_event").isNotNull())
            .select("user_id").collect()}
    assert {r.user_id: r.returned for r in rows} == {u: u in back for u in last}
    assert all(0 < r.churn_probability < 1 for r in rows)
    found = area([(r.churn_probability, not r.returned) for r in rows])
    simple = area([(-last[r.user_id].timestamp(), not r.returned) for r in rows])
    mean, share = sum(r.churn_probability for r in rows) / len(rows), sum(not r.returned for r in rows) / len(rows)
    print(f"area {found:.3f}, by last event {simple:.3f}; mean {mean:.3f}, share {share:.3f}; {len(rows)} users")
    assert found >= simple - 0.05 and abs(mean - share) <= 0.1

    later = days.filter(F.col("day") < F.lit(AS_OF)).unionByName(
        days.select("user_id", F.lit(AS_OF).alias("day"), F.lit(AS_OF).cast("timestamp_ntz").alias("last_event"), F.lit(9).cast("long").alias("orders")).distinct())
    changed = churn.churn_risk(later, AS_OF).collect()
    assert {r.user_id: r.churn_probability for r in changed} == {r.user_id: r.churn_probability for r in rows}
    assert all(r.returned for r in changed)


def test_nothing_to_learn_from(spark):
    schema = "user_id long, day date, last_event timestamp_ntz, orders long"
    day = AS_OF - dt.timedelta(days=1)
    rows = [(1, day, dt.datetime.combine(day, dt.time(9)), 0), (2, day, None, 1), (3, AS_OF, dt.datetime.combine(AS_OF, dt.time()), 0)]
    assert [tuple(r) for r in churn.churn_risk(spark.createDataFrame(rows, schema), AS_OF).collect()] == [(1, 0.5, False)]
    assert churn.churn_risk(spark.createDataFrame([], schema), AS_OF).count() == 0
