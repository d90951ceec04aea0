"""Totals that must agree across reports, on the 0.01 scale tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from plateflow.operators import sessions
from plateflow.plans.clickstream import Clickstream
from tests.conftest import sf_folder


def _cs(spark):
    return Clickstream(spark, sf_folder("sf0.01"))


def test_session_sizes_sum_to_timed_events(spark):
    cs = _cs(spark)
    total = cs.session_sizes.agg(F.sum("events_per_session")).collect()[0][0]
    assert total == cs.timed_events.count()


def test_each_dimension_covers_every_user(spark):
    cs = _cs(spark)
    users = cs.clean_users.count()
    sums = cs.segment_funnel.groupBy("segment_type").agg(F.sum("n_users").alias("n")).collect()
    assert len(sums) == 5 and all(r.n == users for r in sums)


def test_revenue_agrees_across_breakdowns(spark):
    cs = _cs(spark)
    paid = cs.clean_orders.filter("success = 1")
    total = paid.agg(F.sum("order_value")).collect()[0][0]
    per_dim = cs.segment_revenue.groupBy("segment_type").agg(F.sum("revenue").alias("r")).collect()
    assert all(r.r == total for r in per_dim)
    assert cs.device_revenue.agg(F.sum("revenue")).collect()[0][0] == total
    timed_total = paid.filter("order_datetime is not null").agg(F.sum("order_value")).collect()[0][0]
    assert cs.segment_daily_metrics.agg(F.sum("revenue")).collect()[0][0] == timed_total
    assert cs.daily_kpis.agg(F.sum("revenue")).collect()[0][0] == timed_total


def test_partitioning_does_not_change_sessions(spark):
    cs = _cs(spark)
    a = sessions.sessionize(cs.timed_events)
    b = sessions.sessionize(cs.timed_events.repartition(13, "event_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cohort_sizes_cover_users_with_a_signup_day(spark):
    cs = _cs(spark)
    with_day = cs.clean_users.filter("signup_datetime is not null or signup_date is not null").count()
    assert cs.cohort_retention.agg(F.sum("cohort_size")).collect()[0][0] == with_day


def test_approximate_counts_stay_within_five_percent(spark):
    from plateflow.operators import metrics, segments

    cs = _cs(spark)
    j = metrics.approx_daily_active_users(cs.sessionized).join(cs.daily_activity, "activity_date")
    worst = j.select(
        F.max(F.abs(F.col("approx_active_users") - F.col("active_users")) / F.col("active_users")),
        F.max(F.abs(F.col("approx_sessions") - F.col("sessions")) / F.col("sessions")),
    ).collect()[0]
    assert max(worst) < 0.05
    k = segments.approx_segment_reach(cs.user_segments).join(cs.segment_funnel, ["segment_type", "segment_value"])
    for approx, exact in [("approx_browsed", "n_browsed"), ("approx_payment", "n_payment")]:
        err = k.select(F.max(F.when(F.col(exact) > 0, F.abs(F.col(approx) - F.col(exact)) / F.col(exact))
                             .otherwise(F.col(approx)))).collect()[0][0]
        assert err < 0.05
