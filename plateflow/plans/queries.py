"""One entry point per report: ``report(spark, folder) -> DataFrame``.

``folder`` holds the landing tables (``<name>.parquet``). Reports that persist
a table write it under :func:`plateflow.sources.store.table_root` (inside the
cluster's shared ``spark.checkpoint.dir``) and return the written rows read
back. Parameters such as the snapshot date default to values derived from the
data, never from the wall clock.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from plateflow.operators import (
    cohorts, customer_value, deliveries, funnel, ingest, insights, lifetime_value, maintenance, metrics, outages, profiles, quality,
    segments, sessions, step_flow,
)
from plateflow.plans import jobs
from plateflow.plans.clickstream import Clickstream
from plateflow.sources import csv_io
from plateflow.sources.store import join_path, table_root, write_table


def _cs(spark: SparkSession, folder: str) -> Clickstream:
    return Clickstream(spark, folder)


def _out(spark: SparkSession, folder: str, *parts: str) -> str:
    """A new folder on every call, so that earlier results stay readable."""
    return join_path(table_root(spark, folder), uuid.uuid4().hex, *parts)


def _write(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, _out(spark, folder, "tables", name))


# --- landing and cleaning -------------------------------------------------------------


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user with normalised labels and combined timestamps (written)."""
    return _write(spark, folder, "clean_users", _cs(spark, folder).clean_users)


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event id of known users and restaurants (written)."""
    return _write(spark, folder, "clean_events", _cs(spark, folder).clean_events)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order id of known users and restaurants (written)."""
    return _write(spark, folder, "clean_orders", _cs(spark, folder).clean_orders)


def ingest_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole landing stage; returns what was read, kept and removed per table."""
    return jobs.ingest_landing_job(spark, folder, _out(spark, folder, "landing"))


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows breaking declared column rules, with the rules broken (quarantined)."""
    raw = _cs(spark, folder).raw
    bad = ingest.validate_rows(raw.users, raw.events, raw.orders)
    return _write(spark, folder, "quarantine_rule_violations", bad)


def repeated_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows dropped for a repeated key, with the kept row's load time and a conflict mark."""
    cs = _cs(spark, folder)
    raw = cs.raw
    return ingest.repeated_key_rows(raw.users, raw.events, raw.orders, cs.clean_users, cs.restaurants)


def erase_users_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Removes erased users with their events and orders from the clean tables."""
    cs = _cs(spark, folder)
    report, _ = maintenance.erase_users(
        cs.raw.erasures, cs.clean_users, cs.clean_events, cs.clean_orders,
        out_folder=_out(spark, folder, "erased"),
    )
    return report


def delist_restaurants_set_null(spark: SparkSession, folder: str) -> DataFrame:
    """Removes delisted restaurants and clears their id on events and orders."""
    cs = _cs(spark, folder)
    report, _ = maintenance.delist_restaurants(
        cs.raw.delistings, cs.restaurants, cs.clean_events, cs.clean_orders,
        out_folder=_out(spark, folder, "delisted"),
    )
    return report


def export_daily_metrics_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the daily KPI table as headerless CSV and returns the written lines."""
    path = _out(spark, folder, "exports", "daily_activity_metrics")
    return csv_io.export_csv(_cs(spark, folder).daily_kpis.orderBy("activity_date"), path)


# --- quality checks on raw tables -----------------------------------------------------


def unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw = _cs(spark, folder).raw
    return quality.unmatched_rows(raw.users, raw.restaurants, raw.events, raw.orders)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _cs(spark, folder).raw
    return quality.row_counts(raw.users, raw.restaurants, raw.events, raw.orders)


def null_date_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw = _cs(spark, folder).raw
    return quality.null_date_rows(raw.users, raw.events, raw.orders)


def missing_mandatory(spark: SparkSession, folder: str) -> DataFrame:
    raw = _cs(spark, folder).raw
    return quality.missing_mandatory(raw.users, raw.events, raw.orders)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw = _cs(spark, folder).raw
    return quality.duplicate_keys(raw.users, raw.restaurants, raw.events, raw.orders)


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _cs(spark, folder).raw
    return quality.orphan_counts(raw.users, raw.restaurants, raw.events, raw.orders)


def session_id_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.session_id_checks(_cs(spark, folder).session_totals)


# --- sessions ----------------------------------------------------------------------------


def sessionized_events(spark: SparkSession, folder: str) -> DataFrame:
    """Timed clean events with visit boundaries and generated session ids (written)."""
    return _write(spark, folder, "sessionized_events", _cs(spark, folder).sessionized)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_summary(_cs(spark, folder).sessionized)


def session_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return _cs(spark, folder).session_sizes


def session_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_size_stats(_cs(spark, folder).session_sizes)


def session_size_median(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_size_median(_cs(spark, folder).session_sizes)


def session_preview(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_preview(_cs(spark, folder).sessionized)


def user_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.user_timeline(_cs(spark, folder).timed_events)


def top_users_by_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.top_users_by_sessions(_cs(spark, folder).sessionized)


def session_gap_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and events per session for a range of visit timeouts, to choose the timeout."""
    return sessions.session_gap_sensitivity(_cs(spark, folder).sessionized)


def session_overview(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_overview(_cs(spark, folder).session_totals)


# --- funnel --------------------------------------------------------------------------------


def session_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, first stages and the dated funnel, stored; returns the funnel row."""
    landing = _out(spark, folder, "landing")
    jobs.ingest_landing_job(spark, folder, landing)
    cs = _cs(spark, folder)
    return jobs.session_funnel_job(
        spark, landing, _out(spark, folder, "stages"), cs.snapshot_date()
    )


def first_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    return _cs(spark, folder).first_stage_times


def first_successful_order(spark: SparkSession, folder: str) -> DataFrame:
    return _cs(spark, folder).first_successful_order


def user_first_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean user: signup, stage and canonical payment times (written)."""
    return _write(spark, folder, "user_first_stages", _cs(spark, folder).user_first_stages)


def stage_reach(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.stage_reach(_cs(spark, folder).user_first_stages)


def funnel_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _cs(spark, folder).funnel_summary()


def time_to_step_stats(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.time_to_step_stats(_cs(spark, folder).user_first_stages)


def approx_time_to_step_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.approx_time_to_step_quantiles(_cs(spark, folder).user_first_stages)


def checkout_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.checkout_abandonment(_cs(spark, folder).funnel_summary())


# --- cohorts --------------------------------------------------------------------------------


def assign_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return _cs(spark, folder).cohorts


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_sizes(_cs(spark, folder).cohorts)


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    cs = _cs(spark, folder)
    return cohorts.cohort_activity(cs.cohorts, cs.timed_events)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly cohort retention matrix (written, full refresh)."""
    return _write(spark, folder, "cohort_retention", _cs(spark, folder).cohort_retention)


def latest_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.latest_cohorts(_cs(spark, folder).cohort_retention)


def order_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.order_retention_cohorts(_cs(spark, folder).clean_orders)


# --- segments ------------------------------------------------------------------------------


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per user funnel times with fallbacks, filled labels and age band (written)."""
    return _write(spark, folder, "user_segments", _cs(spark, folder).user_segments)


def segment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return _cs(spark, folder).segment_funnel


def segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Segments stored with their funnel, device revenue and daily metrics; returns the funnel."""
    landing = _out(spark, folder, "landing")
    jobs.ingest_landing_job(spark, folder, landing)
    stages = _out(spark, folder, "stages")
    cs = _cs(spark, folder)
    jobs.session_funnel_job(spark, landing, stages, cs.snapshot_date())
    return jobs.segmentation_job(spark, landing, stages)


def device_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _cs(spark, folder).device_revenue


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _cs(spark, folder).segment_revenue


def segment_retention(spark: SparkSession, folder: str) -> DataFrame:
    cs = _cs(spark, folder)
    return segments.segment_retention(cs.user_segments, cs.cohorts, cs.timed_events)


def segment_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day and device: successful orders, revenue, buyers (written)."""
    return _write(spark, folder, "segment_daily_metrics", _cs(spark, folder).segment_daily_metrics)


def age_channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return segments.age_channel_funnel(_cs(spark, folder).user_segments)


def restaurant_category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel reach, successful orders and revenue per restaurant category."""
    cs = _cs(spark, folder)
    return segments.restaurant_category_funnel(cs.timed_events, cs.clean_orders, cs.restaurants)


def approx_segment_reach(spark: SparkSession, folder: str) -> DataFrame:
    return segments.approx_segment_reach(_cs(spark, folder).user_segments)


# --- daily metrics and anomalies --------------------------------------------------------------


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per day events, users, sessions and stage events (written)."""
    return _write(spark, folder, "daily_activity", _cs(spark, folder).daily_activity)


def daily_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return _write(spark, folder, "daily_baselines", _cs(spark, folder).daily_baselines)


def daily_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _write(spark, folder, "daily_anomaly_flags", _cs(spark, folder).daily_anomaly_flags)


def segment_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return _write(spark, folder, "segment_baselines", _cs(spark, folder).segment_baselines)


def segment_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _write(spark, folder, "segment_anomaly_flags", _cs(spark, folder).segment_anomaly_flags)


def anomaly_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and device baselines and flags, stored; returns one alert per anomalous day."""
    landing = _out(spark, folder, "landing")
    jobs.ingest_landing_job(spark, folder, landing)
    # A folder of its own: no earlier stage output is picked up, so every table
    # here is derived from the landing tables just written.
    return jobs.anomaly_alert_job(spark, landing, _out(spark, folder, "alert_stage"))


def alerts_25pct_drop(spark: SparkSession, folder: str) -> DataFrame:
    cs = _cs(spark, folder)
    return metrics.anomaly_alerts(metrics.daily_anomaly_flags(cs.daily_baselines, "1.5", "0.75"))


def city_checkout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    cs = _cs(spark, folder)
    return metrics.segment_event_alerts(cs.sessionized, cs.user_segments, dim="city")


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The platform KPI table per day (written)."""
    return _write(spark, folder, "daily_activity_metrics", _cs(spark, folder).daily_kpis)


def kpi_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return _cs(spark, folder).kpi_baselines


def kpi_deviations(spark: SparkSession, folder: str) -> DataFrame:
    return _cs(spark, folder).kpi_deviations


def segment_deviations(spark: SparkSession, folder: str) -> DataFrame:
    return _cs(spark, folder).segment_deviations


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_daily_active_users(_cs(spark, folder).sessionized)


# --- insights --------------------------------------------------------------------------------


def funnel_bottleneck(spark: SparkSession, folder: str) -> DataFrame:
    return insights.funnel_bottleneck(_cs(spark, folder).funnel_summary())


def worst_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return insights.worst_cohort(_cs(spark, folder).cohort_retention)


def top_revenue_segment(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_revenue_segment(_cs(spark, folder).segment_revenue)


def top_segment_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_segment_anomaly(_cs(spark, folder).segment_deviations)


def top_daily_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_daily_anomaly(_cs(spark, folder).kpi_deviations)


def insight_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The five headline insights, numbered and stamped (written, full refresh)."""
    cs = _cs(spark, folder)
    out, created_at = _out(spark, folder, "insights"), cs.created_at()
    # All insights build on these tables, so the raw events are cleaned once.
    for name in ("clean_users", "clean_events"):
        cs.use(name, write_table(getattr(cs, name), join_path(out, name)))
    return write_table(jobs.insight_rows(cs, created_at), join_path(out, "insights_summary"))


def visit_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Journey, cart value, orders, revenue and abandonment of every visit (written, with each order's visit)."""
    return jobs.visit_revenue_job(_cs(spark, folder), _out(spark, folder, "visits"))


def payment_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """In-app payments with their orders, payments without one, and orders never paid in the app (written)."""
    return jobs.payment_reconciliation_job(_cs(spark, folder), _out(spark, folder, "payments"))


def restaurant_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten restaurants for each user that they don't know yet, by what users with the same restaurants know (written)."""
    return jobs.restaurant_recommendations_job(_cs(spark, folder), _out(spark, folder, "recommendations"))


def churn_risk_job(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 5, 12)) -> DataFrame:
    """Every user's probability of not returning within eight weeks, learned from behaviour before ``as_of`` (written)."""
    return jobs.churn_risk_job(_cs(spark, folder), _out(spark, folder, "churn"), as_of)


def visit_step_flow(spark: SparkSession, folder: str) -> DataFrame:
    """What follows each kind of event within visits, how often and how soon."""
    return step_flow.visit_step_flow(_cs(spark, folder).sessionized)


def outage_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in a row in which a stage of the funnel had less than half its usual events."""
    return outages.outage_incidents(outages.hourly_stage_events(_cs(spark, folder).timed_events))


def alert_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much every user segment added to the change behind each platform alert."""
    return jobs.alert_drivers_job(_cs(spark, folder), _out(spark, folder, "drivers"))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer rated by how recently, how often and for how much they order (written)."""
    cs = _cs(spark, folder)
    paid = _write(spark, folder, "paid_orders", cs.paid_orders)  # read for each of the ratings
    return customer_value.customer_value_scores(paid)


def channel_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative revenue per signed-up user by acquisition channel, signup cohort and week."""
    cs = _cs(spark, folder)
    return lifetime_value.channel_lifetime_value(cs.cohorts, cs.user_segments, cs.paid_orders)


def restaurant_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per restaurant: late deliveries, mean delay, and whether customers served late return less often."""
    cs = _cs(spark, folder)
    paid = _write(spark, folder, "paid_orders", cs.paid_orders)  # read as deliveries and as returns
    return deliveries.restaurant_delivery_report(paid, cs.restaurants)


def profile_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile version with its validity and the orders placed under it (written)."""
    cs = _cs(spark, folder)
    versions = _write(spark, folder, "profile_versions", profiles.profile_versions(cs.raw.users))
    return _write(spark, folder, "profile_history", profiles.credit_to_versions(versions, cs.paid_orders))


def daily_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order into one run folder; returns the row count of every table written."""
    cs = _cs(spark, folder)
    return jobs.daily_batch_run(
        spark, folder, _out(spark, folder, "batch"), cs.snapshot_date(), cs.created_at()
    )
