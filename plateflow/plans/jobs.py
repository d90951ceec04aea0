"""The stage jobs: landing, sessions and funnel, cohorts, segments, anomalies, insights.

Each job reads the tables the previous stage wrote, writes its own tables as
full refreshes (a rerun rewrites the same rows) and returns a small summary
read back from what it wrote. Writing between stages also cuts the lineage of
the long plans, which keeps recovery after a lost executor short.

:func:`daily_batch_run` runs every stage into a fresh run folder and publishes
the run only after the last stage succeeded, so a failed run leaves no
partial tables behind the published pointer.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators import churn, drivers, ingest, insights, metrics, payments, quality, recommendations, visits
from plateflow.plans.clickstream import Clickstream
from plateflow.sources.csv_landing import read_records, typed_records
from plateflow.sources.raw import RawTables
from plateflow.sources.schemas import SCHEMAS, SPECS
from plateflow.sources.store import COMPRESSION, join_path, path_exists, read_table, write_table

def _write(df: DataFrame, folder: str, name: str) -> DataFrame:
    return write_table(df, join_path(folder, name))


def ingest_landing_job(spark: SparkSession, raw_folder: str, out_folder: str) -> DataFrame:
    """Quality checks, then clean users, events, orders and restaurants, then the removal report.

    Writes ``quality_checks``, the four clean tables and ``marked/<table>``: every raw
    row once, in a folder for each fate (kept, null_key, orphan, repeated_key), so that
    all but the folder of kept rows are the quarantine. Clean tables and report are
    built from there and the raw rows are not searched again. Returns per raw table:
    rows_read, rows_kept, rows_null_key, rows_orphan and rows_repeated_key, which add
    up to rows_read.
    """
    raw = RawTables(spark, raw_folder)
    checks = (
        quality.missing_mandatory(raw.users, raw.events, raw.orders)
        .unionByName(quality.duplicate_keys(raw.users, raw.restaurants, raw.events, raw.orders))
        .unionByName(quality.orphan_counts(raw.users, raw.restaurants, raw.events, raw.orders))
    )
    _write(checks, out_folder, "quality_checks")

    marked: list[DataFrame] = []

    def land(source: DataFrame, name: str, key: str, clean_name: str, tidy, *parents: DataFrame) -> DataFrame:
        rows = ingest.mark_rows(source, key, *parents)
        path = join_path(out_folder, "marked", name)
        rows.write.mode("overwrite").option("compression", COMPRESSION).partitionBy("fate").parquet(path)
        rows = spark.read.schema(rows.schema).parquet(path)
        marked.append(rows.groupBy(F.lit(name).alias("table_name"), F.concat(F.lit("rows_"), "fate").alias("m")).agg(F.count(F.lit(1)).alias("n")))
        return _write(tidy(rows.filter(F.col("fate") == ingest.KEPT).drop("fate")), out_folder, clean_name)

    users = land(raw.users, "app_users", "user_id", "clean_users", ingest.tidy_users)
    # The catalogue is kept as delivered: only rows without a key are set aside.
    restaurants = land(raw.restaurants, "restaurants", "restaurant_id", "restaurants", lambda rows: rows)
    land(raw.events, "app_events", "event_id", "clean_events", ingest.tidy_events, users, restaurants)
    land(raw.orders, "food_orders", "order_id", "clean_orders", ingest.tidy_orders, users, restaurants)

    counts = reduce(DataFrame.unionByName, marked)
    fates = [f"rows_{fate}" for fate in (ingest.KEPT, ingest.NULL_KEY, ingest.ORPHAN, ingest.REPEATED_KEY)]
    names = spark.createDataFrame([(name,) for name in ("app_users", "restaurants", "app_events", "food_orders")], "table_name string")
    wide = names.join(counts.groupBy("table_name").pivot("m", fates).agg(F.sum("n")), on="table_name", how="left")
    filled = {c: F.coalesce(F.col(c), F.lit(0)) for c in fates}
    return wide.select("table_name", sum(filled.values(), F.lit(0)).cast("long").alias("rows_read"),
                       *[n.cast("long").alias(c) for c, n in filled.items()])


def csv_landing_job(
    spark: SparkSession, folders: dict[str, str], out_folder: str, null_text: str = "\\N", line_breaks: bool = True
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Lands CSV exports; per table the accepted rows, and the rejected records with their reasons.

    ``folders`` maps table names to their exports. Together, accepted and rejected
    are all records read. Both are written under ``<out_folder>/<table>``.
    """
    landed = {}
    for name, path in folders.items():
        records = typed_records(read_records(spark, path, SCHEMAS[name], line_breaks), SCHEMAS[name], null_text)
        landed[name] = ingest.enforce_schema(records, SPECS[name], SCHEMAS[name].fieldNames(), join_path(out_folder, name))
    return landed


def _from_stages(spark: SparkSession, clean_folder: str, stage_folder: str | None, names: tuple[str, ...]) -> Clickstream:
    cs = Clickstream.from_clean(spark, clean_folder)
    for name in names:
        if stage_folder is not None:
            cs.use(name, read_table(spark, join_path(stage_folder, name)))
    return cs


def session_funnel_job(spark: SparkSession, clean_folder: str, out_folder: str, snapshot_date: Column) -> DataFrame:
    """Writes sessionized_events, user_first_stages and funnel_summary; returns the funnel row."""
    cs = Clickstream.from_clean(spark, clean_folder)
    cs.use("sessionized_events", _write(cs.sessionized, out_folder, "sessionized_events"))
    cs.use("user_first_stages", _write(cs.user_first_stages, out_folder, "user_first_stages"))
    return _write(cs.funnel_summary(snapshot_date), out_folder, "funnel_summary")


def cohort_retention_job(spark: SparkSession, clean_folder: str, out_folder: str) -> DataFrame:
    """Writes and returns the weekly cohort retention matrix."""
    cs = Clickstream.from_clean(spark, clean_folder)
    return _write(cs.cohort_retention, out_folder, "cohort_retention")


def segmentation_job(spark: SparkSession, clean_folder: str, stage_folder: str) -> DataFrame:
    """Writes user_segments, segment_funnel, device_revenue and segment_daily_metrics.

    Reads ``user_first_stages`` from ``stage_folder``; returns the segment funnel.
    """
    cs = _from_stages(spark, clean_folder, stage_folder, ("user_first_stages",))
    cs.use("user_segments", _write(cs.user_segments, stage_folder, "user_segments"))
    funnel_rows = _write(cs.segment_funnel, stage_folder, "segment_funnel")
    _write(cs.device_revenue, stage_folder, "device_revenue")
    _write(cs.segment_daily_metrics, stage_folder, "segment_daily_metrics")
    return funnel_rows


def anomaly_alert_job(spark: SparkSession, clean_folder: str, stage_folder: str) -> DataFrame:
    """Writes day totals, daily activity, baselines and flags (platform and device) and the alerts.

    Uses ``sessionized_events`` and ``segment_daily_metrics`` from
    ``stage_folder`` when an earlier stage wrote them, else derives them.
    """
    cs = Clickstream.from_clean(spark, clean_folder)
    for name in ("sessionized_events", "segment_daily_metrics"):
        path = join_path(stage_folder, name)
        if path_exists(spark, path):
            cs.use(name, read_table(spark, path))
    totals = _write(metrics.day_totals(cs.timed_events), stage_folder, "day_totals")
    daily = _write(totals.drop("payment_events"), stage_folder, "daily_activity")
    base = _write(metrics.daily_baselines(daily), stage_folder, "daily_baselines")
    flags = _write(metrics.daily_anomaly_flags(base), stage_folder, "daily_anomaly_flags")
    seg_base = _write(cs.segment_baselines, stage_folder, "segment_baselines")
    _write(metrics.segment_anomaly_flags(seg_base), stage_folder, "segment_anomaly_flags")
    return _write(metrics.anomaly_alerts(flags), stage_folder, "anomaly_alerts")


def visit_revenue_job(cs: Clickstream, out_folder: str) -> DataFrame:
    """Writes ``visit_minutes``, ``order_visits`` (every successful order with its visit, or none) and the visits.

    Events are cleaned and reduced to ``event_minutes`` first, once for all that follows.
    """
    minutes = _write(visits.event_minutes(cs.timed_events), out_folder, "event_minutes")
    minutes = _write(visits.with_visits(minutes), out_folder, "visit_minutes")
    credited = _write(visits.credit_orders(cs.paid_orders, minutes), out_folder, "order_visits")
    return _write(visits.visit_revenue(minutes, credited), out_folder, "visit_revenue")


def alert_drivers_job(cs: Clickstream, out_folder: str) -> DataFrame:
    """Writes the days that alerts compare, then what each segment added to every alert.

    The days are written first: they are few, and only their events are read again.
    """
    days = _write(drivers.alert_days(cs.daily_anomaly_flags), out_folder, "alert_days")
    activity = drivers.segment_activity(cs.timed_events, cs.user_segments, days)
    return _write(drivers.alert_drivers(days, activity), out_folder, "alert_drivers")


def pair_payments(rows: DataFrame, out_folder: str, hours: int = 6) -> DataFrame:
    """Payments and orders, as pairs where they belong together.

    Blocks of ``hours`` settle nearly all; what they leave open goes on to blocks twice as long.
    """
    settled = []
    while not settled or not rows.isEmpty():
        found = _write(payments.settle_blocks(rows, hours), out_folder, f"blocks_of_{hours}_hours")
        settled.append(found.filter("settled"))
        rows, hours = found.filter("not settled").drop("settled"), 2 * hours
    return reduce(DataFrame.unionByName, settled)


def payment_reconciliation_job(cs: Clickstream, out_folder: str) -> DataFrame:
    """Writes every payment and every successful order once, with what became of it."""
    orders = payments.corrected_orders(cs.raw.orders, cs.clean_users)
    pairs = pair_payments(payments.payments_and_orders(cs.timed_events, orders), out_folder)
    return _write(payments.reconciled_payments(pairs), out_folder, "reconciled_payments")


def restaurant_recommendations_job(cs: Clickstream, out_folder: str) -> DataFrame:
    """Writes what users know and how restaurants are bound by it, then each user's ten best new restaurants."""
    known = _write(recommendations.known_restaurants(cs.clean_events, cs.clean_orders), out_folder, "known_restaurants")
    bonds = _write(recommendations.restaurant_bonds(known), out_folder, "restaurant_bonds")
    return _write(recommendations.recommend(known, bonds, cs.raw.delistings), out_folder, "recommendations")


def churn_risk_job(cs: Clickstream, out_folder: str, as_of: dt.date) -> DataFrame:
    """Writes what each user did by day, then every user's chance of not returning within eight weeks of ``as_of``."""
    days = _write(churn.user_days(cs.timed_events, cs.paid_orders), out_folder, "user_days")
    return _write(churn.churn_risk(days, as_of), out_folder, "churn_risk")


def insight_rows(cs: Clickstream, created_at: Column) -> DataFrame:
    """The five headline insights as one numbered feed."""
    return insights.insight_feed(
        [
            insights.funnel_bottleneck(cs.funnel_summary()),
            insights.worst_cohort(cs.cohort_retention),
            insights.top_revenue_segment(cs.segment_revenue),
            insights.top_segment_anomaly(cs.segment_deviations),
            insights.top_daily_anomaly(cs.kpi_deviations),
        ],
        created_at,
    )


def insight_job(spark: SparkSession, clean_folder: str, stage_folder: str, created_at: Column) -> DataFrame:
    """Writes and returns the insight feed, reading earlier stage tables where present."""
    cs = Clickstream.from_clean(spark, clean_folder)
    for name in ("sessionized_events", "user_first_stages", "user_segments", "cohort_retention", "day_totals"):
        path = join_path(stage_folder, name)
        if path_exists(spark, path):
            cs.use(name, read_table(spark, path))
    funnel_path = join_path(stage_folder, "funnel_summary")
    if path_exists(spark, funnel_path):
        cs.use("funnel_summary", read_table(spark, funnel_path))
    return _write(insight_rows(cs, created_at), stage_folder, "insights_summary")


BATCH_TABLES = (
    ("clean_users", "landing"), ("clean_events", "landing"), ("clean_orders", "landing"),
    ("sessionized_events", "stages"), ("user_first_stages", "stages"), ("funnel_summary", "stages"),
    ("cohort_retention", "stages"), ("user_segments", "stages"), ("segment_funnel", "stages"),
    ("device_revenue", "stages"), ("segment_daily_metrics", "stages"), ("daily_activity", "stages"),
    ("daily_baselines", "stages"), ("daily_anomaly_flags", "stages"), ("segment_baselines", "stages"),
    ("segment_anomaly_flags", "stages"), ("anomaly_alerts", "stages"), ("insight_feed", "stages"),
)


def daily_batch_run(
    spark: SparkSession, raw_folder: str, out_root: str, snapshot_date: Column, created_at: Column,
    run_id: str | None = None,
) -> DataFrame:
    """Runs every stage in dependency order into ``<out_root>/runs/<run_id>``.

    After the last stage the run's table counts are written as its manifest
    and the run is added to the table ``<out_root>/published``. If any stage
    fails, the exception propagates before that, so readers of
    :func:`current_run` never see a partial run, and a crash while publishing
    leaves the run before in place. Returns (table_name, rows).
    """
    run_id = run_id or uuid.uuid4().hex
    run = join_path(out_root, "runs", run_id)
    landing, stages = join_path(run, "landing"), join_path(run, "stages")
    ingest_landing_job(spark, raw_folder, landing)
    session_funnel_job(spark, landing, stages, snapshot_date)
    cohort_retention_job(spark, landing, stages)
    segmentation_job(spark, landing, stages)
    anomaly_alert_job(spark, landing, stages)
    insight_job(spark, landing, stages, created_at)
    counts = []
    for name, where in BATCH_TABLES:
        stored = "insights_summary" if name == "insight_feed" else name
        folder = landing if where == "landing" else stages
        counts.append((name, read_table(spark, join_path(folder, stored)).count()))
    manifest = _write(
        spark.createDataFrame(counts, "table_name string, rows bigint"), run, "_manifest"
    )
    published = join_path(out_root, "published")
    number = (_last_run(spark, out_root) or (0,))[0] + 1
    spark.createDataFrame([(number, run_id, run)], PUBLISHED_SCHEMA).write.mode("append").parquet(published)
    return manifest


PUBLISHED_SCHEMA = "run_number long, run_id string, run_folder string"


def _last_run(spark: SparkSession, out_root: str):
    published = join_path(out_root, "published")
    if not path_exists(spark, published):
        return None
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(published).orderBy(F.desc("run_number")).first()


def current_run(spark: SparkSession, out_root: str) -> str | None:
    """Folder of the last complete batch run under ``out_root``, or None before the first."""
    last = _last_run(spark, out_root)
    return last["run_folder"] if last else None
