"""The batch run publishes a run only when every stage succeeded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plateflow.operators import metrics
from plateflow.plans import jobs
from plateflow.plans.clickstream import Clickstream
from plateflow.sources.store import write_table
from tests.conftest import sf_folder


def test_failed_stage_leaves_published_run_untouched(spark, tmp_path, monkeypatch):
    folder = sf_folder("sf0.001")
    out = str(tmp_path / "analytics")
    snapshot = F.lit("2025-07-07").cast("date")
    created = F.lit("2025-07-07 06:00:00").cast("timestamp_ntz")
    first = jobs.daily_batch_run(spark, folder, out, snapshot, created, run_id="first")
    counts = {r.table_name: r.rows for r in first.collect()}
    assert counts["clean_users"] > 0 and counts["insight_feed"] >= 1
    assert jobs.current_run(spark, out).endswith("/first")

    def broken(*args, **kwargs):
        raise RuntimeError("stage failed")

    monkeypatch.setattr(jobs, "anomaly_alert_job", broken)
    with pytest.raises(RuntimeError):
        jobs.daily_batch_run(spark, folder, out, snapshot, created, run_id="second")
    assert jobs.current_run(spark, out).endswith("/first")


def test_kpis_from_day_totals_read_no_events(spark, tmp_path):
    # Users, events and orders are made up; user 1 is active over midnight.
    users = spark.sql("""select id user_id, timestamp_ntz'2025-03-01 10:00:00' signup_datetime, date'2025-03-01' signup_date,
                         int(id % 2) churn_7d from range(1, 4)""")
    events = spark.sql("""select string(id) event_id, 1 + id % 2 user_id, timestamp_ntz'2025-03-01 22:00:00' + make_interval(0, 0, 0, 0, 0, 11 * id) event_datetime,
                          element_at(array('browse_restaurant', 'view_menu', 'start_checkout', 'payment_success'), 1 + int(id % 4)) event_type from range(30)""")
    orders = spark.sql("select 1 order_id, 1 success, timestamp_ntz'2025-03-02 01:00:00' order_datetime, 12.50bd order_value")
    events = write_table(events, str(tmp_path / "app_events"))
    cs = Clickstream.from_frames(spark, clean_users=users, clean_events=events, clean_orders=orders)
    want, activity = sorted(cs.daily_kpis.collect()), cs.daily_activity.schema
    assert len(want) == 2 and cs.daily_kpis.inputFiles()
    totals = cs.use("day_totals", write_table(metrics.day_totals(cs.timed_events), str(tmp_path / "totals")))
    assert totals.drop("payment_events").schema == activity
    assert sorted(cs.daily_kpis.collect()) == want
    assert not [path for path in cs.daily_kpis.inputFiles() if "app_events" in path]
