"""The streaming fold gives the batch answer, whatever the arrival order and restarts.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plateflow.operators import funnel, ingest, metrics, sessions
from plateflow.plans import incremental
from plateflow.plans.incremental import StateFolder, fold_batch
from plateflow.sources.schemas import APP_EVENTS, APP_USERS, FOOD_ORDERS, RESTAURANTS
from plateflow.sources.store import list_names
from plateflow.streaming.fold import current_table, start_fold


def _rows(spark):
    t0 = dt.datetime(2025, 3, 1, 23, 40)
    users = spark.createDataFrame(
        [(u, dt.date(2025, 2, 1), "10:00:00", "ios", "organic", 30, "female", "Velmora", 0, None, None,
          dt.datetime(2025, 2, 1, 12)) for u in (1, 2)],
        APP_USERS,
    )
    restaurants = spark.createDataFrame([(5, "r", "c", None, 20)], RESTAURANTS)
    offsets = [0, 10, 45, 50, 130, 131]
    events = []
    for i, m in enumerate(offsets):
        t = t0 + dt.timedelta(minutes=m)
        # Events arrive late: loaded in reverse time order, one of them twice.
        loaded = dt.datetime(2025, 3, 10) - dt.timedelta(hours=i)
        events.append((f"e{i}", 1 + i % 2, "view_menu", t.date(), t.strftime("%H:%M:%S"), "s", 5, None, None, loaded))
    events.append(("e0", 1, "view_menu", t0.date(), "23:59:59", "s", 5, None, None, dt.datetime(2025, 3, 11)))
    return users, restaurants, spark.createDataFrame(events, APP_EVENTS)


def test_stream_with_restart_matches_batch(spark, tmp_path):
    users, restaurants, events = _rows(spark)
    landing, state, checkpoint = str(tmp_path / "in"), str(tmp_path / "state"), str(tmp_path / "cp")
    ordered = events.orderBy(F.col("loaded_at").desc()).collect()
    for part in (ordered[:4], ordered[4:]):
        for row in part:
            spark.createDataFrame([row], APP_EVENTS).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(APP_EVENTS).option("maxFilesPerTrigger", 1).parquet(landing)
        start_fold(spark, stream, restaurants, state, checkpoint, ("session_summary",),
                   static={"app_users": users}).awaitTermination()
    got = current_table(spark, state, "session_summary").select("user_id", "session_start", "session_end", "n_events")
    cu = ingest.clean_users(users)
    timed = ingest.clean_events(events, cu, restaurants).filter("event_datetime is not null")
    want = sessions.session_summary(sessions.sessionize(timed)).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())


def test_a_batch_rewrites_only_the_buckets_of_its_users(spark, tmp_path):
    users, restaurants, events = _rows(spark)
    state = StateFolder(spark, str(tmp_path / "state"), buckets=8)
    fold_batch(state, "1", {"app_users": users, "app_events": events}, restaurants, ("session_summary",))
    before = {name: list(versions) for name, (_, versions) in state._tables.items()}
    late = events.filter("user_id = 1").limit(1).withColumn("event_id", F.lit("late"))
    again = StateFolder(spark, state.folder)  # keeps the number of buckets
    fold_batch(again, "2", {"app_events": late}, restaurants, ("session_summary",))
    own = spark.range(1, 2).select(again.bucket_of(F.col("id"))).first()[0]
    for name in ("sessionized_events", "session_summary", "clean_users"):
        versions = again._tables[name][1]
        assert len(versions) == 8 and versions[own] == "2" and [v for b, v in enumerate(versions) if b != own] == [
            v for b, v in enumerate(before[name]) if b != own]
        assert [x for x in list_names(spark, f"{state.folder}/{name}/v=2") if x != "_SUCCESS"] == [f"bucket={own}"]
    assert again.table("sessionized_events").count() == state.table("sessionized_events").count() + 1
    assert fold_batch(again, "2", {"app_events": late}, restaurants, ("session_summary",)) == "2"


def test_a_late_row_withdraws_an_alert(spark, tmp_path):
    users, restaurants, _ = _rows(spark)
    day = [dt.date(2025, 3, d) for d in (1, 2, 3)]

    def rows(name, d, n):
        return [(f"{name}{i}", 1, "search", d, f"10:{i:02}:00", "s", None, None, None, dt.datetime(2025, 4, 1)) for i in range(n)]

    state = StateFolder(spark, str(tmp_path / "state"))
    first = spark.createDataFrame(rows("a", day[0], 10) + rows("b", day[1], 10) + rows("c", day[2], 4), APP_EVENTS)
    fold_batch(state, "1", {"app_users": users, "app_events": first}, restaurants, ("anomaly_alerts",))
    assert [r.activity_date for r in state.table("anomaly_alerts").collect()] == [day[2]]
    fold_batch(state, "2", {"app_events": spark.createDataFrame(rows("late", day[2], 3), APP_EVENTS)}, restaurants, ("anomaly_alerts",))
    assert state.table("anomaly_alerts").count() == 0


def test_a_batch_stores_its_own_users_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_PARTS", 2)
    users, restaurants, events = _rows(spark)
    state = StateFolder(spark, str(tmp_path / "state"), buckets=1)
    outputs = ("session_summary", "daily_activity")
    fold_batch(state, "1", {"app_users": users, "app_events": events}, restaurants, outputs)
    landed = events
    for version, user in (("2", 1), ("3", 2), ("4", 1)):
        # An earlier copy of the user's first event without a time takes it out of its session and day.
        late = events.filter(f"user_id = {user}").orderBy("event_id").limit(1).withColumn("event_id", F.lit(f"late{version}"))
        gone = events.filter(f"event_id = 'e{int(version)}'").withColumn("event_time", F.lit(None).cast("string")).withColumn(
            "loaded_at", F.lit(dt.datetime(2025, 3, 1)))
        batch = late.unionByName(gone.filter(f"user_id = {user}"))
        landed = landed.unionByName(batch)
        fold_batch(StateFolder(spark, state.folder), version, {"app_events": batch}, restaurants, outputs)
        stored = spark.read.parquet(f"{state.folder}/session_summary/v={version}").select("user_id").distinct().collect()
        # With the third version, the bucket is in two parts and is written anew.
        assert sorted(r.user_id for r in stored) == ([1, 2] if version == "3" else [user])
        timed = ingest.clean_events(landed, ingest.clean_users(users), restaurants).filter("event_datetime is not null")
        for name, want in (("session_summary", sessions.session_summary(sessions.sessionize(timed))),
                           ("daily_activity", metrics.daily_activity(timed))):
            got = current_table(spark, state.folder, name)
            assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_day_totals_follow_without_reading_earlier_events(spark, tmp_path, monkeypatch):
    users, restaurants, events = _rows(spark)
    state, read, count = StateFolder(spark, str(tmp_path / "state")), [], metrics.daily_activity

    def counted(timed_events, *args, **kwargs):
        read.append(any("sessionized_events" in file for file in timed_events.inputFiles()))
        return count(timed_events, *args, **kwargs)

    monkeypatch.setattr(metrics, "daily_activity", counted)
    landed = events.limit(0)
    # The third batch doesn't keep day totals, so the fourth counts all events again.
    for version, output in (("1", "daily_activity"), ("2", "daily_activity"), ("3", "session_summary"), ("4", "daily_activity")):
        batch = events if version == "1" else events.filter("event_id = 'e4'").withColumn("event_id", F.lit(f"late{version}"))
        landed = landed.unionByName(batch)
        fold_batch(state, version, {"app_events": batch} | ({"app_users": users} if version == "1" else {}), restaurants, (output,))
    assert read == [True, False, True]
    timed = ingest.clean_events(landed, ingest.clean_users(users), restaurants).filter("event_datetime is not null")
    got = current_table(spark, state.folder, "daily_activity")
    assert sorted(got.collect()) == sorted(count(timed).select(*got.columns).collect())


def test_users_of_a_delivery_are_found_in_its_landed_rows(spark, tmp_path, monkeypatch):
    users, restaurants, events = _rows(spark)
    at = dt.datetime(2025, 3, 12)
    orders = spark.createDataFrame(
        [(i, user, at.date(), clock, 5, None, "card", 1, 30, 1, at + dt.timedelta(hours=late))
         for i, user, clock, late in ((1, 2, "10:00:00", 0), (1, 2, "09:00:00", 1), (2, None, "08:00:00", 0), (3, 1, None, 0))],
        FOOD_ORDERS)
    nobody = events.limit(1).withColumns({"event_id": F.lit("n"), "user_id": F.lit(None).cast("bigint")})
    tables = {"app_users": users, "app_events": events.unionByName(nobody), "food_orders": orders}
    users_of, searched = incremental._users_of, []

    def searching(frames):
        searched.extend(all("/landed/" in file for file in df.inputFiles()) and bool(df.inputFiles()) for df in frames.values())
        return users_of(frames)

    monkeypatch.setattr(incremental, "_users_of", searching)
    landing, state = str(tmp_path / "in"), str(tmp_path / "state")
    delivery = None
    for name, df in tables.items():
        rows = df.withColumn("table_name", F.lit(name))
        delivery = rows if delivery is None else delivery.unionByName(rows, allowMissingColumns=True)
    delivery.coalesce(1).write.parquet(landing)
    start_fold(spark, spark.readStream.schema(delivery.schema).parquet(landing), restaurants, state, str(tmp_path / "cp"),
               ("user_first_stages",), table_column="table_name").awaitTermination()
    assert searched == [True] * 3
    cu = ingest.clean_users(users)
    timed = ingest.clean_events(events, cu, restaurants).filter("event_datetime is not null")
    want = funnel.user_first_stages(cu, funnel.first_stage_times(timed), funnel.first_successful_order(ingest.clean_orders(orders, cu, restaurants)))
    got = current_table(spark, state, "user_first_stages")
    assert got.count() == 2 and sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
