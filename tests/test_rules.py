"""Hand-computed cases for the rules the reports depend on.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from plateflow.functions import combine_datetime, normalize_label, pct, round_ratio, sunday_week_label
from plateflow.operators import cohorts, funnel, ingest, metrics, quality, sessions
from plateflow.operators.segments import age_group
from plateflow.plans.clickstream import Clickstream
from plateflow.sources.store import merge_by_key


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def events_df(spark, rows):
    return spark.createDataFrame(
        rows, "event_id string, user_id bigint, event_type string, event_datetime timestamp_ntz"
    )


def test_session_breaks_at_31_whole_minutes(spark):
    rows = [
        ("a", 1, "x", ts("2025-01-01 10:00:00")),
        ("b", 1, "x", ts("2025-01-01 10:30:00")),
        ("c", 1, "x", ts("2025-01-01 11:00:59")),
        ("d", 1, "x", ts("2025-01-01 11:31:59")),
    ]
    out = sessions.sessionize(events_df(spark, rows)).orderBy("event_id").collect()
    assert [r.session_no for r in out] == [1, 1, 1, 2]
    assert [r.is_new_session for r in out] == [1, 0, 0, 1]
    assert out[0].prev_event_dt is None and out[3].prev_event_dt == ts("2025-01-01 11:00:59")
    assert [r.session_id_generated for r in out] == ["1_1", "1_1", "1_1", "1_2"]


def test_session_spanning_midnight_counts_on_both_days(spark):
    rows = [("a", 7, "x", ts("2025-01-01 23:50:00")), ("b", 7, "x", ts("2025-01-02 00:10:00"))]
    s = sessions.sessionize(events_df(spark, rows))
    assert s.select("session_no").distinct().count() == 1
    daily = metrics.daily_activity(s).orderBy("activity_date").collect()
    assert [(r.activity_date.isoformat(), r.sessions) for r in daily] == [("2025-01-01", 1), ("2025-01-02", 1)]


def test_chunked_sessionize_equals_single_window(spark):
    rng = random.Random(7)
    rows = []
    start = ts("2025-03-01 22:00:00")
    n = 0
    for user in range(1, 30):
        t = start
        k = 4000 if user == 1 else rng.randint(1, 40)  # user 1 is a heavy account
        for _ in range(k):
            t = t + dt.timedelta(seconds=rng.choice([0, 5, 60, 1799, 1859, 1860, 1861, 4000, 90000]))
            rows.append((f"e{n:06d}", user, "x", t))
            n += 1
    df = events_df(spark, rows)
    a = sessions.sessionize(df)
    b = sessions.sessionize_by_window(df)
    assert a.count() == len(rows)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_session_size_stats_and_median(spark):
    sizes = spark.createDataFrame(
        [(1, "s1", 1), (1, "s2", 2), (2, "s3", 4), (3, "s4", 8)],
        "user_id bigint, session_id_generated string, events_per_session bigint",
    )
    stats = {r.metric: r.value for r in sessions.session_size_stats(sizes).collect()}
    assert stats == {"events_per_session_avg": Decimal("3.7500"), "events_per_session_max": Decimal("8.0000")}
    med = sessions.session_size_median(sizes).collect()[0]
    assert med.value == Decimal("3.0000")


def test_session_totals_count_untimed_events_but_no_session_for_them(spark):
    rows = [
        ("a", 1, "x", ts("2025-01-01 10:00:00")),
        ("b", 1, "x", ts("2025-01-01 10:30:59")),
        ("c", 1, "x", ts("2025-01-01 11:01:59")),
        ("d", 1, "x", None),
        ("e", 2, "x", None),
        ("f", 3, "x", ts("2025-01-01 23:50:00")),
        ("g", 3, "x", ts("2025-01-02 00:10:00")),
    ]
    totals = sessions.session_totals(events_df(spark, rows))
    assert tuple(totals.first()) == (7, 2, 3)
    assert sessions.session_overview(totals).first().avg_events_per_session == Decimal("2.3333")
    assert tuple(sessions.session_totals(events_df(spark, [])).first()) == (0, 0, 0)


def test_given_tables_replace_what_was_built_before(spark):
    rows = events_df(spark, [("a", 1, "x", ts("2025-01-01 10:00:00")), ("b", 1, "x", ts("2025-01-01 12:00:00"))])
    tables = Clickstream.from_frames(spark, clean_events=rows)
    assert tables.session_sizes.count() == 2
    tables.use("sessionized_events", tables.sessionized.limit(1))
    assert tables.session_sizes.count() == 1


def test_week_labels_are_sunday_based(spark):
    days = ["2023-01-01", "2024-01-01", "2024-01-08", "2025-01-01"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    out = df.select(sunday_week_label(cohorts.monday_on_or_before(F.col("d"))).alias("w")).collect()
    assert [r.w for r in out] == ["2022-W52", "2024-W00", "2024-W01", "2024-W52"]


def test_weeks_count_from_cohort_monday(spark):
    users = spark.createDataFrame(
        [(1, dt.date(2024, 1, 7), ts("2024-01-07 09:00:00"))],
        "user_id bigint, signup_date date, signup_datetime timestamp_ntz",
    )
    ev = events_df(spark, [
        (f"e{i}", 1, "x", ts(d + " 12:00:00"))
        for i, d in enumerate(["2023-12-31", "2024-01-08", "2024-03-03", "2024-03-04"])
    ])
    act = cohorts.cohort_activity(cohorts.assign_cohorts(users), ev).orderBy("week_index").collect()
    assert [r.week_index for r in act] == [1, 8]


def test_age_bands(spark):
    ages = [17, 18, 24, 25, 44, 45, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    out = [r.g for r in df.select(age_group(F.col("age")).alias("g")).collect()]
    assert out == ["unknown", "18-24", "18-24", "25-34", "35-44", "45+", "unknown"]


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 32), (201, 200), (-1, 8), (5, 0), (None, 3)], "n bigint, d bigint")
    out = df.select(
        pct(F.col("n"), F.col("d")).alias("p"), round_ratio(F.col("n"), F.col("d"), 2).alias("r")
    ).collect()
    assert out[0].p == Decimal("3.13")
    assert out[1].r == Decimal("1.01")
    assert out[2].r == Decimal("-0.13")
    assert out[3].p is None and out[4].p is None


def test_trailing_baseline_and_flags(spark):
    daily = spark.createDataFrame(
        [(dt.date(2025, 1, d), v, v, v) for d, v in [(1, 3), (2, 3), (3, 4), (4, 5)]],
        "activity_date date, total_events bigint, active_users bigint, sessions bigint",
    )
    flags = metrics.daily_anomaly_flags(metrics.daily_baselines(daily)).orderBy("activity_date").collect()
    assert [r.baseline_events for r in flags] == [None, Decimal("3.0000"), Decimal("3.0000"), Decimal("3.3333")]
    assert [r.event_anomaly_flag for r in flags] == ["NORMAL", "NORMAL", "NORMAL", "SPIKE"]
    gap = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 10, 10, 10), (dt.date(2025, 1, 20), 30, 30, 30)],
        "activity_date date, total_events bigint, active_users bigint, sessions bigint",
    )
    rows = metrics.daily_anomaly_flags(metrics.daily_baselines(gap)).orderBy("activity_date").collect()
    assert rows[1].baseline_events == Decimal("10.0000") and rows[1].event_anomaly_flag == "SPIKE"


def test_flag_thresholds_are_strict(spark):
    df = spark.createDataFrame([(v,) for v in [150, 151, 50, 49]], "v bigint")
    out = df.select(metrics.anomaly_flag(F.col("v"), F.lit(Decimal("100.0000"))).alias("f")).collect()
    assert [r.f for r in out] == ["NORMAL", "SPIKE", "NORMAL", "DROP"]


def test_kpi_baseline_skips_nulls(spark):
    kpis = spark.createDataFrame(
        [(dt.date(2025, 1, d), v) for d, v in [(1, None), (2, 10), (3, None), (4, 20)]],
        "activity_date date, signups bigint",
    )
    out = metrics.kpi_baselines(kpis, ["signups"]).orderBy("activity_date").collect()
    assert [r.baseline for r in out] == [None, None, Decimal("10.00"), Decimal("10.00")]
    assert [r.n_obs for r in out] == [0, 0, 1, 1]


def test_funnel_rates_are_independent_counts(spark):
    stages = spark.createDataFrame(
        [(1, ts("2025-01-01 00:00:00"), ts("2025-01-01 01:00:00"), ts("2025-01-01 02:00:00"), None, None, None, None, None),
         (2, ts("2025-01-01 00:00:00"), None, ts("2025-01-01 02:00:00"), None, None, None, None, None)],
        "user_id bigint, t_signup timestamp_ntz, t_browse timestamp_ntz, t_view timestamp_ntz, "
        "t_addcart timestamp_ntz, t_checkout timestamp_ntz, t_payment timestamp_ntz, "
        "first_order_time_from_orders timestamp_ntz, t_first_payment_canonical timestamp_ntz",
    )
    r = funnel.funnel_summary(stages, F.lit("2025-01-02").cast("date")).collect()[0]
    assert (r.pct_signup_to_browse, r.pct_browse_to_view, r.pct_view_to_addcart) == (
        Decimal("50.00"), Decimal("200.00"), Decimal("0.00"))
    assert r.pct_addcart_to_checkout is None and r.pct_checkout_to_payment is None


def test_payment_event_has_priority_over_order(spark):
    users = spark.createDataFrame([(1, ts("2025-01-01 08:00:00"))], "user_id bigint, signup_datetime timestamp_ntz")
    st = spark.createDataFrame([(1, None, None, None, None, ts("2025-01-01 10:00:00"))],
                               "user_id bigint, t_browse timestamp_ntz, t_view timestamp_ntz, t_addcart timestamp_ntz, "
                               "t_checkout timestamp_ntz, t_payment timestamp_ntz")
    orders = spark.createDataFrame([(1, ts("2025-01-01 09:00:00"))], "user_id bigint, first_order_time_from_orders timestamp_ntz")
    r = funnel.user_first_stages(users, st, orders).collect()[0]
    assert r.t_first_payment_canonical == ts("2025-01-01 10:00:00")


def test_clock_times_and_labels(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "07:05:09"), (dt.date(2025, 1, 1), " 23:59:59 "), (dt.date(2025, 1, 1), "7:05"),
         (dt.date(2025, 1, 1), "25:14:09"), (dt.date(2025, 1, 1), ""), (dt.date(2025, 1, 1), None), (None, "10:00:00")],
        "d date, t string",
    )
    out = [r.x for r in df.select(combine_datetime(F.col("d"), F.col("t")).alias("x")).collect()]
    assert out == [ts("2025-01-01 07:05:09"), ts("2025-01-01 23:59:59"), None, None, None, None, None]
    labels = spark.createDataFrame([("Ésterhaven ",), ("OSTREVA",), (None,), (" web",)], "c string")
    got = [r.c for r in labels.select(normalize_label(F.col("c")).alias("c")).collect()]
    assert got == ["esterhaven", "ostreva", None, " web"]


def test_duplicate_key_count_and_orphans(spark):
    users = spark.createDataFrame([(1,), (1,), (1,), (2,)], "user_id bigint").withColumn("x", F.lit(1))
    rest = spark.createDataFrame([(1,)], "restaurant_id bigint")
    dup = users.groupBy("user_id").count().filter("count > 1").count()
    assert dup == 1
    q = quality.duplicate_keys(users, rest, users.select(F.col("user_id").cast("string").alias("event_id")),
                               users.select(F.col("user_id").alias("order_id")))
    assert {r.check_name: r.value for r in q.collect()}["users_dup_pk"] == 1
    ev = spark.createDataFrame([("a", 1, None), ("b", 1, 1), ("c", 1, 9)], "event_id string, user_id bigint, restaurant_id bigint")
    od = spark.createDataFrame([], "order_id bigint, user_id bigint, restaurant_id bigint")
    un = quality.unmatched_rows(users, rest, ev, od).filter("relationship = 'events_restaurants'")
    assert sorted(r.row_id for r in un.collect()) == ["a", "c"]
    oc = {r.check_name: r.value for r in quality.orphan_counts(users, rest, ev, od).collect()}
    assert oc["events_orphan_restaurants"] == 1


def test_keyed_merge_replaces_whole_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    updates = spark.createDataFrame([(2, None), (3, "c")], "k bigint, v string")
    once = merge_by_key(target, updates, "k")
    twice = merge_by_key(once, updates, "k")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, None), (3, "c")]


def test_first_loaded_row_wins_and_repeats_are_listed(spark):
    rows = [
        (1, "ios", ts("2025-01-02 00:00:00")),
        (1, "ios", ts("2025-01-01 00:00:00")),
        (1, "ios", ts("2025-01-01 00:00:00")),
        (1, "web", ts("2025-01-03 00:00:00")),
        (2, "android", ts("2025-01-01 00:00:00")),
        (None, "web", ts("2025-01-01 00:00:00")),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, device string, loaded_at timestamp_ntz")
    kept = {r.user_id: r.loaded_at for r in ingest.keep_first_loaded(df, "user_id").collect()}
    assert kept == {1: ts("2025-01-01 00:00:00"), 2: ts("2025-01-01 00:00:00")}
    rep = sorted((r.loaded_at, r.conflicting) for r in ingest.repeated_rows(df, "user_id").collect())
    assert rep == [
        (ts("2025-01-01 00:00:00"), False),
        (ts("2025-01-02 00:00:00"), False),
        (ts("2025-01-03 00:00:00"), True),
    ]


def test_only_rows_of_repeated_keys_are_compared(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "x"), (None, "x"), (None, "x"), ("c", "z"), ("c", "z")]
    found = ingest.rows_of_repeated_keys(spark.createDataFrame(rows, "event_id string, city string"), "event_id")
    assert found.columns == ["event_id", "city"]
    assert sorted(map(tuple, found.collect())) == [("a", "x"), ("a", "y"), ("c", "z"), ("c", "z")]


def test_plans_stay_in_the_jvm(spark):
    rows = [("a", 1, "view_menu", ts("2025-01-01 10:00:00"))]
    plan = sessions.sessionize(events_df(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan


def test_gap_sensitivity_equals_sessionizing_with_each_gap(spark):
    rng = random.Random(3)
    rows, n = [], 0
    for user in range(1, 8):
        t = ts("2025-05-01 08:00:00")
        for _ in range(rng.randint(1, 60)):
            t = t + dt.timedelta(seconds=rng.choice([30, 299, 300, 359, 360, 900, 1859, 1860, 3700, 8000]))
            rows.append((f"e{n:05d}", user, "x", t))
            n += 1
    df = events_df(spark, rows)
    got = {r.gap_minutes: r.sessions for r in sessions.session_gap_sensitivity(sessions.sessionize(df), (5, 30, 60)).collect()}
    for g in (5, 30, 60):
        want = sessions.sessionize_by_window(df, gap_minutes=g).select("session_id_generated").distinct().count()
        assert got[g] == want


def test_every_raw_row_has_one_fate(spark, monkeypatch):
    rng = random.Random(6)
    at = ts("2025-03-01 10:00:00")
    rows = [(rng.choice([None, "hot", "hot", "a", "b", "c"]), rng.choice([1, 1, 1, 2, None]), rng.choice([None, 5, 5, 6]),
             i, at + dt.timedelta(minutes=rng.randint(0, 400))) for i in range(2000)]
    df = spark.createDataFrame(rows, "event_id string, user_id long, restaurant_id long, n int, loaded_at timestamp_ntz").repartition(7)
    marked = ingest.mark_rows(df, "event_id", spark.createDataFrame([(1,)], "user_id long"), spark.createDataFrame([(5,)], "restaurant_id long"))
    fates = {r.n: r.fate for r in marked.collect()}
    assert len(fates) == marked.count() == 2000
    valid = [r for r in rows if r[0] and r[1] == 1 and r[2] in (None, 5)]
    first = {key: min(r[4] for r in valid if r[0] == key) for key in ("hot", "a", "b", "c")}
    for key, user, restaurant, n, loaded in rows:
        if key is None:
            assert fates[n] == "null_key"
        elif user != 1 or restaurant == 6:
            assert fates[n] == "orphan"
        else:
            assert fates[n] == "repeated_key" or (fates[n] == "kept" and loaded == first[key])
    assert sum(f == "kept" for f in fates.values()) == 4

    # Keys with few copies are brought together once, by key alone; those with many are dealt into groups first.
    plan = marked._jdf.queryExecution().optimizedPlan().toString()
    assert sum("_group" not in line and "row_number" in line for line in plan.splitlines()) == 1
    monkeypatch.setattr(ingest, "MANY_COPIES", 50)
    dealt = ingest.mark_rows(df, "event_id", spark.createDataFrame([(1,)], "user_id long"), spark.createDataFrame([(5,)], "restaurant_id long"))
    count = "select fate, event_id, min(if(fate = 'kept', loaded_at, null)), count(*) from {df} group by all"
    assert sorted(map(str, spark.sql(count, df=dealt).collect())) == sorted(map(str, spark.sql(count, df=marked).collect()))
