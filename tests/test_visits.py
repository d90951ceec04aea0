"""Visit revenue, outages, alert drivers and lifetime value against plain code or worked out by hand.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from plateflow.operators import customer_value, drivers, lifetime_value, metrics, outages, sessions, step_flow, visits

EVENTS = ("event_id string, user_id long, event_type string, event_datetime timestamp_ntz, "
          "product_price decimal(10,2), quantity int")
ORDERS = "order_id long, user_id long, order_datetime timestamp_ntz, order_value decimal(10,2)"
TYPES = ["browse_restaurant", "view_menu", "add_to_cart", "start_checkout", "payment_success", "order_complete", "search"]


def plain_visits(events, orders, gap):
    """Visits as lists of events, and each order's visit, user by user."""
    users = defaultdict(list)
    for e in sorted(events, key=lambda e: (e[3], e[0])):
        own = users[e[1]]
        if not own or (e[3] - own[-1][-1][3]).total_seconds() // 60 > gap:
            own.append([])
        own[-1].append(e)
    names = {f"{u}_{i}": v for u, own in users.items() for i, v in enumerate(own, 1)}
    of_order = {}
    for o in orders:
        before = [name for name, v in names.items() if v[0][1] == o[1] and v[0][3] <= o[2]]
        last = max(before, key=lambda n: names[n][0][3], default=None)
        of_order[o[0]] = last if last and (o[2] - names[last][-1][3]).total_seconds() // 60 <= gap else None
    return names, of_order


def depth_of(visit):
    depth = 0
    for e in visit:
        stage = {"order_complete": 5}.get(e[2], TYPES.index(e[2]) + 1)
        depth += stage == depth + 1 and stage <= 5
    return depth


def test_visits_and_their_orders_match_plain_code(spark):
    rng = random.Random(3)
    gap, events, orders = 30, [], []
    for user in range(1, 25):
        t = dt.datetime(2025, 3, 1, 22, 30)
        for _ in range(2500 if user == 1 else rng.randint(0, 60)):  # user 1 is a heavy account
            t += dt.timedelta(seconds=rng.choice([0, 0, 1, 40, 700, 1799, 1800, 1859, 1860, 9000]))
            price, n = rng.choice([(None, 1), (Decimal("2.50"), None), (Decimal("3.10"), 2), (Decimal("9.99"), 0)])
            events.append((f"e{rng.random()}", user, rng.choice(TYPES), t, price, n))
            if rng.random() < 0.3:
                at = t + dt.timedelta(seconds=rng.choice([-1, 0, 59, 1799, 1859, 1860, 4000]))
                orders.append((len(orders), user, at, Decimal(rng.randint(0, 5000)) / 100))
    orders.append((-1, 999, dt.datetime(2025, 3, 2), Decimal(1)))
    names, of_order = plain_visits(events, orders, gap)

    minutes = visits.visit_minutes(spark.createDataFrame(events, EVENTS), gap).cache()
    credited = visits.credit_orders(spark.createDataFrame(orders, ORDERS), minutes, gap).cache()
    assert {r.order_id: r.session_id_generated for r in credited.collect()} == of_order
    assert None in of_order.values() and len(set(of_order.values())) > 50
    found = {r.session_id_generated: r for r in visits.visit_revenue(minutes, credited).collect()}
    assert set(found) == set(names)
    for name, visit in names.items():
        own = [o[3] for o in orders if of_order[o[0]] == name]
        kinds = {e[2] for e in visit}
        cart = sum((e[4] * e[5] for e in visit if e[2] == "add_to_cart" and e[4] is not None and e[5] is not None), Decimal(0))
        want = (name, visit[0][1], depth_of(visit), cart, len(own), sum(own, Decimal(0)),
                "start_checkout" in kinds and not kinds & {"payment_success", "order_complete"} and not own)
        assert tuple(found[name]) == want


def test_other_timeouts_find_the_same_visits(spark):
    rng = random.Random(5)
    t, events, orders = dt.datetime(2025, 3, 1, 23), [], []
    for i in range(300):
        t += dt.timedelta(seconds=rng.choice([30, 400, 479, 480, 900]))
        events.append((f"e{i:03}", 1, "search", t, None, None))
        orders.append((i, 1, t + dt.timedelta(seconds=rng.choice([0, 300, 479, 480])), Decimal(1)))
    minutes = visits.visit_minutes(spark.createDataFrame(events, EVENTS), 7)
    credited = visits.credit_orders(spark.createDataFrame(orders, ORDERS), minutes, 7)
    assert {r.order_id: r.session_id_generated for r in credited.collect()} == plain_visits(events, orders, 7)[1]


def test_minutes_get_the_sessions_of_their_events(spark):
    rng, t, rows = random.Random(7), dt.datetime(2025, 3, 1, 22), []
    for i in range(400):
        t += dt.timedelta(seconds=rng.choice([0, 20, 700, 1859, 1860, 4000]))
        rows.append((f"e{i:03}", rng.choice([1, 1, 2]), "search", t, None, None))
    events = spark.createDataFrame(rows, EVENTS)
    minutes = visits.event_minutes(events)
    assert minutes.count() < 400 and "session_id_generated" not in minutes.columns
    want = sessions.sessionize(events).groupBy("session_id_generated").agg(F.min("event_datetime"), F.max("event_datetime"))
    found = visits.with_visits(minutes).groupBy("session_id_generated").agg(F.min("first_event"), F.max("last_event"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_silent_hours_across_midnight_are_one_incident(spark):
    start, silent = dt.datetime(2025, 3, 1), range(9 * 24 + 22, 10 * 24 + 3)
    rows = [(f"{h}-{i}", 1, kind, start + dt.timedelta(hours=h, minutes=i), None, None)
            for h in range(12 * 24) if h not in silent for kind in ("view_menu", "order_complete") for i in range(2 + h % 2)]
    rows = [r for r in rows if r[2] == "view_menu" or not r[0].startswith("200-")]  # one more hour without payments
    hourly = outages.hourly_stage_events(spark.createDataFrame(rows, EVENTS))
    assert hourly.count() == 5 * 12 * 24
    found = {(r.stage, r.started_at): r for r in outages.outage_incidents(hourly).collect()}
    assert set(found) == {("view_menu", dt.datetime(2025, 3, 10, 22)), ("payment", dt.datetime(2025, 3, 10, 22)), ("payment", dt.datetime(2025, 3, 9, 8))}
    night = found["view_menu", dt.datetime(2025, 3, 10, 22)]
    assert (night.ended_at, night.hours, night.events, night.expected_events) == (dt.datetime(2025, 3, 11, 3), 5, 0, Decimal("12.00"))
    assert outages.outage_incidents(outages.hourly_stage_events(spark.createDataFrame([], EVENTS))).count() == 0


def test_expected_events_are_rounded_once(spark):
    hours = [(d * 24, "view_menu", n) for d, n in enumerate([1, 1, 2, 0, 9, 0])] + [(5 * 24 + 1, "view_menu", 5)]
    found = outages.outage_incidents(spark.createDataFrame(hours, "hour long, stage string, events long")).orderBy("started_at").collect()
    assert [(r.hours, r.expected_events) for r in found] == [(1, Decimal("1.33")), (1, Decimal("2.60"))]


def test_alert_changes_add_up(spark):
    day = [dt.date(2025, 3, d) for d in range(1, 5)]
    events = []
    for d, per_user in zip(day, ({1: 2, 2: 1}, {1: 1}, {2: 2, 3: 2}, {1: 9, 3: 1}), strict=True):
        for user, n in per_user.items():
            events += [(f"{d}{user}{i}", user, "search", dt.datetime.combine(d, dt.time(10, i)), None, None) for i in range(n)]
    timed = spark.createDataFrame(events, EVENTS)
    people = spark.createDataFrame([(1, "ios"), (2, "web"), (3, "web")], "user_id long, device string")
    flags = metrics.daily_anomaly_flags(metrics.daily_baselines(metrics.daily_activity(timed)))
    days = drivers.alert_days(flags)
    found = drivers.alert_drivers(days, drivers.segment_activity(timed, people, days, dims=("device",))).where(
        F.col("activity_date") == day[3]).collect()
    # Before: 3, 1 and 4 events, of which ios had 2, 1 and 0.
    assert {(r.metric, r.segment_value): (r.flag, r.value, r.baseline, r.change, r.contribution_pct) for r in found} == {
        ("events", "ios"): ("SPIKE", 9, Decimal("1.0000"), Decimal("8.0000"), Decimal("109.09")),
        ("events", "web"): ("SPIKE", 1, Decimal("1.6667"), Decimal("-0.6667"), Decimal("-9.09")),
    }


def test_lifetime_value_is_cumulative_and_stops_with_the_data(spark):
    monday = dt.date(2025, 3, 3)
    cohorts = spark.createDataFrame([(u, monday, "w") for u in (1, 2, 3)] + [(4, monday + dt.timedelta(14), "w")],
                                    "user_id long, cohort_start_date date, cohort_week string")
    people = spark.createDataFrame([(u, "ads" if u < 4 else "organic") for u in range(1, 6)], "user_id long, acquisition_channel string")
    at = [(1, -1, 50), (1, 0, 10), (1, 6, 5), (2, 7, 1), (2, 20, 2), (5, 20, 99), (3, -9, 1)]
    orders = [(i, u, dt.datetime.combine(monday, dt.time(12)) + dt.timedelta(days=d), Decimal(v)) for i, (u, d, v) in enumerate(at)]
    found = lifetime_value.channel_lifetime_value(cohorts, people, spark.createDataFrame(orders, ORDERS))
    rows = {(r.acquisition_channel, r.week_index): tuple(r)[3:] for r in found.collect()}
    assert rows == {
        ("ads", 0): (3, 1, 1, Decimal("15.00"), Decimal("5.00")), ("ads", 1): (3, 2, 1, Decimal("16.00"), Decimal("5.33")),
        ("ads", 2): (3, 2, 2, Decimal("18.00"), Decimal("6.00")), ("organic", 0): (1, 0, 0, Decimal("0.00"), Decimal("0.00")),
    }


def test_steps_within_visits_match_plain_code(spark):
    rng = random.Random(11)
    events = []
    for user in (1, 2, 3):
        t = dt.datetime(2025, 3, 1, 23)
        for _ in range(400 if user == 1 else 15):  # user 1 is a heavy account
            t += dt.timedelta(seconds=rng.choice([0, 1, 60, 900, 1859, 1860]))
            events.append((f"e{rng.random()}", user, rng.choice(TYPES[:3]), t, None, None))
    pauses, count = defaultdict(list), defaultdict(int)
    for visit in plain_visits(events, [], 30)[0].values():
        for a, b in zip([None, *visit], [*visit, None], strict=True):
            pair = (a and a[2], b and b[2])
            count[pair] += 1
            if a and b:
                pauses[pair].append((b[3] - a[3]).total_seconds())
    found = {(r.from_step, r.to_step): r for r in step_flow.visit_step_flow(sessions.sessionize(spark.createDataFrame(events, EVENTS))).collect()}
    assert {k: r.transitions for k, r in found.items()} == dict(count)
    assert {k: float(r.median_seconds) for k, r in found.items() if None not in k} == {k: median(v) for k, v in pauses.items()}
    assert all(r.median_seconds is None for k, r in found.items() if None in k)
    assert abs(sum(r.share_pct for k, r in found.items() if k[0] == "view_menu") - 100) < Decimal("0.05")


def test_places_of_any_amount_match_plain_code(spark):
    rng = random.Random(12)
    amounts = [rng.choice([0, 1, 999, 1000, 9999, 10_000, 10_001, 123_456, 123_457, 99_999_999, 10**12, -5]) + rng.choice([0, 0, 7]) for _ in range(300)]
    buyers = spark.createDataFrame([(i, v, v) for i, v in enumerate(amounts)], "user_id long, v long, cents long")
    for r in customer_value.standings(buyers, "v").collect():
        worse = [x for x in amounts if x < r.v]
        assert (r.worse, r.worse_cents, r.n_all, r.c_all) == (len(worse), sum(worse), 300, sum(amounts))


def test_few_frequent_buyers_have_the_best_score(spark):
    day = dt.datetime(2025, 3, 1, 12)
    orders = [(i, i, day, Decimal(1)) for i in range(85)] + [(100 + i, 85 + i // 2, day, Decimal(1)) for i in range(30)]
    scores = {r.user_id: r for r in customer_value.customer_value_scores(spark.createDataFrame(orders, ORDERS)).collect()}
    assert [scores[u].frequency_score for u in (0, 84, 85, 99)] == [1, 1, 5, 5]
    assert (scores[0].recency_score, scores[0].revenue_share_pct, scores[99].revenue_share_pct) == (1, Decimal("100.00"), Decimal("26.09"))
