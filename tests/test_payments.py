"""Payments and orders paired in blocks, against plain pairing over the whole history.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from plateflow.operators import payments
from plateflow.plans import jobs, queries
from plateflow.plans.clickstream import Clickstream
from tests.conftest import sf_folder

REACH = 31 * 60


def plain_pairs(paid, placed):
    """All close pairs of (time, id), made from the closest on."""
    close = sorted((abs(p[0] - o[0]), p, o) for p in paid for o in placed if abs(p[0] - o[0]) < REACH)
    pairs, used = set(), set()
    for _, p, o in close:
        if ("p", p) not in used and ("o", o) not in used:
            used |= {("p", p), ("o", o)}
            pairs.add((p[1], o[1]))
    return pairs


@pytest.mark.parametrize("step", [1, 60, 600])
def test_a_block_settles_only_what_nothing_outside_can_change(step):
    chance = random.Random(step)
    for _ in range(300):
        whole = [sorted((step * chance.randrange(40_000 // step), i) for i in range(chance.randrange(30))) for _ in range(2)]
        truth = plain_pairs(*whole)
        start, end = 9_000, 31_000
        paid, placed = ([x for x in side if start <= x[0] < end] for side in whole)
        order_of, payment_of = payments.closest_pairs([t for t, _ in paid], [t for t, _ in placed], start, end, REACH)
        for (_, i), o in zip(paid, order_of, strict=True):
            if o != payments.OPEN:
                assert [b for a, b in truth if a == i] == ([placed[o][1]] if o >= 0 else [])
        for (_, i), p in zip(placed, payment_of, strict=True):
            if p != payments.OPEN:
                assert [a for a, b in truth if b == i] == ([paid[p][1]] if p >= 0 else [])


def test_pairs_of_ordinary_users_and_of_a_busy_account(spark, tmp_path):
    chance, base = random.Random(5), dt.datetime(2025, 3, 1)
    sides = {}
    for user in range(20):
        sides[user] = [sorted((60 * chance.randrange(5_000), f"{user}-{i:03}") for i in range(chance.randrange(40))) for _ in range(2)]
    # A payment every ten minutes and an order between each two: every pair hangs on the one before.
    sides[99] = [[(600 * i, f"99-{i:03}") for i in range(400)], [(600 * i + 300, f"99-{i:03}") for i in range(400)]]
    numbers = {name: i for i, name in enumerate(sorted({o[1] for _, placed in sides.values() for o in placed}))}

    def at(seconds):
        return base + dt.timedelta(seconds=seconds)

    events = spark.createDataFrame([(u, i, "payment_success", at(t)) for u, (paid, _) in sides.items() for t, i in paid],
                                   "user_id long, event_id string, event_type string, event_datetime timestamp_ntz")
    orders = spark.createDataFrame([(u, numbers[i], at(t), Decimal(1), numbers[i] % 2) for u, (_, placed) in sides.items() for t, i in placed],
                                   "user_id long, order_id long, order_datetime timestamp_ntz, order_value decimal(10,2), success int")
    settled = jobs.pair_payments(payments.payments_and_orders(events, orders), str(tmp_path))
    rows = payments.reconciled_payments(settled).collect()
    pairs = {(r.event_id, r.order_id) for r in rows if r.event_id and r.order_id is not None}
    expected = {(p, numbers[o]) for paid, placed in sides.values() for p, o in plain_pairs(paid, placed)}
    assert pairs == expected
    assert sorted(r.event_id for r in rows if r.event_id) == sorted(i for paid, _ in sides.values() for _, i in paid)
    assert sorted(r.order_id for r in rows if r.order_id is not None and r.order_id % 2) == [n for n in numbers.values() if n % 2]
    for r in rows:
        assert r.status == ("charged_without_order" if r.order_id is None else "order_without_payment" if r.event_id is None
                            else "paid" if r.order_id % 2 else "charged_but_failed")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_payment_and_successful_order_appears_once(spark, folder):
    path = sf_folder(folder)
    found = queries.payment_reconciliation_job(spark, path).collect()
    cs = Clickstream(spark, path)
    paid = cs.timed_events.filter("event_type = 'payment_success'").collect()
    orders = payments.corrected_orders(cs.raw.orders, cs.clean_users).filter("order_datetime is not null").collect()
    assert sorted(r.event_id for r in found if r.event_id) == sorted(r.event_id for r in paid)
    good = {r.order_id for r in orders if r.success == 1}
    assert sorted(r.order_id for r in found if r.order_id in good) == sorted(good)
    latest = {}
    users = {r.user_id for r in cs.clean_users.select("user_id").collect()}
    for r in cs.raw.orders.collect():
        if r.user_id in users and r.order_id is not None:
            latest[r.order_id] = max(latest.get(r.order_id, (r.loaded_at, r.success)), (r.loaded_at, r.success))
    assert all(latest[r.order_id][1] == r.success for r in orders)
