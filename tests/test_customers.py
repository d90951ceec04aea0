"""Delivery punctuality and profile history, worked out by hand.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from plateflow.operators import deliveries, profiles

DAY = dt.datetime(2025, 1, 1, 12)


def test_returns_after_late_and_punctual_deliveries(spark):
    orders = [  # user, restaurant, days after the first order, hours, minutes to deliver
        (1, 10, 0, 0, 30), (1, 10, 0, 1, 31), (1, 20, 56, 1, 45),  # back on the same day; back on the 56th day
        (2, 10, 0, 0, 40), (2, 10, 57, 0, 20),  # back a day too late, then not followed long enough
        (3, 10, 3, 0, 29), (3, None, 4, 0, 0),  # back by an order without a restaurant
        (4, 10, 5, 0, 30), (4, 10, 5, 0, 30),  # two orders at one time are no return
        (5, 10, 70, 0, 0), (6, None, 100, 0, 15),
    ]
    paid = spark.createDataFrame(
        [(i, u, r, DAY + dt.timedelta(days=d, hours=h), m) for i, (u, r, d, h, m) in enumerate(orders)],
        "order_id long, user_id long, restaurant_id long, order_datetime timestamp_ntz, delivery_time_min int")
    shops = spark.createDataFrame([(10, 30), (20, 60), (30, 5)], "restaurant_id long, avg_delivery_min int")
    found = {r[0]: tuple(r)[1:] for r in deliveries.restaurant_delivery_report(paid, shops).collect()}
    # Delays at restaurant 10: 0, 1, 10, -10, -1, 0, 0. The last day is the 100th, so orders up to the 44th are followed.
    assert found == {10: (7, 2, Decimal("0.00"), 4, 2, 2, 1), 20: (1, 0, Decimal("-15.00"), 0, 0, 0, 0)}


def test_profile_versions_and_their_orders(spark):
    def at(day):
        return DAY + dt.timedelta(days=day)

    landed = [
        (1, "iOS", "ads", 30, None, "Ésterhaven", at(0)), (1, "iOS", "ads", 30, None, "Ésterhaven", at(0)),
        (1, "ios ", "ads", 30, None, "esterhaven", at(1)),  # another spelling
        (1, "ios", "ads", 30, "female", "esterhaven", at(2)),  # a value where there was none
        (1, "ios", "ads", 30, None, "esterhaven", at(5)),  # and back
        (2, None, None, None, None, None, at(3)),
    ]
    users = spark.createDataFrame(landed, "user_id long, device string, acquisition_channel string, age int, gender string, "
                                          "city string, loaded_at timestamp_ntz")
    orders = [(1, at(-9), "1.00"), (1, at(2) - dt.timedelta(microseconds=1), "2.00"), (1, at(2), "4.00"), (1, at(5), "8.00"),
              (1, at(50), "16.00"), (2, at(0), "32.00")]
    paid = spark.createDataFrame([(u, t, Decimal(v)) for u, t, v in orders],
                                 "user_id long, order_datetime timestamp_ntz, order_value decimal(10,2)")
    versions = profiles.profile_versions(users)
    found = [tuple(r) for r in profiles.credit_to_versions(versions, paid).orderBy("user_id", "version").collect()]
    same = ("ios", "ads", 30)
    assert found == [
        (1, 1, *same, None, "esterhaven", None, at(2), 2, Decimal("3.00")),
        (1, 2, *same, "female", "esterhaven", at(2), at(5), 1, Decimal("4.00")),
        (1, 3, *same, None, "esterhaven", at(5), None, 2, Decimal("24.00")),
        (2, 1, None, None, None, None, None, None, None, 1, Decimal("32.00")),
    ]
