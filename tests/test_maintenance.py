"""Erasure and delisting rewrite the clean tables once; a second run changes nothing.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from plateflow.operators import maintenance


def _tables(spark):
    users = spark.createDataFrame([(1, "ios"), (2, "web"), (3, "android")], "user_id bigint, device string")
    events = spark.createDataFrame(
        [("a", 1, 10), ("b", 2, 11), ("c", 2, None), ("d", 3, 10)],
        "event_id string, user_id bigint, restaurant_id bigint",
    )
    orders = spark.createDataFrame([(100, 1, 10), (101, 3, 12)], "order_id bigint, user_id bigint, restaurant_id bigint")
    return users, events, orders


def test_erasure_cascades_and_is_idempotent(spark, tmp_path):
    users, events, orders = _tables(spark)
    when = dt.datetime(2025, 1, 1)
    erasures = spark.createDataFrame(
        [(1, when, "user_request"), (1, when, "legal"), (99, when, "account_closed")],
        "user_id bigint, requested_at timestamp_ntz, reason string",
    )
    report, out = maintenance.erase_users(erasures, users, events, orders, str(tmp_path / "first"))
    got = {r.table_name: (r.rows_before, r.rows_erased, r.rows_after) for r in report.collect()}
    assert got == {"clean_users": (3, 1, 2), "clean_events": (4, 1, 3), "clean_orders": (2, 1, 1)}
    again, _ = maintenance.erase_users(
        erasures, out["clean_users"], out["clean_events"], out["clean_orders"], str(tmp_path / "second")
    )
    assert all(r.rows_erased == 0 for r in again.collect())


def test_delisting_clears_ids_without_dropping_rows(spark, tmp_path):
    _, events, orders = _tables(spark)
    restaurants = spark.createDataFrame([(10, "a"), (11, "b"), (12, "c")], "restaurant_id bigint, restaurant_name string")
    delistings = spark.createDataFrame(
        [(10, dt.datetime(2025, 1, 1)), (10, dt.datetime(2025, 2, 1)), (77, dt.datetime(2025, 1, 1))],
        "restaurant_id bigint, delisted_at timestamp_ntz",
    )
    report, out = maintenance.delist_restaurants(delistings, restaurants, events, orders, str(tmp_path / "first"))
    got = {r.table_name: (r.rows_after, r.rows_changed) for r in report.collect()}
    assert got == {"restaurants": (2, 1), "clean_events": (4, 2), "clean_orders": (2, 1)}
    assert sorted((r.event_id, r.restaurant_id) for r in out["clean_events"].collect()) == [
        ("a", None), ("b", 11), ("c", None), ("d", None)]
    again, _ = maintenance.delist_restaurants(
        delistings, out["restaurants"], out["clean_events"], out["clean_orders"], str(tmp_path / "second")
    )
    assert all(r.rows_changed == 0 for r in again.collect())
