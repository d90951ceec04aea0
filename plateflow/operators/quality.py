"""Data-quality checks on the raw landing tables.

Run before any cleaning, so they see the faults the cleaning removes. Each
check is one aggregation or anti join per table; results are tiny.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.sources.schemas import EVENTS_SPEC, ORDERS_SPEC, RESTAURANTS_SPEC, USERS_SPEC


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(users: DataFrame, restaurants: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per table: all rows and distinct non-NULL primary-key values."""
    parts = [
        ("users", users, USERS_SPEC.key),
        ("restaurants", restaurants, RESTAURANTS_SPEC.key),
        ("events", events, EVENTS_SPEC.key),
        ("orders", orders, ORDERS_SPEC.key),
    ]
    return _union([
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(key)).alias("distinct_pk_count"),
        ).select(F.lit(label).alias("table_name"), "row_count", "distinct_pk_count")
        for label, df, key in parts
    ])


def null_date_rows(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Raw rows whose signup, event or order date is NULL."""
    parts = [("users", users, USERS_SPEC), ("events", events, EVENTS_SPEC), ("orders", orders, ORDERS_SPEC)]
    return _union([
        df.filter(F.col(spec.date_column).isNull()).select(
            F.lit(label).alias("table_name"),
            F.col(spec.key).cast("string").alias("row_key"),
            F.col("loaded_at"),
        )
        for label, df, spec in parts
    ])


def missing_mandatory(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per table, rows with any mandatory column NULL (``<table>_missing_mandatory``)."""
    parts = [("users", users, USERS_SPEC), ("events", events, EVENTS_SPEC), ("orders", orders, ORDERS_SPEC)]
    frames = []
    for label, df, spec in parts:
        any_null = reduce(lambda a, c: a | F.col(c).isNull(), spec.mandatory, F.lit(False))
        frames.append(
            df.agg(F.count_if(any_null).cast("long").alias("value")).select(
                F.lit(f"{label}_missing_mandatory").alias("check_name"), "value"
            )
        )
    return _union(frames)


def duplicate_keys(users: DataFrame, restaurants: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per table, how many key values occur more than once (key values, not surplus rows)."""
    parts = [
        ("users", users, USERS_SPEC.key),
        ("restaurants", restaurants, RESTAURANTS_SPEC.key),
        ("events", events, EVENTS_SPEC.key),
        ("orders", orders, ORDERS_SPEC.key),
    ]
    frames = []
    for label, df, key in parts:
        repeated = (
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
        )
        frames.append(
            repeated.agg(F.count(F.lit(1)).alias("value")).select(
                F.lit(f"{label}_dup_pk").alias("check_name"), "value"
            )
        )
    return _union(frames)


def _parent_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def unmatched_rows(users: DataFrame, restaurants: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Child rows whose user or restaurant key has no parent; NULL keys included.

    ``left_anti`` keeps NULL keys by itself, which is exactly the rule here.
    """
    user_keys = _parent_keys(users, "user_id")
    rest_keys = _parent_keys(restaurants, "restaurant_id")
    rels = [
        ("events_users", events, "event_id", "user_id", user_keys),
        ("events_restaurants", events, "event_id", "restaurant_id", rest_keys),
        ("orders_users", orders, "order_id", "user_id", user_keys),
        ("orders_restaurants", orders, "order_id", "restaurant_id", rest_keys),
    ]
    return _union([
        child.join(parents, on=fk, how="left_anti").select(
            F.lit(name).alias("relationship"),
            F.col(row_id).cast("string").alias("row_id"),
            F.col(fk).cast("long").alias("key"),
        )
        for name, child, row_id, fk, parents in rels
    ])


def orphan_counts(users: DataFrame, restaurants: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Orphans per relationship: NULL user keys count, NULL restaurant keys do not."""
    user_keys = _parent_keys(users, "user_id")
    rest_keys = _parent_keys(restaurants, "restaurant_id")
    rels = [
        ("events_orphan_users", events, "user_id", user_keys, True),
        ("events_orphan_restaurants", events, "restaurant_id", rest_keys, False),
        ("orders_orphan_users", orders, "user_id", user_keys, True),
        ("orders_orphan_restaurants", orders, "restaurant_id", rest_keys, False),
    ]
    frames = []
    for name, child, fk, parents, null_counts in rels:
        rows = child.select(fk)
        if not null_counts:
            rows = rows.filter(F.col(fk).isNotNull())
        frames.append(
            rows.join(parents, on=fk, how="left_anti")
            .agg(F.count(F.lit(1)).alias("value"))
            .select(F.lit(name).alias("check_name"), "value")
        )
    return _union(frames)


def session_id_checks(totals: DataFrame) -> DataFrame:
    """Three checks of the generated session ids: event total, events without an id, distinct ids.

    ``totals`` is the row of :func:`plateflow.operators.sessions.session_totals`.
    """
    return totals.select(
        F.col("events").alias("events_total"),
        F.col("untimed_events").alias("events_session_id_null_count"),
        F.col("sessions").alias("distinct_generated_sessions"),
    ).unpivot(
        [], ["events_total", "events_session_id_null_count", "distinct_generated_sessions"],
        "check_name", "value",
    )


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows under a total ordering; ``order_by`` must end with a unique key."""
    return df.orderBy(*order_by).limit(n)
