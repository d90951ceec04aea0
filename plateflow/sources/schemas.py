"""Declared schemas and column rules of the landing tables.

Every read uses these explicit ``StructType`` objects; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


APP_USERS = _schema(
    ("user_id", LongType()),
    ("signup_date", DateType()),
    ("signup_time", StringType()),
    ("device", StringType()),
    ("acquisition_channel", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("city", StringType()),
    ("churn_7d", IntegerType()),
    ("first_order_date", DateType()),
    ("first_order_time", StringType()),
    ("loaded_at", TimestampNTZType()),
)

RESTAURANTS = _schema(
    ("restaurant_id", LongType()),
    ("restaurant_name", StringType()),
    ("restaurant_category", StringType()),
    ("restaurant_rating", DecimalType(2, 1)),
    ("avg_delivery_min", IntegerType()),
)

APP_EVENTS = _schema(
    ("event_id", StringType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("event_date", DateType()),
    ("event_time", StringType()),
    ("session_id", StringType()),
    ("restaurant_id", LongType()),
    ("product_price", DecimalType(10, 2)),
    ("quantity", IntegerType()),
    ("loaded_at", TimestampNTZType()),
)

FOOD_ORDERS = _schema(
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("order_date", DateType()),
    ("order_time", StringType()),
    ("restaurant_id", LongType()),
    ("order_value", DecimalType(10, 2)),
    ("payment_method", StringType()),
    ("items_count", IntegerType()),
    ("delivery_time_min", IntegerType()),
    ("success", IntegerType()),
    ("loaded_at", TimestampNTZType()),
)

USER_ERASURES = _schema(
    ("user_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("reason", StringType()),
)

RESTAURANT_DELISTINGS = _schema(
    ("restaurant_id", LongType()),
    ("delisted_at", TimestampNTZType()),
)

SCHEMAS: dict[str, StructType] = {
    "app_users": APP_USERS,
    "restaurants": RESTAURANTS,
    "app_events": APP_EVENTS,
    "food_orders": FOOD_ORDERS,
    "user_erasures": USER_ERASURES,
    "restaurant_delistings": RESTAURANT_DELISTINGS,
}


#: Rule that a delivered record breaks if it hasn't one field for each column.
WRONG_FIELDS = "record:fields"


@dataclass(frozen=True)
class TableSpec:
    """Keys and column rules of one landing table.

    ``required`` columns must not be NULL, ``widths`` caps string lengths in
    characters, ``clock`` columns must hold ``HH:MM:SS`` times (when not NULL),
    ``mandatory`` is the shorter list the completeness check counts.
    """

    name: str
    label: str
    key: str
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    clock: tuple[str, ...] = ()
    mandatory: tuple[str, ...] = ()
    date_column: str | None = None


USERS_SPEC = TableSpec(
    name="app_users",
    label="users",
    key="user_id",
    required=(
        "user_id", "signup_date", "age", "churn_7d", "signup_time",
        "device", "acquisition_channel", "gender", "city",
    ),
    widths={"device": 20, "acquisition_channel": 50, "gender": 10, "city": 100},
    clock=("signup_time", "first_order_time"),
    mandatory=("user_id", "signup_date", "signup_time"),
    date_column="signup_date",
)

RESTAURANTS_SPEC = TableSpec(
    name="restaurants",
    label="restaurants",
    key="restaurant_id",
    required=("restaurant_id", "restaurant_name", "restaurant_category", "restaurant_rating", "avg_delivery_min"),
    widths={"restaurant_name": 100, "restaurant_category": 100},
)

EVENTS_SPEC = TableSpec(
    name="app_events",
    label="events",
    key="event_id",
    required=("event_id", "user_id", "event_date", "event_type", "event_time", "session_id"),
    widths={"event_id": 36, "event_type": 50, "session_id": 50},
    clock=("event_time",),
    mandatory=("event_id", "user_id", "event_date", "event_time"),
    date_column="event_date",
)

ORDERS_SPEC = TableSpec(
    name="food_orders",
    label="orders",
    key="order_id",
    required=(
        "order_id", "user_id", "order_date", "order_value", "items_count",
        "delivery_time_min", "success", "order_time", "payment_method",
    ),
    widths={"payment_method": 50},
    clock=("order_time",),
    mandatory=("order_id", "user_id", "order_date", "order_time"),
    date_column="order_date",
)

SPECS: dict[str, TableSpec] = {
    s.name: s for s in (USERS_SPEC, RESTAURANTS_SPEC, EVENTS_SPEC, ORDERS_SPEC)
}
