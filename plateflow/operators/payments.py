"""In-app payments matched with orders, closest in time first.

Of all pairs of a user's payments and orders that lie close enough, the closest is
made first, then the closest of those still free. Whether two belong together can
thus depend on others nearby, but seldom on far ones. Each user's time is therefore
cut into blocks, and a block settles every pair that nothing beyond its borders can
change. The few others go on to longer blocks with other borders. No task needs the
whole history of a user, however many payments an account makes.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions import seconds_between
from plateflow.operators.ingest import keep_first_loaded, known_user_rows, tidy_orders

PAYMENT, ORDER = ("event_id", "paid_at"), ("order_id", "ordered_at", "order_value", "success")

#: Places of payments and orders that pair with nothing, or that their block can't settle.
ALONE, OPEN = -1, -2


def corrected_orders(food_orders: DataFrame, users_clean: DataFrame) -> DataFrame:
    """One row per order id of known users, at any restaurant: the latest loaded, since a failed order may succeed later."""
    return tidy_orders(keep_first_loaded(known_user_rows(food_orders, users_clean), "order_id", F.desc("loaded_at")))


def payments_and_orders(timed_events: DataFrame, orders: DataFrame) -> DataFrame:
    """All payments and all orders with a time, one row each; the other side's columns are NULL."""
    paid = timed_events.filter(F.col("event_type") == "payment_success").select(
        "user_id", "event_id", F.col("event_datetime").alias("paid_at"))
    placed = orders.filter(F.col("order_datetime").isNotNull()).select(
        "user_id", "order_id", F.col("order_datetime").alias("ordered_at"), "order_value", "success")
    return paid.unionByName(placed, allowMissingColumns=True)


def closest_pairs(paid: list[int], placed: list[int], start: int, end: int, reach: int) -> tuple[list[int], list[int]]:
    """For each payment the place of its order, and for each order that of its payment; else ``ALONE`` or ``OPEN``.

    Times are in order and lie from ``start`` to before ``end``; a pair lies less than
    ``reach`` apart. Anything may lie beyond the borders. What that can change is left
    open: everything up to ``low`` and from ``high`` on that has no partner.
    """
    orders = len(placed)
    later = list(range(orders + 1))  # leads to the first free order from here on
    earlier = list(range(orders + 1))  # leads to the last free order before here

    def follow(links: list[int], i: int) -> int:
        while links[i] != i:
            links[i] = links[links[i]]
            i = links[i]
        return i

    def closest(p: int) -> list[tuple[int, int, int]]:
        at = bisect_left(placed, paid[p])
        after, before = follow(later, at), follow(earlier, at) - 1
        free = [after] if after < orders else []
        if before >= 0:  # of orders at the same time, the first
            free.append(follow(later, bisect_left(placed, placed[before])))
        return sorted((abs(placed[o] - paid[p]), p, o) for o in free if abs(placed[o] - paid[p]) < reach)[:1]

    order_of, payment_of = [ALONE] * len(paid), [ALONE] * orders
    low, high = start, end
    waiting = [pair for p in range(len(paid)) for pair in closest(p)]
    heapify(waiting)
    while waiting:
        apart, p, o = heappop(waiting)
        if payment_of[o] != ALONE:
            for pair in closest(p):
                heappush(waiting, pair)
            continue
        first, last = sorted((paid[p], placed[o]))
        near_low, near_high = first - low <= apart, high - last <= apart
        if near_low:
            low = max(low, last)
        if near_high:
            high = min(high, first)
        if not near_low and not near_high:
            order_of[p], payment_of[o] = o, p
            later[o], earlier[o + 1] = o + 1, o
    for times, partner in ((paid, order_of), (placed, payment_of)):
        for i, t in enumerate(times):
            if partner[i] == ALONE and (t - low < reach or high - t < reach):
                partner[i] = OPEN
    return order_of, payment_of


def settle_blocks(rows: DataFrame, hours: int, gap_minutes: int = 30) -> DataFrame:
    """Pairs, and payments and orders that have no partner (``settled``), and those still open.

    ``rows`` are as from :func:`payments_and_orders`, or the open ones of shorter blocks.
    """
    length, reach = hours * 3600, (gap_minutes + 1) * 60
    shift = length // 3  # borders differ from those of blocks half as long

    @F.pandas_udf("order_of array<int>, payment_of array<int>")
    def matched(paid: pd.Series, placed: pd.Series, block: pd.Series) -> pd.DataFrame:
        found = [closest_pairs(list(map(int, p)), list(map(int, o)), b * length - shift, (b + 1) * length - shift, reach)
                 for p, o, b in zip(paid, placed, block, strict=True)]
        return pd.DataFrame(found, columns=["order_of", "payment_of"])

    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    second = seconds_between(epoch, F.coalesce("paid_at", "ordered_at"))
    blocks = rows.groupBy("user_id", F.floor((second + shift) / length).cast("long").alias("block")).agg(
        F.array_sort(F.collect_list(F.when(F.col("event_id").isNotNull(), F.struct("paid_at", "event_id")))).alias("payments"),
        F.array_sort(F.collect_list(F.when(F.col("order_id").isNotNull(), F.struct(
            "ordered_at", "order_id", "order_value", "success")))).alias("orders"),
    ).withColumn("found", matched(
        F.transform("payments", lambda x: seconds_between(epoch, x["paid_at"])),
        F.transform("orders", lambda x: seconds_between(epoch, x["ordered_at"])), "block"))
    payments = F.transform("payments", lambda x, i: F.struct(
        x.alias("payment"), F.get("orders", F.get("found.order_of", i)).alias("order"), (F.get("found.order_of", i) != OPEN).alias("settled")))
    no_payment = F.get("payments", F.lit(-1))
    orders = F.filter(F.transform("orders", lambda x, i: F.struct(
        no_payment.alias("payment"), F.when(F.get("found.payment_of", i) < 0, x).alias("order"),
        (F.get("found.payment_of", i) != OPEN).alias("settled"))), lambda x: x["order"].isNotNull())
    return blocks.select("user_id", F.explode(F.concat(payments, orders)).alias("row")).select(
        "user_id", *[F.col(f"row.payment.{c}") for c in PAYMENT], *[F.col(f"row.order.{c}") for c in ORDER], "row.settled")


def reconciled_payments(settled: DataFrame) -> DataFrame:
    """Every payment and every successful order once, alone or as a pair, with its ``status``."""
    status = (
        F.when(F.col("order_id").isNull(), "charged_without_order").when(F.col("event_id").isNull(), "order_without_payment")
        .when(F.col("success") == 1, "paid").otherwise("charged_but_failed")
    )
    return settled.filter(F.col("event_id").isNotNull() | (F.col("success") == 1)).select(
        "user_id", "event_id", "order_id", status.alias("status"), "paid_at", "ordered_at", "order_value")
