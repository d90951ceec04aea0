"""Restaurants a user may like, judged by what users with the same restaurants look at and order.

Bonds between restaurants are summed before users meet them, so what is shuffled grows
with users and with the catalogue, not with pairs of users. A catalogue of usual size gives a
matrix of bonds that every task can hold; then each user's scores are the sum of a few
of its rows. Bonds of a larger catalogue stay a table that is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Restaurants whose bonds are sent to all tasks, at most: 8 bytes for each two, so 128 MB.
MATRIX_RESTAURANTS = 4_000
SCORED = "user_id long, position int, restaurant_id long, score double"


def known_restaurants(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Each user with each restaurant whose menu they viewed or where an order succeeded, and ``known``, how many those are."""
    seen = events.filter(F.col("event_type") == "view_menu").select("user_id", "restaurant_id")
    bought = orders.filter(F.col("success") == 1).select("user_id", "restaurant_id")
    pairs = seen.unionByName(bought).filter(F.col("restaurant_id").isNotNull()).distinct()
    return pairs.join(pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("known")), on="user_id")


def restaurant_bonds(known: DataFrame) -> DataFrame:
    """How strongly two restaurants belong together (``restaurant_id``, ``other``, ``bond``), each two in both orders.

    Every user who knows both adds the less, the more restaurants they know. The sum is
    divided by the geometric mean of both restaurants' numbers of users.
    """
    users = known.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("users"))
    other = known.select("user_id", F.col("restaurant_id").alias("other"))
    shared = known.join(other, on="user_id").filter(F.col("restaurant_id") < F.col("other"))
    summed = shared.groupBy("restaurant_id", "other").agg(F.sum(1 / (F.col("known") - 1)).alias("shared"))
    bonds = summed.join(users, on="restaurant_id").join(
        users.select(F.col("restaurant_id").alias("other"), F.col("users").alias("other_users")), on="other"
    ).select("restaurant_id", "other", (F.col("shared") / F.sqrt(F.col("users") * F.col("other_users"))).alias("bond"))
    return bonds.unionByName(bonds.select(F.col("other").alias("restaurant_id"), F.col("restaurant_id").alias("other"), "bond"))


def _by_join(known: DataFrame, bonds: DataFrame, delisted: DataFrame, best: int) -> DataFrame:
    own = known.select("user_id", "restaurant_id")
    scores = own.join(bonds, on="restaurant_id").groupBy("user_id", F.col("other").alias("restaurant_id")).agg(
        F.round(F.sum("bond"), 6).alias("score"))
    offered = scores.filter(F.col("score") > 0).join(own, on=["user_id", "restaurant_id"], how="left_anti").join(
        delisted, on="restaurant_id", how="left_anti")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "restaurant_id"))
    return offered.withColumn("position", place).filter(F.col("position") <= best).select(
        "user_id", "position", "restaurant_id", "score")


def _by_matrix(known: DataFrame, bonds: DataFrame, delisted: DataFrame, ids: np.ndarray, best: int) -> DataFrame:
    gone = np.isin(ids, [r[0] for r in delisted.join(known, on="restaurant_id", how="left_semi").distinct().collect()])
    rows = bonds.filter(F.col("restaurant_id") < F.col("other")).toArrow()
    matrix = np.zeros((len(ids), len(ids)))
    matrix[np.searchsorted(ids, rows["restaurant_id"]), np.searchsorted(ids, rows["other"])] = rows["bond"]
    matrix += matrix.T
    shared = known.sparkSession.sparkContext.broadcast((ids, gone, matrix))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, gone, matrix = shared.value
        for batch in batches:
            found = {name: [np.empty(0, kind)] for name, kind in
                     (("user_id", np.int64), ("position", np.int32), ("restaurant_id", np.int64), ("score", np.float64))}
            for user, restaurants in zip(batch["user_id"].to_pylist(), batch["restaurants"], strict=True):
                own = np.searchsorted(ids, restaurants.values.to_numpy())
                score = np.round(matrix[own].sum(axis=0), 6)
                score[own], score[gone] = 0, 0
                offered = np.flatnonzero(score)
                top = offered[np.argsort(-score[offered], kind="stable")[:best]]  # ids are in order, so ties are too
                found["user_id"].append(np.full(len(top), user))
                found["position"].append(np.arange(1, len(top) + 1, dtype=np.int32))
                found["restaurant_id"].append(ids[top])
                found["score"].append(score[top])
            yield pa.RecordBatch.from_pydict({name: np.concatenate(parts) for name, parts in found.items()})

    return known.groupBy("user_id").agg(F.array_sort(F.collect_list("restaurant_id")).alias("restaurants")).mapInArrow(scored, SCORED)


def recommend(known: DataFrame, bonds: DataFrame, delistings: DataFrame, best: int = 10,
              matrix_restaurants: int = MATRIX_RESTAURANTS) -> DataFrame:
    """Each user's ``best`` restaurants that they don't know and that aren't delisted, by the sum of bonds with known ones.

    Equal scores, rounded to six decimals, go by restaurant id. Users without a candidate have no row.
    """
    delisted = delistings.select("restaurant_id").distinct()
    ids = known.select("restaurant_id").distinct().limit(matrix_restaurants + 1).toPandas()["restaurant_id"].to_numpy(np.int64)
    if len(ids) > matrix_restaurants:
        return _by_join(known, bonds, delisted, best)
    return _by_matrix(known, bonds, delisted, np.sort(ids), best)
