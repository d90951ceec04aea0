"""Bonds and recommendations worked out by hand, and both ways to add up scores. All rows are made up for the tests."""

from __future__ import annotations

import math
import random

from plateflow.operators import recommendations as r


def test_bonds_and_recommendations_by_hand(spark):
    events = spark.createDataFrame(
        [(1, "view_menu", 10), (1, "view_menu", 10), (1, "view_menu", 20), (2, "view_menu", 10), (2, "add_to_cart", 30), (2, "view_menu", None),
         (3, "view_menu", 10), (3, "view_menu", 20), (4, "view_menu", 40)], "user_id long, event_type string, restaurant_id long")
    orders = spark.createDataFrame([(3, 30, 1), (4, 20, 0), (5, None, 1)], "user_id long, restaurant_id long, success int")
    known = r.known_restaurants(events, orders)
    assert sorted(map(tuple, known.collect())) == [(1, 10, 2), (1, 20, 2), (2, 10, 1), (3, 10, 3), (3, 20, 3), (3, 30, 3), (4, 40, 1)]
    bonds = {(x.restaurant_id, x.other): round(x.bond, 9) for x in r.restaurant_bonds(known).collect()}
    half = {(10, 20): 1.5 / math.sqrt(6), (10, 30): 0.5 / math.sqrt(3), (20, 30): 0.5 / math.sqrt(2)}
    assert bonds == {k: round(v, 9) for (a, b), v in half.items() for k in ((a, b), (b, a))}
    gone = spark.createDataFrame([(20,), (20,), (99,)], "restaurant_id long")
    for matrix in (3, 4):  # joined, and as a matrix
        found = r.recommend(known, r.restaurant_bonds(known), gone, matrix_restaurants=matrix).collect()
        # User 1 knows the delisted restaurant 20, which counts; it isn't offered to user 2.
        assert sorted(map(tuple, found)) == [(1, 1, 30, round(half[10, 30] + half[20, 30], 6)), (2, 1, 30, round(half[10, 30], 6))]


def test_matrix_and_join_agree(spark):
    chance = random.Random(3)
    pairs = {(u, chance.randrange(60) ** 2) for u in range(150) for _ in range(chance.randrange(1, 9))} | {(999, i ** 2) for i in range(55)}
    events = spark.createDataFrame([(u, "view_menu", x) for u, x in pairs], "user_id long, event_type string, restaurant_id long")
    known = r.known_restaurants(events, spark.createDataFrame([], "user_id long, restaurant_id long, success int")).cache()
    bonds, none = r.restaurant_bonds(known).cache(), spark.createDataFrame([], "restaurant_id long")
    joined, matrix = (sorted(map(tuple, r.recommend(known, bonds, none, matrix_restaurants=n).collect())) for n in (10, 100))
    assert len(joined) > 1000 and joined == matrix
    empty = known.limit(0)
    assert r.recommend(empty, r.restaurant_bonds(empty), none).count() == 0
