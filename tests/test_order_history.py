"""Rows known before an order do not change with what comes later; review terms keep odd text apart."""

import pytest
from pyspark.sql import functions as F

from wayline.operators.order_history import order_training_rows
from wayline.operators.review_terms import review_terms

DAY = 86400
ACTIONS = "userid long, actionType int, actionTime long, seq long"
ORDERS = "userid long, orderid long, orderTime long, orderType int, city string, country string, continent string"
REVIEWS = "userid long, orderid long, rating double, tags string, commentsKeyWords string"


def test_only_the_past_counts(spark):
    t = 100 * DAY
    actions = [(1, 3, t - DAY, 0), (1, 5, t - DAY - 1, 1), (1, 7, t - 10, 2), (1, 8, t - 10, 3)]
    later = [(1, 9, t, 4), (1, 9, t + 5, 5)]
    orders = [(1, 10, t - 50, 1, None, None, None), (1, 11, t, 0, None, None, None), (1, 12, t, 1, None, None, None)]
    reviews = [(1, 10, 4.0, None, None), (1, 11, 1.0, None, None)]

    def known(rows):
        made = order_training_rows(spark.createDataFrame(rows, ACTIONS), spark.createDataFrame(orders + orders[:1], ORDERS),
                                   spark.createDataFrame(reviews, REVIEWS))
        return {r["orderid"]: r.asDict() for r in made.collect()}

    first = known(actions)
    assert first == known(actions + later)
    assert first[11] == {"orderid": 11, "userid": 1, "orderTime": t, "orderType": 0, "prior_orders": 1, "prior_premium": 1,
                         "order_gap": 50, "mean_rating": 4.0, "actions_1d": 3, "actions_8d": 4, "actions_30d": 4, "actions_90d": 4,
                         "last_type": 8, "action_gap": 10}
    assert first[12]["prior_orders"] == 1 and first[10]["order_gap"] is None and first[10]["mean_rating"] is None


def test_terms_of_odd_reviews(spark):
    # Review texts made up for this test.
    reviews = [(1, 1, 5.0, "clean| clean |", "['a, b', \"it's [ok]\", 'a, b']"), (1, 1, 5.0, "clean| clean |", "['a, b', \"it's [ok]\", 'a, b']"),
               (2, 2, None, "　clean　||late", "[]"), (3, 3, 2.0, None, "['open"), (4, 4, 2.0, "", None)]
    orders = [(1, 1, 0, 1, None, None, None), (3, 3, 0, 0, None, None, None)]
    terms, quarantine = review_terms(spark.createDataFrame(reviews, REVIEWS), spark.createDataFrame(orders, ORDERS))
    found = {(r["source"], r["term"]): (r["reviews"], r["mean_rating"], r["rating_lift"], r["premium_share"]) for r in terms.collect()}
    assert found == {("tag", "clean"): (2, 5.0, pytest.approx(2.0), 1.0), ("tag", "late"): (1, None, None, None),
                     ("keyword", "a, b"): (1, 5.0, pytest.approx(2.0), 1.0), ("keyword", "it's [ok]"): (1, 5.0, pytest.approx(2.0), 1.0)}
    assert [r["orderid"] for r in quarantine.select(F.col("orderid")).collect()] == [3]
