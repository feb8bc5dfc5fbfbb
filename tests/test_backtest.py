"""The purchase backtest: what it may know, what it asks, and how well it answers."""

import os

import pytest
from pyspark.sql import functions as F

from wayline.plans.backtest import DAY, PERIOD, as_of_cutoffs, backtest, by_period

TABLES = ("user_profiles", "app_actions", "trip_orders", "order_reviews")


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).cache() for name in TABLES}


def test_scores_depend_on_the_past_only(spark, tables):
    found = backtest(*tables.values())
    scores = {r.userid: (r.bought, r.probability) for r in found.scores.collect()}
    past = {name: tables[name].filter(F.col(time) <= found.cutoff) for name, time in (("app_actions", "actionTime"), ("trip_orders", "orderTime"))}
    users = {r.userid for t in past.values() for r in t.select("userid").distinct().collect()}
    later = tables["trip_orders"].filter(F.col("orderTime") > found.cutoff)
    buyers = {r.userid for r in later.filter("orderType = 1").select("userid").distinct().collect()}
    assert set(scores) == users and all(bought == (user in buyers) for user, (bought, _) in scores.items())
    assert found.auc >= 0.62

    # Made-up future: nobody acts, and the other kind of order is bought
    changed = past["trip_orders"].union(later.withColumn("orderType", 1 - F.col("orderType")))
    again = backtest(tables["user_profiles"], past["app_actions"], changed, tables["order_reviews"])
    assert again.cutoff == found.cutoff
    assert all(abs(r.probability - scores[r.userid][1]) < 1e-5 for r in again.scores.collect())


def test_periods_end_at_their_cutoff(spark):
    cutoff = 100 * PERIOD
    actions = spark.createDataFrame([(1, 5, cutoff, 1), (1, 5, cutoff + 1, 2), (1, 2, cutoff - PERIOD, 3), (2, 2, cutoff + DAY, 4)],
                                    "userid long, actionType int, actionTime long, seq long")
    orders = spark.createDataFrame([(1, 1, cutoff - 1, 0), (1, 2, cutoff + 3 * PERIOD, 1)], "userid long, orderid long, orderTime long, orderType int")
    reviews = spark.createDataFrame([(1, 1, 4.0)], "userid long, orderid long, rating double")
    rows = {(r.userid, r.back): r for r in as_of_cutoffs(by_period(actions, orders, reviews, cutoff), cutoff, (0, 1)).collect()}
    assert set(rows) == {(1, 0), (1, 1)}
    now, before = rows[1, 0], rows[1, 1]
    one = pytest.approx(0.6931, abs=1e-4)  # log(1 + 1)
    assert (now.actions_5_all, now.actions_2_1, now.actions_2_3, now.orders_1, now.mean_rating, now.bought) == (one, 0, one, one, 4.0, 1)
    assert (before.actions_5_all, before.actions_2_1, before.orders_all, before.mean_rating, before.bought) == (0, one, 0, 0, 0)
    assert now.since_action == 1.0 and before.since_order == 0


def test_without_orders_nobody_is_scored(spark, tables):
    empty = [tables[name].limit(0) for name in TABLES[1:]]
    assert backtest(tables["user_profiles"], *empty).scores.count() == 0
