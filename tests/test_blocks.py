"""Feature blocks: storing the scope once gives the same rows as computing it inline, the
blocks have their documented widths, and one row per user."""

import pytest
from pyspark.sql import functions as F
from wayline.plans import blocks as B
from wayline.plans import matrices as M
from wayline.sources.tables import read_table

from .compare import rows


def _same(a, b):
    cols = sorted(a.columns)
    assert sorted(b.columns) == cols
    assert rows(a.toPandas(), cols) == rows(b.toPandas(), cols)


def test_sequence_block_stored_equals_inline(spark, sf0001):
    ev = read_table(spark, sf0001, "app_actions")
    stored = B.sequence_block(ev, store=True)
    _same(stored, B.sequence_block(ev, store=False))
    assert len(stored.columns) == 1 + 912
    assert stored.count() == stored.select("userid").distinct().count() == ev.select("userid").distinct().count()


def test_behaviour_block_on_a_derived_scope(spark, sf0001):
    ev = read_table(spark, sf0001, "app_actions")
    scope = ev.filter(F.col("actionType") >= 2)
    stored = B.behaviour_block(scope, "x_", store=True)
    _same(stored, B.behaviour_block(scope, "x_", store=False))
    assert len(stored.columns) == 1 + 86


def _long(df, columns):
    """{(userid, name): value} of a long result; ``columns`` gives the block's name for a row and value column."""
    return {(r["userid"], name): r[value] for r in df.collect() for name, value in columns(r)}


def test_matrices_hold_their_own_columns(spark, sf0001):
    t = {name: read_table(spark, sf0001, name) for name in ("user_spine", "user_profiles", "app_actions", "trip_orders", "order_reviews")}
    orders = t["trip_orders"].toPandas()
    recent = orders[(orders.orderType == 0) & (orders.orderTime >= orders.orderTime.max() - 30 * 86400)].groupby("userid").size()
    basic = M.basic_matrix(t).toPandas().set_index("userid")["order_type_0_last_30_days"].dropna()
    assert len(basic) and basic.to_dict() == {u: n for u, n in recent.items() if u in basic.index}

    extended = M.extended_matrix(t)
    assert not [c for c in extended.columns if "duration" in c or c.startswith("episode_")]
    assert not [c for c in extended.columns if c.startswith(("less_day_type_6_first_time", "predict_order_type_6_first_time"))]
    assert len([c for c in extended.columns if c.startswith("cross_")]) == 54
    ev = t["app_actions"].toPandas()
    last = ev.groupby(["userid", "actionType"]).actionTime.max().unstack()
    by_hand = 5 * (last[6] - last[5]) + 6 * (last[7] - last[6])
    name = "cross_5x_type_6_last_time_diff_1__add__6x_type_7_last_time_diff_1"
    for matrix in (extended, M.crossed_columns(t)):
        found = matrix.select("userid", name).toPandas().set_index("userid")[name]
        assert found.notna().any() and found.dropna().to_dict() == by_hand.reindex(found.index).dropna().to_dict()


def test_a_table_is_scanned_without_a_copy(spark, monkeypatch):
    log = spark.range(60).selectExpr("id % 7 userid", "cast(1 + id % 9 as int) actionType", "id actionTime", "id seq")  # made up
    saved = []
    monkeypatch.setattr(B, "save_block", lambda df, path: saved.append(df.columns) or df)
    B.behaviour_block(log, derived=False)
    assert saved == [["userid", "actionType", "actionTime", "latest_marker", "episode", "time_gap", "type_gap"]]


def test_blocks_are_joined_without_the_driver(spark):
    users = spark.range(50).withColumnRenamed("id", "userid")
    plan = B.join_blocks(users, [users.withColumn("n", F.lit(1))])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_newest_features_are_made_after_the_joins(spark, sf0001):
    t = {name: read_table(spark, sf0001, name) for name in ("user_spine", "user_profiles", "app_actions", "trip_orders", "order_reviews")}
    plan = M.crossed_columns(t)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("SortMergeJoin") and plan.count("MapIn") == 1


def test_basic_matrix_aggregates_no_block_in_its_last_tasks(spark, sf0001):
    t = {name: read_table(spark, sf0001, name) for name in ("user_spine", "user_profiles", "app_actions", "trip_orders", "order_reviews")}
    plan = M.basic_matrix(t)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Aggregate" not in plan and "Window" not in plan
