"""The chunked ordered scan (used for users holding a large share of the log) gives the same
state as the plain per-user scan, across chunk boundaries, tied times and exact copies."""

import random

from pyspark.sql import functions as F

from wayline.functions.ordered import ACTIONS, CountBefore, Lag, LastNonNull, prefix_scan
from wayline.operators.actions import steps_since_type
from wayline.operators.sequences import gap_stats_since_type
from wayline.plans.blocks import scanned_scope

from .compare import rows


def _made_up_log(spark):
    # Made-up log: user 1 is hot (most rows), users 2-4 are small; times repeat within a
    # second and some rows are exact copies with a new seq.
    rnd = random.Random(7)
    out, seq = [], 0
    for user, n in ((1, 400), (2, 5), (3, 1), (4, 30)):
        t = 1000
        for _ in range(n):
            t += rnd.choice([0, 0, 1, 3, 7, 15, 40])
            typ = rnd.randint(1, 9)
            for _ in range(2 if rnd.random() < 0.1 else 1):
                seq += 1
                out.append((user, typ, t, seq))
    rnd.shuffle(out)
    return spark.createDataFrame(out, "userid bigint, actionType int, actionTime bigint, seq bigint")


def _steps():
    t = F.col("actionType")
    return [Lag("prev_time", F.col("actionTime")), Lag("prev_type", t),
            LastNonNull("last_marker", F.when(t.isin(5, 6), t)),
            CountBefore("sixes", (t == 6).cast("int"), total=True)]


def test_chunked_scan_equals_plain_scan(spark):
    ev = _made_up_log(spark)
    chunked = prefix_scan(ev, _steps(), ACTIONS, chunk=10, share=1)        # every user chunked
    plain = prefix_scan(ev, _steps(), ACTIONS, chunk=10, share=10 ** 9)    # no user chunked
    cols = sorted(chunked.columns)
    assert rows(chunked.toPandas(), cols) == rows(plain.toPandas(), cols)
    assert chunked.count() == ev.count()


def test_plain_scan_matches_a_python_scan(spark):
    ev = _made_up_log(spark)
    got = {r["seq"]: r for r in prefix_scan(ev, _steps(), ACTIONS, chunk=10, share=1).collect()}
    by_user = {}
    for r in sorted(ev.collect(), key=lambda r: (r["userid"], r["actionTime"], r["seq"])):
        by_user.setdefault(r["userid"], []).append(r)
    for events in by_user.values():
        total = sum(1 for e in events if e["actionType"] == 6)
        prev, marker, sixes = None, None, 0
        for e in events:
            g = got[e["seq"]]
            assert g["prev_time"] == (prev["actionTime"] if prev else None)
            assert g["prev_type"] == (prev["actionType"] if prev else None)
            assert g["last_marker"] == marker and g["sixes"] == sixes and g["sixes_total"] == total
            if e["actionType"] in (5, 6):
                marker = e["actionType"]
            sixes += e["actionType"] == 6
            prev = e


def _by_user(ev):
    users = {}
    for r in sorted(ev.collect(), key=lambda r: (r["userid"], r["actionTime"], r["seq"])):
        users.setdefault(r["userid"], []).append(r)
    return users


def test_events_since_a_type_match_a_python_scan(spark):
    ev = _made_up_log(spark)  # user 1 holds most rows, so their events are joined in parts
    steps = {(r["userid"], r["actionType"]): r["steps"] for r in steps_since_type(ev).collect()}
    gaps = {(r["userid"], r["actionType"]): (r["gap_min"], r["gap_max"]) for r in gap_stats_since_type(ev).collect()}
    for user, events in _by_user(ev).items():
        for kind in range(1, 10):
            places = [i for i, e in enumerate(events) if e["actionType"] == kind]
            assert steps.get((user, kind)) == (len(events) - 1 - places[-1] if places else None)
            if places:
                times = [e["actionTime"] for e in events[places[-1] + 1:]]
                between = [b - a for a, b in zip(times, times[1:])]
                assert gaps[user, kind] == ((min(between), max(between)) if between else (None, None))


def test_a_log_is_shuffled_once_for_its_order_and_its_episodes(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Made-up log of many small users, none of whom is hot.
        log = spark.range(6000).selectExpr("id % 3000 userid", "cast(5 + id % 2 as int) actionType", "id actionTime", "id seq")
        plan = scanned_scope(log, "test", store=False)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1
