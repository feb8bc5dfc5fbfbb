"""Swapping the splits keeps every distance; a split without users leaves it undefined."""

import pytest

from wayline.operators.drift import split_drift

USERS = "userid long, split string, gender string, orders long"


def _drift(spark, rows):
    return {r["feature"]: r for r in split_drift(spark.createDataFrame(rows, USERS)).collect()}


def test_distances(spark):
    rows = [(1, "train", "a", 1), (2, "train", "a", 2), (3, "train", "b", None), (4, "test", "b", 2), (5, "test", None, 9)]
    drift = _drift(spark, rows)
    swapped = _drift(spark, [(u, "test" if s == "train" else "train", *rest) for u, s, *rest in rows])
    assert drift["orders"]["distance"] == pytest.approx(0.5) and drift["gender"]["distance"] == pytest.approx(2 / 3)
    assert (drift["orders"]["train_null"], drift["orders"]["test_mean"]) == (pytest.approx(1 / 3), 5.5)
    assert drift["gender"]["train_mean"] is None
    assert {f: r["distance"] for f, r in swapped.items()} == {f: r["distance"] for f, r in drift.items()}
    assert _drift(spark, rows[:3])["orders"]["distance"] is None
    assert _drift(spark, [])["gender"]["distance"] is None
