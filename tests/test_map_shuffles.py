"""Decoding a model's maps moves each cell once, and neither pairs of peaks nor points along limbs."""

import re

import numpy as np
import pytest

from wayline.keypoints import decode, maps

CELLS = "image_id long, channel int, y int, x int, value float"
IMAGES = "image_id long, file_name string, height int, width int, source string"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_limbs_are_scored_without_exploding_their_points(spark):
    images = spark.createDataFrame([(1, "a.jpg", 160, 160, "val")], IMAGES)
    field = [(1, 12, 4, x, 1.0) for x in range(2, 13)] + [(1, 12, 4, 5, 0.5)]  # limb 6 runs from part 1 to part 2
    peaks = spark.createDataFrame([(1, 1, 4, 2, 0.9, 0), (1, 2, 4, 8, 0.8, 1), (1, 2, 15, 2, 0.7, 2)],
                                  "image_id long, part int, y int, x int, score double, peak_id int")
    scored = decode.score_limbs(peaks, spark.createDataFrame(field, CELLS), images)
    assert [tuple(r)[:5] for r in scored.collect()] == [(1, 6, 0, 0, 1)]
    assert scored.first()["score"] == pytest.approx(1.0) and scored.first()["total"] == pytest.approx(2.7)
    assert not re.search(r"\b(Generate|Explode)\b", plan_of(scored))


def test_strict_peaks_send_no_cell_to_its_neighbours(spark):
    images = spark.createDataFrame([(1, "a.jpg", 80, 80, "val")], IMAGES)
    cells = [(1, 40, 3, 3, 0.5), (1, 40, 3, 4, 0.4), (1, 40, 3, 3, 0.6), (1, 40, 0, 9, 0.2), (1, 40, 7, 7, 0.3),
             (1, 40, 7, 8, 0.3), (1, 40, 9, 0, 0.05), (1, 41, 3, 4, 0.4), (1, 41, 3, 10, 0.9), (1, 12, 1, 1, 0.9)]
    found = maps.find_strict_peaks(spark.createDataFrame(cells, CELLS), images)
    assert {(r["part"], r["y"], r["x"], round(r["score"], 4)) for r in found.collect()} == {
        (2, 3, 3, 0.6), (2, 0, 9, 0.2), (3, 3, 4, 0.4)}
    assert not re.search(r"\b(Generate|Explode)\b", plan_of(found))


@pytest.fixture
def sorted_joins(spark):
    """No broadcast joins, as with tables of many images."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffle_keys(df) -> set[str]:
    found = re.findall(r"hashpartitioning\((.*?), \d+\)", plan_of(df))
    return {re.sub(r"#\d+L?", "", keys) for keys in found}


def test_smoothing_takes_all_planes_of_an_image_at_once(spark, sorted_joins):
    images = spark.createDataFrame([(1, "a.jpg", 240, 160, "val")], IMAGES)
    cells = [(1, 38, 4, 4, 1.0), (1, 39, 20, 10, 1.0)]
    smooth = maps.smooth_maps(spark.createDataFrame(cells, CELLS), images)
    planes = np.zeros((2, 30, 20))
    planes[0, 4, 4] = planes[1, 20, 10] = 1
    got = {(r["channel"], r["y"], r["x"]): r["value"] for r in smooth.collect()}
    expected = np.stack([maps.smooth_plane(plane) for plane in planes])
    assert got == pytest.approx({(38 + c, y, x): expected[c, y, x] for c, y, x in np.argwhere(expected >= maps.KEEP).tolist()})
    assert shuffle_keys(smooth) == {"image_id"}


def test_peaks_of_smoothed_planes_keep_their_raw_score(spark, sorted_joins):
    images = spark.createDataFrame([(1, "a.jpg", 240, 240, "val")], IMAGES)
    block = [(1, c, y + dy, x + dx, 0.9 if (dy, dx) == (0, 0) else 0.8)
             for c, y, x in ((38, 8, 8), (40, 15, 20)) for dy in range(-4, 5) for dx in range(-4, 5)]
    peaks = maps.find_peaks(spark.createDataFrame(block, CELLS), images)
    assert [(r["part"], r["y"], r["x"], round(r["score"], 4), r["peak_id"]) for r in peaks.orderBy("peak_id").collect()] == [
        (0, 8, 8, 0.9, 0), (2, 15, 20, 0.9, 1)]
    assert shuffle_keys(peaks) == {"image_id"}
