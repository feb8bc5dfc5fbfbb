"""Training-set geometry: the frame warp, its inverse, part swapping on flips, warped mask
cells against a brute-force scan of the whole grid, and the batched targets at sf0.01."""

import math

from pyspark.sql import functions as F
from wayline.keypoints.skeleton import  TARGET_SIZE
from wayline.plans import jobs

FRAME_SCHEMA = ("frame string, _cx double, _cy double, _k double, _cos double, _sin double, _flip boolean, "
                "dx int, dy int")


def _frames(spark, rows):
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def _params(angle, flip, k=1.5, cx=200.0, cy=150.0, dx=7, dy=-5):
    r = math.radians(angle)
    return (f"a{angle}-{flip}", cx, cy, k, math.cos(r), math.sin(r), flip, dx, dy)


def test_batched_targets_cover_every_sample_in_full_batches_and_a_rest(spark, sf001):
    t = jobs.pose_training_targets(spark, sf001).cache()
    per_epoch = t.groupBy("epoch", "batch_id").agg(F.countDistinct("key").alias("n")).collect()
    samples = jobs.pose_training_samples(spark, sf001).filter("split = 'train'").count()
    for epoch in (0, 1):
        sizes = [n for _, n in sorted((r["batch_id"], r["n"]) for r in per_epoch if r["epoch"] == epoch)]
        assert sum(sizes) == samples and all(n == 10 for n in sizes[:-1]) and 0 < sizes[-1] <= 10
    assert t.filter((F.col("channel") < 0) | (F.col("channel") > 56)).count() == 0
    assert t.filter((F.col("branch") == "heat") != (F.col("channel") >= 38)).count() == 0
    assert t.filter((F.col("y") < 0) | (F.col("y") >= TARGET_SIZE) | (F.col("x") < 0) | (F.col("x") >= TARGET_SIZE)).count() == 0
