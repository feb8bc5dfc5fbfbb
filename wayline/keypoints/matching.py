"""Matching detected people with annotated ones, some of which are only there to be ignored.

Crowds, people without labelled joints and people whose area lies outside the range in question are
ignored truths: a detection on one is neither right nor wrong. So are unmatched detections outside the
range. Every range and similarity threshold is matched on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .skeleton import OKS_SIGMAS

CANDIDATE = "struct<oks:double,ann_id:bigint,area:double,skipped:boolean,crowd:boolean>"


def box_similarity(joints: Column, box: Column, area: Column) -> Column:
    """Similarity of a detection to a truth without labelled joints: how far its joints lie outside of the
    truth's box, widened by its own size on every side."""
    def beyond(value: Column, start: Column, size: Column) -> Column:
        return F.greatest(F.lit(0.0), start - size - value, value - start - 2 * size)

    sigmas = F.array(*map(F.lit, OKS_SIGMAS))

    def term(i: Column) -> Column:
        far = (beyond(F.get(joints, i * 3), F.get(box, 0), F.get(box, 2)) ** 2
               + beyond(F.get(joints, i * 3 + 1), F.get(box, 1), F.get(box, 3)) ** 2)
        return F.when(far == 0, 1.0).when(area > 0, F.exp(-far / (2 * area * (2 * F.get(sigmas, i)) ** 2))).otherwise(0.0)

    terms = F.transform(F.sequence(F.lit(0), F.lit(len(OKS_SIGMAS) - 1)), term)
    return F.aggregate(terms, F.lit(0.0), lambda total, t: total + t) / len(OKS_SIGMAS)


def joint_area(joints: Column) -> Column:
    """Area of the box around all joints of a detection; missing ones count as listed."""
    def side(first: int) -> Column:
        values = F.transform(F.sequence(F.lit(0), F.lit(len(OKS_SIGMAS) - 1)), lambda i: F.get(joints, i * 3 + first))
        return (F.array_max(values) - F.array_min(values)).cast("double")

    return side(0) * side(1)


def outside(area: Column, span: Column) -> Column:
    return (area < span["lo"]) | (area > span["hi"])


def match_by_range(detections: DataFrame, candidates: DataFrame, ranges: Column, thresholds: tuple[float, ...]) -> DataFrame:
    """``(range, threshold, image_id, det_rank, score, tp)`` of the detections that count.

    ``detections`` has ``(image_id, det_rank, score, det_area)``, ``candidates`` the truths of each
    detection's image, ``(image_id, det_rank, c)`` with ``c`` a ``CANDIDATE``. In the order of their rank
    detections take the most similar free truth that reaches the threshold, an ignored one only if no
    other does. Crowds can be taken again. One image's people are matched in one fold.
    """
    listed = candidates.groupBy("image_id", "det_rank").agg(F.collect_list("c").alias("cands"))
    none = F.array().cast(f"array<{CANDIDATE}>")
    rows = detections.join(listed, ["image_id", "det_rank"], "left").withColumn("cands", F.coalesce("cands", none))
    images = rows.groupBy("image_id").agg(F.array_sort(F.collect_list(F.struct("det_rank", "score", "det_area", "cands"))).alias("ds"))
    asked = (images.withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds))))
             .withColumn("rg", F.explode(ranges)))
    span = F.col("rg")

    def ignored(truth: Column) -> Column:
        return truth["skipped"] | outside(truth["area"], span)

    def take(done: Column, d: Column) -> Column:
        taken = F.filter(F.transform(done, lambda m: m["ann_id"]), lambda i: i.isNotNull())
        free = F.filter(d["cands"], lambda c: (c["oks"] >= F.col("threshold")) & (c["crowd"] | ~F.array_contains(taken, c["ann_id"])))
        best = F.coalesce(F.array_max(F.filter(free, lambda c: ~ignored(c))), F.array_max(free))
        left_out = F.when(best.isNull(), outside(d["det_area"], span)).otherwise(ignored(best))
        return F.concat(done, F.array(F.struct(d["det_rank"].alias("det_rank"), d["score"].alias("score"),
                                               best["ann_id"].alias("ann_id"), left_out.alias("left_out"))))

    start = F.array().cast("array<struct<det_rank:int,score:double,ann_id:bigint,left_out:boolean>>")
    matched = asked.select(F.col("rg.name").alias("range"), "threshold", "image_id", F.explode(F.aggregate("ds", start, take)).alias("m"))
    return matched.filter("NOT m.left_out").select("range", "threshold", "image_id", "m.det_rank", "m.score",
                                                   F.col("m.ann_id").isNotNull().alias("tp"))
