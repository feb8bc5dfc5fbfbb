"""Keypoint evaluation: object keypoint similarity and the AP / AR summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_index
from .matching import box_similarity, joint_area, match_by_range
from .skeleton import OKS_SIGMAS

THRESHOLDS = tuple(round(0.5 + 0.05 * i, 2) for i in range(10))
AREA_RANGES = (("all", 0.0, 1e10), ("medium", 32.0 ** 2, 96.0 ** 2), ("large", 96.0 ** 2, 1e10))


def ranked_detections(det: DataFrame) -> DataFrame:
    """Detections without exact copies, numbered per image by descending score
    (ties by keypoints compared as arrays)."""
    d = det.dropDuplicates()
    w = Window.partitionBy("image_id").orderBy(F.col("score").desc(), F.col("keypoints"))
    return d.withColumn("det_rank", F.row_number().over(w).cast("int"))


def scorable_truths(ann: DataFrame) -> DataFrame:
    """Ground-truth persons that can be matched: not crowd, at least one keypoint."""
    return ann.filter((F.col("iscrowd") == 0) & (F.col("num_keypoints") > 0))


def _oks(det_kp: Column, gt_kp: Column, area: Column) -> Column:
    sig = F.array(*[F.lit(s) for s in OKS_SIGMAS])
    def term(i):
        d2 = (F.get(det_kp, i * 3) - F.get(gt_kp, i * 3)) ** 2 + (F.get(det_kp, i * 3 + 1) - F.get(gt_kp, i * 3 + 1)) ** 2
        # A truth of area 0 takes the limit of the kernel: 1 on the joint, 0 elsewhere.
        k = F.when(area > 0, F.exp(-d2 / (2 * area * (2 * F.get(sig, i)) ** 2))).otherwise(
            F.when(d2 == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        return F.when(F.get(gt_kp, i * 3 + 2) > 0, k)
    terms = F.transform(F.sequence(F.lit(0), F.lit(16)), term)
    labelled = F.filter(terms, lambda t: t.isNotNull())
    return F.aggregate(labelled, F.lit(0.0), lambda a, t: a + t) / F.size(labelled)


def keypoint_similarity(det: DataFrame, ann: DataFrame) -> DataFrame:
    """OKS of every (deduplicated, ranked) detection against every scorable truth of its image."""
    d = ranked_detections(det).select("image_id", "det_rank", F.col("keypoints").alias("_dk"))
    g = scorable_truths(ann).select("image_id", "ann_id", F.col("keypoints").alias("_gk"), "area")
    return d.join(g, "image_id").select("image_id", "det_rank", "ann_id",
                                        _oks(F.col("_dk"), F.col("_gk"), F.col("area")).alias("oks"))


def _ranges(ranges) -> Column:
    return F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"))
                     for n, lo, hi in ranges])


def _in_range(area: Column) -> Column:
    return area.between(F.col("rg.lo"), F.col("rg.hi"))


def match_detections_by_range(det: DataFrame, ann: DataFrame, ranges=AREA_RANGES, most: int | None = None) -> DataFrame:
    """Greedy matching per image, area range and OKS threshold: detections in score order (all, or an
    image's ``most`` best) take the free truth with the highest OKS at or above the threshold.

    Detections matched to an ignored truth, or to none while lying outside the range, do not count.
    Returns (range, threshold, image_id, det_rank, score, tp) for those that do.
    """
    top = ranked_detections(det)
    if most is not None:
        top = top.filter(F.col("det_rank") <= most)
    crowd, labelled = F.col("iscrowd") == 1, F.col("num_keypoints") > 0
    truths = ann.select("image_id", "ann_id", "area", "bbox", F.col("keypoints").alias("_gk"), crowd.alias("crowd"),
                        labelled.alias("_labelled"))
    oks = F.when(F.col("_labelled"), _oks(F.col("keypoints"), F.col("_gk"), F.col("area"))).otherwise(
        box_similarity(F.col("keypoints"), F.col("bbox"), F.col("area")))
    candidates = top.join(truths, "image_id").select("image_id", "det_rank", F.struct(
        oks.alias("oks"), "ann_id", "area", (F.col("crowd") | ~F.col("_labelled")).alias("skipped"), "crowd").alias("c"))
    found = top.select("image_id", "det_rank", "score", joint_area(F.col("keypoints")).alias("det_area"))
    return match_by_range(found, candidates, _ranges(ranges), THRESHOLDS)


def match_detections(det: DataFrame, ann: DataFrame, lo: float = 0.0, hi: float = 1e10) -> DataFrame:
    """The matching for one area range from lo to hi: (threshold, image_id, det_rank, score, tp)."""
    return match_detections_by_range(det, ann, (("range", lo, hi),)).drop("range")


def keypoint_ap(det: DataFrame, ann: DataFrame, ranges=AREA_RANGES) -> DataFrame:
    """COCO-style keypoint AP and AR: for each area range and threshold, precision
    interpolated at 101 recall points; AP averages over thresholds, AP50 / AP75 pick one.
    All ranges and thresholds are evaluated in one pass, as groups. Returns rows
    (metric, value): AP, AP50, AP75, AR, AR50, AR75 for the range 'all', AP_name and
    AR_name for the others."""
    spark = det.sparkSession
    keys = ["range", "threshold"]
    truths = scorable_truths(ann).select("area", F.explode(_ranges(ranges)).alias("rg")).filter(_in_range(F.col("area")))
    # One row per area range, so the join below is bounded by the range list.
    n_truth = truths.groupBy(F.col("rg.name").alias("range")).agg(F.count(F.lit(1)).alias("_npos"))
    m = match_detections_by_range(det, ann, ranges).withColumn("_neg", -F.col("score"))
    m = global_index(m, ["_neg", "image_id", "det_rank"], "_i", groups=keys)
    # Interpolated precision only peaks at true positives, so precision and recall are
    # needed at those rows alone: a true positive's rank among all counted detections
    # and its rank among the true positives give both, with no running window.
    tp_rows = global_index(m.filter("tp"), ["_neg", "image_id", "det_rank"], "_ti", groups=keys)
    tp_rows = tp_rows.join(F.broadcast(n_truth), "range", "left")
    prec = (F.col("_ti") + 1) / (F.col("_i") + 1)
    rec = F.try_divide((F.col("_ti") + 1).cast("double"), F.col("_npos").cast("double"))
    pr = tp_rows.select(*keys, prec.alias("p"), rec.alias("r"))
    bucket = pr.select(*keys, "p", "r", F.floor(F.col("r") * 100 + 1e-9).cast("int").alias("k"))
    best = bucket.groupBy(*keys, "k").agg(F.max("p").alias("p"))
    grid = spark.range(0, 101).select(
        F.col("id").cast("int").alias("k"),
        F.explode(F.array(*[F.lit(n) for n, _, _ in ranges])).alias("range")).select(
        "k", "range", F.explode(F.array(*[F.lit(float(t)) for t in THRESHOLDS])).alias("threshold"))
    suffix = Window.partitionBy(*keys).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    interp = grid.join(best, [*keys, "k"], "left").withColumn("ip", F.coalesce(F.max("p").over(suffix), F.lit(0.0)))
    ap_t = interp.groupBy(*keys).agg(F.avg("ip").alias("ap"))
    ar_t = pr.groupBy(*keys).agg(F.max("r").alias("ar"))
    both = grid.select(*keys).distinct().join(ap_t.join(ar_t, keys, "full_outer"), keys, "left").fillna(0.0, ["ap", "ar"])
    summary = both.groupBy("range").agg(F.avg("ap").alias("AP"), F.avg("ar").alias("AR"),
                                        F.max(F.when(F.col("threshold") == 0.5, F.col("ap"))).alias("AP50"),
                                        F.max(F.when(F.col("threshold") == 0.75, F.col("ap"))).alias("AP75"),
                                        F.max(F.when(F.col("threshold") == 0.5, F.col("ar"))).alias("AR50"),
                                        F.max(F.when(F.col("threshold") == 0.75, F.col("ar"))).alias("AR75"))
    is_all = F.col("range") == "all"
    rows = []
    for name in ("AP", "AP50", "AP75", "AR", "AR50", "AR75"):
        label = F.when(is_all, F.lit(name)).otherwise(F.concat(F.lit(name + "_"), F.col("range")))
        keep = is_all | F.lit(name in ("AP", "AR"))
        rows.append(F.struct(label.alias("metric"), F.col(name).alias("value"), keep.alias("keep")))
    return summary.select(F.inline(F.array(*rows))).filter("keep").drop("keep")
