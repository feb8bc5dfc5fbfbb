"""Per-person geometry: centres, scales, recoded joints, skeleton remapping, frame transforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .skeleton import INPUT_SIZE, SLOT_TO_PART, STRIDE

VISIBLE, HIDDEN, ABSENT = 1, 0, 2


def recode_visibility(v: Column) -> Column:
    """Annotation visibility 2 -> 1 (visible), 1 -> 0 (hidden), anything else -> 2 (absent)."""
    return F.when(v == 2, F.lit(VISIBLE)).when(v == 1, F.lit(HIDDEN)).otherwise(F.lit(ABSENT))


def joint_at(kp: Column, s: Column | int) -> tuple[Column, Column, Column]:
    """x, y and recoded visibility of slot ``s`` in a flat (x, y, v) * 17 int array."""
    return F.get(kp, s * 3), F.get(kp, s * 3 + 1), recode_visibility(F.get(kp, s * 3 + 2))


def joints_of(kp: Column) -> Column:
    """17 structs (x, y, v) from a flat (x, y, v) * 17 int array, visibility recoded."""
    return F.transform(F.sequence(F.lit(0), F.lit(16)), lambda s: F.struct(
        *[c.alias(name) for c, name in zip(joint_at(kp, s), "xyv")]))


def box_centre(bbox: Column) -> tuple[Column, Column]:
    return F.get(bbox, 0) + F.get(bbox, 2) / 2, F.get(bbox, 1) + F.get(bbox, 3) / 2


def person_geometry(ann: DataFrame) -> DataFrame:
    """Box centre, scale = box height / 368 and the 17 recoded joints of each annotation."""
    cx, cy = box_centre(F.col("bbox"))
    return ann.select("ann_id", "image_id", cx.alias("cx"), cy.alias("cy"),
                      (F.get(F.col("bbox"), 3) / INPUT_SIZE).alias("scale"),
                      joints_of(F.col("keypoints")).alias("joints"))


def remap_parts(kp: Column) -> Column:
    """18 skeleton parts (x, y as doubles, v) from the 17 annotation slots, with the neck the
    midpoint of the shoulders when both are labelled (v < 2), with the lower v."""
    part_to_slot = {p: s for s, p in enumerate(SLOT_TO_PART)}
    (rx, ry, rv), (lx, ly, lv) = joint_at(kp, part_to_slot[2]), joint_at(kp, part_to_slot[5])
    neck = F.when((rv < 2) & (lv < 2), F.struct(((rx + lx) / 2.0).alias("x"), ((ry + ly) / 2.0).alias("y"), F.least(rv, lv).alias("v"))).otherwise(
        F.struct(F.lit(0.0).alias("x"), F.lit(0.0).alias("y"), F.lit(ABSENT).alias("v")))
    parts = []
    for p in range(18):
        if p == 1:
            parts.append(neck)
        else:
            x, y, v = joint_at(kp, part_to_slot[p])
            parts.append(F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"), v.alias("v")))
    return F.array(*parts)


def remap_skeleton(ann: DataFrame) -> DataFrame:
    """Per annotation, the 18-part skeleton."""
    return ann.select("ann_id", remap_parts(F.col("keypoints")).alias("parts"))


def transform_keypoints(ann: DataFrame, frame: int = INPUT_SIZE, crop_scale: float = 0.6) -> DataFrame:
    """Long form (annotation, slot): joints mapped into the training frame without augmentation,
    x' = (x - cx) * 0.6 / scale + frame / 2 (scale = box height / frame)."""
    cx, cy = box_centre(F.col("bbox"))
    scale = F.get(F.col("bbox"), 3) / frame
    k = F.try_divide(F.lit(crop_scale), scale)
    g = ann.select("ann_id", cx.alias("_cx"), cy.alias("_cy"), k.alias("_k"),
                   F.posexplode(joints_of(F.col("keypoints"))).alias("slot", "_j"))
    half = frame / 2.0
    return g.select("ann_id", F.col("slot").cast("int").alias("slot"),
                    ((F.col("_j.x") - F.col("_cx")) * F.col("_k") + half).alias("x"),
                    ((F.col("_j.y") - F.col("_cy")) * F.col("_k") + half).alias("y"),
                    F.col("_j.v").alias("v"))


def scale_pyramid(images: DataFrame, factors=(0.5, 1.0, 1.5, 2.0), box: int = INPUT_SIZE, stride: int = STRIDE) -> DataFrame:
    """Per image and factor: the resized size (ratio = f * 368 / height, halves to even) and
    the right and bottom padding up to a multiple of the stride."""
    f = F.explode(F.array(*[F.lit(float(x)) for x in factors])).alias("factor")
    g = images.select("image_id", "height", "width", f)
    ratio = F.col("factor") * box / F.col("height")
    g = g.select("image_id", "factor", F.bround(F.col("height") * ratio).cast("int").alias("new_h"),
                 F.bround(F.col("width") * ratio).cast("int").alias("new_w"))
    return g.select("*", F.pmod(stride - F.pmod("new_h", F.lit(stride)), F.lit(stride)).alias("pad_down"),
                    F.pmod(stride - F.pmod("new_w", F.lit(stride)), F.lit(stride)).alias("pad_right"))


def grid_size(images: DataFrame, stride: int = STRIDE) -> DataFrame:
    """(image_id, grid_h, grid_w): the map grid of each image, ceil(size / stride)."""
    return images.select("image_id", F.ceil(F.col("height") / stride).cast("int").alias("grid_h"),
                         F.ceil(F.col("width") / stride).cast("int").alias("grid_w"))
