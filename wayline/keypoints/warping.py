"""Sample images and usable-area masks warped into the 368-pixel training frame."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .selection import augmentation_plan
from .skeleton import INPUT_SIZE, STRIDE
from .training_set import MASK_BLOCK, affine_columns

SHARPNESS = -0.75    # of the cubic kernel
OUTSIDE_IMAGE = 127
OUTSIDE_MASK = 255


def cubic_weights(place: np.ndarray) -> np.ndarray:
    """Weights of the four pixels around each ``place`` between the second and the third of them."""
    a, d = SHARPNESS, np.stack([place + 1, place, 1 - place, 2 - place])
    return np.where(d <= 1, ((a + 2) * d - (a + 3)) * d * d + 1, ((a * d - 5 * a) * d + 8 * a) * d - 4 * a)


def sample_cubic(image: np.ndarray, x: np.ndarray, y: np.ndarray, outside: float) -> np.ndarray:
    """Colours of ``image`` (height x width x channels) at the given places, 0 to 255; pixels beyond it are ``outside``."""
    height, width, _ = image.shape
    framed = np.pad(image.astype(np.float64), ((1, 1), (1, 1), (0, 0)), constant_values=outside)
    left, top = np.floor(x).astype(np.int64), np.floor(y).astype(np.int64)
    columns = [np.clip(left + i, -1, width) + 1 for i in (-1, 0, 1, 2)]
    across, down, found = cubic_weights(x - left), cubic_weights(y - top), 0.0
    for i, weight in enumerate(down):
        rows = np.clip(top + i - 1, -1, height) + 1
        found = found + weight[..., None] * sum(w[..., None] * framed[rows, c] for w, c in zip(across, columns))
    return np.clip(np.rint(found), 0, 255)


def frame_pixels(frame: dict) -> tuple[np.ndarray, np.ndarray]:
    """Image coordinates of every pixel of a frame, by its affine parameters."""
    y, x = np.mgrid[:INPUT_SIZE, :INPUT_SIZE] - INPUT_SIZE / 2
    x = -x if frame["_flip"] else x
    cos, sin, k = frame["_cos"], frame["_sin"], frame["_k"]
    return (x * cos - y * sin) / k + frame["_cx"] + frame["dx"], (x * sin + y * cos) / k + frame["_cy"] + frame["dy"]


def warped(frame: dict, image: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A sample's image (368 x 368 x 3, 0 to 255) and its mask (46 x 46, 1 where the area is usable)."""
    x, y = frame_pixels(frame)
    usable = np.full((*image.shape[:2], 1), 255)
    for block in frame["masked_blocks"]:
        usable[block["y"] * MASK_BLOCK:(block["y"] + 1) * MASK_BLOCK, block["x"] * MASK_BLOCK:(block["x"] + 1) * MASK_BLOCK] = 0
    middle = np.arange(INPUT_SIZE // STRIDE) * STRIDE + (STRIDE - 1) / 2
    cell_x, cell_y = np.meshgrid(middle, middle)
    mask = sample_cubic(sample_cubic(usable, x, y, OUTSIDE_MASK), cell_x, cell_y, OUTSIDE_MASK)
    return sample_cubic(image, x, y, OUTSIDE_IMAGE), mask[..., 0] / 255


def warp_images(records: DataFrame, pixels: DataFrame, epoch: int = 0, seed: int = 42) -> DataFrame:
    """Lines ``(key, plane, y, cells)`` of every sample whose image has stored pixels.

    Plane 'image' has 368 lines with B, G and R of each pixel, plane 'mask' 46 lines with the usable
    share of each grid cell. Training samples get the augmentation of ``epoch``; validation samples
    and samples without a scale stay as they are or are left out. ``pixels`` has the lines
    ``(image_id, y, pixels)``; an image and its samples meet in one group, bounded by the image's size.
    """
    plan = augmentation_plan(records.select("ann_id", "split"), epoch, seed).withColumnRenamed("scale", "aug_scale")
    frames = records.join(plan, "ann_id").select("image_id", "key", "masked_blocks", *affine_columns()).filter("_k > 0")

    def warp(samples: pa.Table, lines: pa.Table) -> pa.Table:
        found: dict[str, list] = {"key": [], "plane": [], "y": [], "cells": []}
        if samples.num_rows and lines.num_rows:
            image = np.stack(lines.sort_by("y")["pixels"].to_numpy()).reshape(lines.num_rows, -1, 3)
            for frame in samples.to_pylist():
                for plane, values in zip(("image", "mask"), warped(frame, image)):
                    found["key"] += [frame["key"]] * len(values)
                    found["plane"] += [plane] * len(values)
                    found["y"] += range(len(values))
                    found["cells"] += list(values.reshape(len(values), -1).astype(np.float32))
        return pa.table(found, pa.schema({"key": pa.string(), "plane": pa.string(), "y": pa.int32(), "cells": pa.list_(pa.float32())}))

    distinct = pixels.select("image_id", "y", "pixels").dropDuplicates(["image_id", "y"])
    return frames.groupBy("image_id").cogroup(distinct.groupBy("image_id")).applyInArrow(
        warp, "key string, plane string, y int, cells array<float>")
