"""Pose-model output maps: dense smoothing, joint peaks and strict peaks.

Maps arrive as sparse cells (image_id, channel, y, x, value). Smoothing and the tests of
neighbours need whole planes, so they run per image with ``applyInPandas``, on all of its
part planes together: each has at most ceil(h / 8) x ceil(w / 8) cells (80 x 80 for a
640-pixel image), so a group is bounded by the image size, never by the data size, and
the groups spread over the cluster.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .geometry import grid_size
from .skeleton import HEAT_CHANNEL_BASE

# The per-plane functions travel to the Python workers by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGMA = 3.0
RADIUS = 12
PEAK_THRESHOLD = 0.1
KEEP = 1e-6


def gaussian_kernel(sigma: float = SIGMA, radius: int = RADIUS) -> np.ndarray:
    k = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return k / k.sum()


def _reflect_index(n: int, radius: int) -> np.ndarray:
    """Source index of each padded position for 'reflect' edges (the edge cell repeated)."""
    idx = np.arange(-radius, n + radius)
    period = 2 * n
    idx = np.mod(idx, period)
    return np.where(idx < n, idx, period - 1 - idx)


def smooth_plane(plane: np.ndarray, sigma: float = SIGMA, radius: int = RADIUS) -> np.ndarray:
    """Separable Gaussian (normalised weights, truncated at ``radius``) with reflected edges, over the
    last two axes: a plane, or a stack of planes of one size."""
    k = gaussian_kernel(sigma, radius)
    out = plane.astype(np.float64)
    for axis in (-2, -1):
        n = out.shape[axis]
        padded = np.take(out, _reflect_index(n, radius), axis=axis)
        acc, term = np.zeros_like(out), np.empty_like(out)
        for i, w in enumerate(k):
            acc += np.multiply(padded[..., i:i + n, :] if axis == -2 else padded[..., i:i + n], w, out=term)
        out = acc
    return out


def dense_planes(cells: pd.DataFrame, channels: int, height: int, width: int) -> np.ndarray:
    """Planes 0 to ``channels`` - 1 of one image from its cells, all inside the grid: a cell listed
    twice takes its largest value, one that is not listed is 0."""
    planes = np.zeros(channels * height * width)
    at = (cells["channel"].to_numpy(np.int64) * height + cells["y"].to_numpy()) * width + cells["x"].to_numpy()
    planes[at] = -np.inf
    np.maximum.at(planes, at, cells["value"].to_numpy(np.float64))
    return planes.reshape(channels, height, width)


def heat_by_image(maps: DataFrame, images: DataFrame):
    """Part-heat cells (channels 38 to 55) with their image's grid size, grouped by image."""
    heat = maps.filter(F.col("channel").between(HEAT_CHANNEL_BASE, HEAT_CHANNEL_BASE + 17)).select("image_id", "channel", "y", "x", "value")
    return heat.join(grid_size(images), "image_id").groupBy("image_id")


def _part_planes(image: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The channels that an image's cells name, and their planes."""
    h, w = int(image["grid_h"].iloc[0]), int(image["grid_w"].iloc[0])
    channels, index = np.unique(image["channel"], return_inverse=True)
    inside = (image["y"] < h) & (image["x"] < w) & (image["y"] >= 0) & (image["x"] >= 0)
    return channels, dense_planes(image.assign(channel=index)[inside], len(channels), h, w)


SMOOTH_SCHEMA = "image_id long, channel int, y int, x int, value double"


def _smooth_image(image: pd.DataFrame) -> pd.DataFrame:
    channels, planes = _part_planes(image)
    s = smooth_plane(planes)
    found, ys, xs = np.nonzero(np.abs(s) >= KEEP)
    return pd.DataFrame({"image_id": image["image_id"].iloc[0], "channel": channels[found], "y": ys, "x": xs,
                         "value": s[found, ys, xs]})


def smooth_maps(maps: DataFrame, images: DataFrame) -> DataFrame:
    """Gaussian-smoothed part heat planes (sigma 3, radius 12, reflected edges) as cells with
    |value| >= 1e-6."""
    return heat_by_image(maps, images).applyInPandas(_smooth_image, SMOOTH_SCHEMA)


PEAK_SCHEMA = "image_id long, part int, y int, x int, score double"


def _peak_rows(image: pd.DataFrame, channels: np.ndarray, raw: np.ndarray, peak: np.ndarray) -> pd.DataFrame:
    found, ys, xs = np.nonzero(peak)
    return pd.DataFrame({"image_id": image["image_id"].iloc[0], "part": channels[found] - HEAT_CHANNEL_BASE, "y": ys, "x": xs,
                         "score": raw[found, ys, xs]})


def _image_peaks(image: pd.DataFrame) -> pd.DataFrame:
    channels, raw = _part_planes(image)
    padded = np.pad(smooth_plane(raw), ((0, 0), (1, 1), (1, 1)), constant_values=0.0)
    c = padded[:, 1:-1, 1:-1]
    peak = ((c >= padded[:, :-2, 1:-1]) & (c >= padded[:, 2:, 1:-1]) & (c >= padded[:, 1:-1, :-2])
            & (c >= padded[:, 1:-1, 2:]) & (c > PEAK_THRESHOLD))
    return _peak_rows(image, channels, raw, peak)


def find_peaks(maps: DataFrame, images: DataFrame) -> DataFrame:
    """Joint candidates: smoothed cells not below their four neighbours (0 outside the grid)
    and above 0.1, scored by the raw value, numbered per image by (part, y, x)."""
    peaks = heat_by_image(maps, images).applyInPandas(_image_peaks, PEAK_SCHEMA)
    w = Window.partitionBy("image_id").orderBy("part", "y", "x")
    return peaks.withColumn("peak_id", (F.row_number().over(w) - 1).cast("int"))


def find_strict_peaks(maps: DataFrame, images: DataFrame, threshold: float = PEAK_THRESHOLD) -> DataFrame:
    """Cells above ``threshold`` and strictly above all eight neighbours (absent or outside
    cells count as 0), without smoothing. A cell at or below a threshold of 0 or more neither is a
    peak nor outdoes one, so only the others are shuffled."""
    def strict_peaks(image: pd.DataFrame) -> pd.DataFrame:
        channels, planes = _part_planes(image)
        padded = np.pad(planes, ((0, 0), (1, 1), (1, 1)))
        h, w = planes.shape[1:]
        peak = planes > threshold
        for dy, dx in ((dy, dx) for dy in range(3) for dx in range(3) if (dy, dx) != (1, 1)):
            peak &= planes > padded[:, dy:dy + h, dx:dx + w]
        return _peak_rows(image, channels, planes, peak)

    if threshold >= 0:
        maps = maps.filter(F.col("value") > threshold)
    return heat_by_image(maps, images).applyInPandas(strict_peaks, PEAK_SCHEMA)
