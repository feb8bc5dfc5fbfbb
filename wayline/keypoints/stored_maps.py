"""Stored training samples and a model's maps for them: the masked loss and the comparison of builds.

Both inputs keep a plane as lines of cells. Lines of the same place are brought together with one
grouping and compared as arrays, so no plane is exploded into cells. Cells, lines and values that
are missing count as 0, and what lies outside a plane is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .skeleton import HEAT_CHANNEL_BASE, INPUT_SIZE, N_CHANNELS, TARGET_SIZE

STAGES = 6
IMAGE_CHANNELS = 3


def _cell(cells: Column, i: Column) -> Column:
    return F.coalesce(F.get(cells, i).cast("double"), F.lit(0.0))


def _over_line(width: Column | int, term) -> Column:
    """Sum of ``term(i)`` over the cells of a line."""
    places = F.sequence(F.lit(0), F.lit(width) - 1 if isinstance(width, int) else width - 1)
    return F.aggregate(places, F.lit(0.0), lambda total, i: total + term(i))


def masked_loss(predicted: DataFrame, stored: DataFrame, build: str = "a", size: int = TARGET_SIZE) -> DataFrame:
    """Half the squared error of the masked prediction per sample, stage and branch.

    Branch 1 holds the limb fields, branch 2 the joint heat and the background. The stored targets
    are masked already, so the mask multiplies only the prediction. The result has every sample
    that both inputs hold.
    """
    stored = stored.filter(F.col("build") == build)
    stages = range(1, STAGES + 1)
    inside = F.col("y").between(0, size - 1) & F.col("channel").between(0, N_CHANNELS - 1)
    targets = stored.filter((F.col("plane") == "layer") & inside).select(
        "sample_id", "channel", "y", F.lit(0).alias("stage"), "cells")
    lines = targets.unionByName(predicted.filter(inside & F.col("stage").isin(*stages)).select(
        "sample_id", "channel", "y", "stage", "cells"))
    placed = lines.groupBy("sample_id", "channel", "y").agg(
        *[F.first(F.when(F.col("stage") == s, F.col("cells")), ignorenulls=True).alias(f"stage_{s}") for s in (0, *stages)])
    masks = stored.filter((F.col("plane") == "mask") & (F.col("channel") == 0)).groupBy("sample_id", "y").agg(
        F.first("cells", ignorenulls=True).alias("mask"))

    def error(stage: int) -> Column:
        def squared(i: Column) -> Column:
            d = _cell(F.col(f"stage_{stage}"), i) * _cell(F.col("mask"), i) - _cell(F.col("stage_0"), i)
            return d * d
        return _over_line(size, squared)

    branch = F.when(F.col("channel") < HEAT_CHANNEL_BASE, 1).otherwise(2)
    sums = placed.join(masks, ["sample_id", "y"], "left").groupBy("sample_id", branch.alias("branch")).agg(
        *[F.sum(error(s)).alias(f"error_{s}") for s in stages])
    held = predicted.select("sample_id").distinct().join(stored.select("sample_id"), "sample_id", "left_semi")
    whole = held.select("sample_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("branch")).join(
        sums, ["sample_id", "branch"], "left")
    return whole.select("sample_id", "branch", F.explode(F.array(
        *[F.struct(F.lit(s).alias("stage"), (F.coalesce(F.col(f"error_{s}"), F.lit(0.0)) / 2).alias("loss")) for s in stages]
    )).alias("e")).select("sample_id", "e.stage", "branch", "e.loss")


def compare_tensors(stored: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """Differences of two builds of each sample: its image, its mask and each target channel.

    Mask and targets are scaled by 255 to compare with pixel values; ``equal_share`` is over the
    stored values.
    """
    image = F.col("plane") == "image"
    width = F.when(image, INPUT_SIZE).otherwise(TARGET_SIZE)
    channels = F.when(image, IMAGE_CHANNELS).when(F.col("plane") == "mask", 1).when(F.col("plane") == "layer", N_CHANNELS)
    lines = stored.filter(F.col("build").isin(first, second) & F.col("y").between(0, width - 1)
                          & F.col("channel").between(0, channels - 1))
    pairs = lines.groupBy("sample_id", "plane", "channel", "y").agg(
        F.first(F.when(F.col("build") == first, F.col("cells")), ignorenulls=True).alias("a"),
        F.first(F.when(F.col("build") == second, F.col("cells")), ignorenulls=True).alias("b"))

    def gap(i: Column) -> Column:
        return _cell(F.col("a"), i) - _cell(F.col("b"), i)

    per_line = pairs.select(
        "sample_id", "plane", F.when(image, 0).otherwise(F.col("channel")).alias("channel"),
        _over_line(width, lambda i: F.abs(gap(i))).alias("total"),
        _over_line(width, lambda i: gap(i) * gap(i)).alias("squares"),
        _over_line(width, lambda i: (gap(i) != 0).cast("double")).alias("unequal"))
    sums = per_line.groupBy("sample_id", "plane", "channel").agg(
        *[F.sum(c).alias(c) for c in ("total", "squares", "unequal")])

    both = stored.filter(F.col("build") == first).select("sample_id").distinct().join(
        stored.filter(F.col("build") == second).select("sample_id"), "sample_id", "left_semi")
    planes = F.concat(F.array(*[F.struct(F.lit(p).alias("plane"), F.lit(0).alias("channel")) for p in ("image", "mask")]),
                      F.transform(F.sequence(F.lit(0), F.lit(N_CHANNELS - 1)),
                                  lambda c: F.struct(F.lit("layer").alias("plane"), c.alias("channel"))))
    whole = both.select("sample_id", F.inline(planes)).join(sums, ["sample_id", "plane", "channel"], "left")
    cells = F.when(image, IMAGE_CHANNELS * INPUT_SIZE ** 2).otherwise(TARGET_SIZE ** 2)
    scale = F.when(image, 1.0).otherwise(255.0)

    def mean(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0.0)) / cells
    return whole.select("sample_id", "plane", "channel", (mean("total") * scale).alias("mean_abs_diff"),
                        (F.sqrt(mean("squares")) * scale).alias("rms_diff"), (1 - mean("unequal")).alias("equal_share"))
