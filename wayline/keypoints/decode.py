"""From joint peaks and limb fields to people, and their export formats.

Limb scoring samples an image's field along the segments between its peaks; greedy one-to-one
matching is a fold over each (image, limb)'s sorted candidates; person assembly is
order-dependent across limbs, so it runs per image with ``applyInPandas`` (an image holds
tens of peaks, so a group is small), in parallel over images.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .geometry import grid_size
from .maps import dense_planes
from .skeleton import ASSEMBLY_ORDER, LIMBS, SLOT_TO_PART, STRIDE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLES = 10
PAIRS_AT_ONCE = 20_000
MIN_DOT = 0.05
MIN_HITS = 9
MIN_PARTS = 4
MIN_MEAN_SCORE = 0.4


def _limb_table(spark) -> DataFrame:
    rows = [(i, a, b, ASSEMBLY_ORDER.index(i)) for i, (a, b) in enumerate(LIMBS)]
    return F.broadcast(spark.createDataFrame(rows, "limb int, part_a int, part_b int, step int"))


CANDIDATE_SCHEMA = "image_id long, limb int, step int, peak_a int, peak_b int, score double, total double"


def _limb_pairs(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Limb, row of its peak A and row of its peak B of all pairs of an image's peaks, given by their parts."""
    rows = [np.flatnonzero(part == p) for p in range(18)]
    found = [(np.full(len(rows[a]) * len(rows[b]), limb), np.repeat(rows[a], len(rows[b])), np.tile(rows[b], len(rows[a])))
             for limb, (a, b) in enumerate(LIMBS)]
    return tuple(np.concatenate(c) for c in zip(*found))


def _limb_scores(peaks: pd.DataFrame, field: pd.DataFrame, eps: float) -> pd.DataFrame:
    """The kept candidates of one image, from its peaks and the cells of its limb fields."""
    image, y, x, score = (peaks[c].to_numpy() for c in ("image_id", "y", "x", "score"))
    limb, a, b = _limb_pairs(peaks["part"].to_numpy())
    norm = np.hypot(y[b] - y[a], x[b] - x[a]) + eps
    limb, a, b, norm = (c[norm > 0] for c in (limb, a, b, norm))
    if not len(limb):
        return pd.DataFrame({c.split()[0]: [] for c in CANDIDATE_SCHEMA.split(", ")})
    # Sample points lie between peaks, so the field is only needed in the box around them.
    top, left = y.min(), x.min()
    height, width = int(y.max() - top) + 1, int(x.max() - left) + 1
    near = field[field["y"].between(top, y.max()) & field["x"].between(left, x.max())]
    planes = dense_planes(near.assign(y=near["y"] - top, x=near["x"] - left), 2 * len(LIMBS), height, width)
    mean, hits = np.empty(len(limb)), np.empty(len(limb), int)
    for start in range(0, len(limb), PAIRS_AT_ONCE):
        some = slice(start, start + PAIRS_AT_ONCE)
        of, from_y, from_x = limb[some, None], y[a[some], None] - top, x[a[some], None] - left
        dy, dx = y[b[some], None] - top - from_y, x[b[some], None] - left - from_x
        along = np.arange(SAMPLES) / (SAMPLES - 1)
        at_y, at_x = from_y + along * dy, from_x + along * dx
        y0, x0 = np.floor(at_y).astype(int), np.floor(at_x).astype(int)
        dot = np.zeros(at_y.shape)
        # The field is read at the fractional sample point, interpolated bilinearly from the
        # four surrounding cells, as on a map resized to full resolution.
        for cell_y, weight_y in ((y0, 1 - (at_y - y0)), (np.minimum(y0 + 1, height - 1), at_y - y0)):
            for cell_x, weight_x in ((x0, 1 - (at_x - x0)), (np.minimum(x0 + 1, width - 1), at_x - x0)):
                dot += weight_y * weight_x * (planes[2 * of, cell_y, cell_x] * dx + planes[2 * of + 1, cell_y, cell_x] * dy)
        dot /= norm[some, None]
        mean[some], hits[some] = dot.mean(axis=1), (dot > MIN_DOT).sum(axis=1)
    found = mean + np.minimum(0.5 * peaks["grid_h"].iloc[0] / norm - 1, 0.0)
    peak, step = peaks["peak_id"].to_numpy(), np.argsort(ASSEMBLY_ORDER)
    every = pd.DataFrame({"image_id": image[a], "limb": limb, "step": step[limb], "peak_a": peak[a], "peak_b": peak[b],
                          "score": found, "total": found + score[a] + score[b]})
    return every[(hits >= MIN_HITS) & (found > 0)]


def score_limbs(peaks: DataFrame, maps: DataFrame, images: DataFrame, eps: float = 0.0) -> DataFrame:
    """Every pair of peaks (part A, part B) of a limb in an image, scored by the mean dot
    product of the limb field with the unit direction at 10 evenly spaced points
    (ends included), plus min(0.5 * grid height / length - 1, 0). Kept when at least 9 points
    exceed 0.05 and the score is positive; coincident peaks are skipped unless ``eps`` > 0.

    An image's peaks meet its field cells in one group, so that neither pairs nor sample points are shuffled.
    """
    placed = peaks.select("image_id", "part", "peak_id", "y", "x", "score").join(grid_size(images), "image_id")
    field = maps.filter(F.col("channel").between(0, 2 * len(LIMBS) - 1)).select("image_id", "channel", "y", "x", "value")
    return placed.groupBy("image_id").cogroup(field.groupBy("image_id")).applyInPandas(
        lambda found, cells: _limb_scores(found, cells, eps), CANDIDATE_SCHEMA)


def match_limbs(candidates: DataFrame, peaks: DataFrame) -> DataFrame:
    """Greedy one-to-one matching per (image, limb): candidates by descending score (ties in
    (peak_a, peak_b) order) are taken while neither end is used, up to min(#A, #B) pairs."""
    counts = peaks.groupBy("image_id", "part").agg(F.count(F.lit(1)).alias("_n"))
    limbs = _limb_table(peaks.sparkSession)
    cap = limbs.join(counts.withColumnRenamed("part", "part_a").withColumnRenamed("_n", "_na"), "part_a").join(
        counts.withColumnRenamed("part", "part_b").withColumnRenamed("_n", "_nb"), ["image_id", "part_b"]).select(
        "image_id", "limb", F.least("_na", "_nb").alias("_cap"))
    srt = candidates.select("image_id", "limb", "step", F.struct(
        (-F.col("score")).alias("neg"), F.col("peak_a").alias("a"), F.col("peak_b").alias("b"),
        F.col("score").alias("score")).alias("c"))
    per = srt.groupBy("image_id", "limb", "step").agg(F.array_sort(F.collect_list("c")).alias("cs")).join(
        cap, ["image_id", "limb"])
    empty = F.array().cast("array<struct<neg:double,a:int,b:int,score:double>>")

    def take(acc: Column, c: Column) -> Column:
        free = ~F.exists(acc, lambda u: (u["a"] == c["a"]) | (u["b"] == c["b"]))
        return F.when(free & (F.size(acc) < F.col("_cap")), F.concat(acc, F.array(c))).otherwise(acc)
    chosen = per.select("image_id", "limb", "step", F.explode(F.aggregate("cs", empty, take)).alias("m"))
    return chosen.select("image_id", "limb", "step", F.col("m.a").alias("peak_a"), F.col("m.b").alias("peak_b"),
                         F.col("m.score").alias("score"))


PEOPLE_SCHEMA = "image_id long, person int, parts array<int>, score double, count int"


@dataclass
class _Person:
    """Peaks by part, the summed scores, and how often a part was set."""

    parts: dict[int, int]
    score: float
    count: int


def _assemble(pdf: pd.DataFrame) -> pd.DataFrame:
    """People of one image, whose rows are its peaks (step -1, id in peak_a) and its connections.

    Connections come in assembly order, the best first. The oldest person that holds an end of a
    connection takes in every other such person without a part in common; if there is none, it
    gets the connection's second end. An end that nobody holds starts a person, except on the last
    two limbs, which only link people that are there.
    """
    is_peak = pdf["step"] < 0
    peak_score = pdf[is_peak].set_index("peak_a")["score"].to_dict()
    ordered = pdf[~is_peak].sort_values(["step", "score", "peak_a", "peak_b"], ascending=[True, False, True, True])
    people: dict[int, _Person] = {}
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)  # people by (part, peak)
    for number, (step, limb, *peaks, score) in enumerate(zip(*(ordered[c].tolist() for c in (
            "step", "limb", "peak_a", "peak_b", "score")))):
        ends = [*zip(LIMBS[limb], peaks)]
        oldest, *others = sorted(set.union(*[holders[end] for end in ends])) or [None]
        if oldest is None:
            if step < len(ASSEMBLY_ORDER) - 2:
                people[number] = _Person(dict(ends), score + sum(peak_score.get(peak, 0.0) for peak in peaks), len(ends))
                for end in ends:
                    holders[end].add(number)
            continue
        person = people[oldest]
        joined = [other for other in others if person.parts.keys().isdisjoint(people[other].parts)]
        for other in joined:
            if person.parts.keys().isdisjoint(people[other].parts):  # not if one taken in just now has its parts
                gone = people.pop(other)
                person.parts.update(gone.parts)
                person.score, person.count = person.score + gone.score, person.count + gone.count
                for end in gone.parts.items():
                    holders[end] = holders[end] - {other} | {oldest}
        part, peak = ends[1]
        if joined:
            person.score += score
        elif others or person.parts.get(part) != peak:
            holders[part, person.parts.get(part, -1)].discard(oldest)
            holders[part, peak].add(oldest)
            person.parts[part] = peak
            person.score, person.count = person.score + score + peak_score.get(peak, 0.0), person.count + 1
    image = int(pdf["image_id"].iloc[0])
    return pd.DataFrame([(image, i, [p.parts.get(part) for part in range(18)], p.score, p.count)
                         for i, p in enumerate(people.values())], columns=["image_id", "person", "parts", "score", "count"])


def assemble_people(matched: DataFrame, peaks: DataFrame, prune: bool = True) -> DataFrame:
    """People per image (18 peak ids, NULL for none, summed score, part count); with
    ``prune``, people with fewer than 4 parts or a mean score below 0.4 are dropped."""
    conn = matched.select("image_id", "limb", "step", "peak_a", "peak_b", "score")
    pk = peaks.select("image_id", F.lit(-1).alias("limb"), F.lit(-1).alias("step"), F.col("peak_id").alias("peak_a"),
                      F.lit(-1).alias("peak_b"), "score")
    people = conn.unionByName(pk).groupBy("image_id").applyInPandas(_assemble, PEOPLE_SCHEMA)
    if prune:
        people = prune_people(people)
    return people


def prune_people(people: DataFrame) -> DataFrame:
    return people.filter((F.col("count") >= MIN_PARTS) & (F.col("score") / F.col("count") >= MIN_MEAN_SCORE))


def _pixel(c: Column, stride: int = STRIDE) -> Column:
    return (c * stride + stride / 2 - 0.5)


def people_joints(people: DataFrame, peaks: DataFrame) -> DataFrame:
    """Per person, 18 (x, y) pixel positions (NULL where the part is absent)."""
    e = people.select("image_id", "person", "score", F.posexplode("parts").alias("part", "peak_id"))
    pk = peaks.select("image_id", "peak_id", _pixel(F.col("x")).alias("px"), _pixel(F.col("y")).alias("py"))
    j = e.join(pk, ["image_id", "peak_id"], "left")
    return j.groupBy("image_id", "person", "score").agg(
        F.array_sort(F.collect_list(F.struct("part", "px", "py"))).alias("joints"))


def export_keypoints17(people: DataFrame, peaks: DataFrame) -> DataFrame:
    """Per person {image_id, category_id 1, keypoints[51], score}: the 17 annotation slots,
    found = (int x, int y, 2), missing = (0, 0, 0); the score is the person's total."""
    pj = people_joints(people, peaks)

    def slot(s):
        part = SLOT_TO_PART[s]
        j = F.get(F.col("joints"), part)
        found = j["px"].isNotNull()
        return [F.when(found, j["px"].cast("int")).otherwise(0), F.when(found, j["py"].cast("int")).otherwise(0),
                F.when(found, 2).otherwise(0)]
    kp = F.array(*[c for s in range(17) for c in slot(s)])
    return pj.select("image_id", F.lit(1).alias("category_id"), kp.alias("keypoints"), "score")


# 14-point submission order: skeleton parts 2..13, then 0 and 1.
EXPORT14_PARTS = tuple(range(2, 14)) + (0, 1)


def export_keypoints14(people: DataFrame, peaks: DataFrame, images: DataFrame) -> DataFrame:
    """Per image a map human1..N -> 42 numbers (parts 2-13 then 0, 1; found = (x, y, 1),
    missing zeros); images with nobody keep an empty map."""
    pj = people_joints(people, peaks)

    def part(p):
        j = F.get(F.col("joints"), p)
        found = j["px"].isNotNull()
        return [F.when(found, j["px"].cast("int")).otherwise(0), F.when(found, j["py"].cast("int")).otherwise(0),
                F.when(found, 1).otherwise(0)]
    kp = F.array(*[c for p in EXPORT14_PARTS for c in part(p)])
    w = Window.partitionBy("image_id").orderBy(F.col("score").desc(), "person")
    named = pj.select("image_id", F.concat(F.lit("human"), F.row_number().over(w).cast("string")).alias("k"), kp.alias("v"))
    maps = named.groupBy("image_id").agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("keypoint_annotations"))
    empty = F.create_map().cast("map<string,array<int>>")
    return images.select("image_id").join(maps, "image_id", "left").select(
        F.col("image_id").cast("string").alias("image_id"), F.coalesce("keypoint_annotations", empty).alias("keypoint_annotations"))
