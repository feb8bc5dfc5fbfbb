"""Queries without SQL, checked against plain pandas / NumPy versions of their definitions."""

import math
import os

import numpy as np
import pytest

from wayline.plans import jobs

from .conftest import data_root


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def _pd(path, name):
    import pandas as pd
    return pd.read_parquet(os.path.join(path, f"{name}.parquet"))


def _close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_select_main_persons_greedy(spark, sf001, odd, where):
    base = sf001 if where == "sf001" else odd
    ann = _pd(base, "person_annotations")
    want = set()
    for image_id, g in ann.sort_values("seq").groupby("image_id"):
        kept = []
        for r in g.itertuples():
            if r.num_keypoints < 5 or r.area < 1024:
                continue
            x, y, w, h = r.bbox
            c = (x + w / 2, y + h / 2)
            if all(math.dist(c, kc) >= 0.3 * kmax for kc, kmax in kept):
                want.add((r.ann_id, image_id, len(kept)))
                kept.append((c, max(w, h)))
    got = {(r["ann_id"], r["image_id"], r["order"]) for r in jobs.select_main_persons(spark, base).collect()}
    assert got == want


def _stats(vals):
    if not vals:
        return [None] * 6
    a = np.array(vals, dtype=float)
    return [a.max(), a.min(), a.mean(), float(np.median(a)), a.std(ddof=1) if len(a) > 1 else None, a.sum()]


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_last_n_prefix_stats(spark, sf0001, odd, where):
    base = sf0001 if where == "sf0001" else odd
    ev = _pd(base, "app_actions").sort_values(["userid", "actionTime", "seq"], ascending=[True, False, False])
    want = {}
    for uid, g in ev.groupby("userid"):
        types, times = list(g["actionType"]), list(g["actionTime"])
        for k in range(2, 7):
            want[(uid, "type", k)] = _stats(types[:k])
        for k in range(2, 6):
            want[(uid, "gap", k)] = _stats([times[i] - times[i + 1] for i in range(min(k, len(times) - 1))])
    got = {(r["userid"], r["series"], r["k"]): [r["max"], r["min"], r["mean"], r["median"], r["std"], r["sum"]]
           for r in jobs.last_n_prefix_stats(spark, base).collect()}
    assert set(got) == set(want)
    bad = [(key, got[key], want[key]) for key in want if not all(_close(a, b) for a, b in zip(got[key], want[key]))]
    assert not bad, bad[:3]


def test_linear_fit_embeddings_is_least_squares(spark, sf001):
    emb = _pd(sf001, "embeddings")
    ok = emb[emb["label"].notna() & emb["embedding"].map(lambda e: e is not None and len(e) == 64)]
    x = np.vstack([np.asarray(e, dtype=float) for e in ok["embedding"]])
    x = np.hstack([x, np.ones((len(x), 1))])
    coef, *_ = np.linalg.lstsq(x, ok["label"].to_numpy(dtype=float), rcond=None)
    got = {r["term"]: r["value"] for r in jobs.linear_fit_embeddings(spark, sf001).collect()}
    assert sorted(got) == list(range(65))
    fitted = x @ np.array([got[i] for i in range(65)])
    best = x @ coef
    y = ok["label"].to_numpy(dtype=float)
    # Same residual sum of squares as the exact solution (coefficients may differ if x is rank deficient).
    assert abs(((fitted - y) ** 2).sum() - ((best - y) ** 2).sum()) <= 1e-6 * max(1.0, ((best - y) ** 2).sum())


def test_smooth_maps_matches_dense_convolution(spark, sf0001):
    maps, img = _pd(sf0001, "score_maps"), _pd(sf0001, "pose_images").set_index("image_id")
    r = np.arange(-12, 13)
    w = np.exp(-r ** 2 / (2 * 9.0))
    w /= w.sum()
    want = {}
    heat = maps[(maps["channel"] >= 38) & (maps["channel"] <= 55)]
    for (image_id, ch), g in heat.groupby(["image_id", "channel"]):
        h, wd = math.ceil(img.loc[image_id, "height"] / 8), math.ceil(img.loc[image_id, "width"] / 8)
        plane = np.zeros((h, wd))
        for c in g.itertuples():
            plane[c.y, c.x] = max(plane[c.y, c.x], c.value)
        pad = np.pad(plane, 12, mode="symmetric")
        rows = np.stack([np.convolve(row, w, mode="valid") for row in pad])
        out = np.stack([np.convolve(col, w, mode="valid") for col in rows.T]).T
        for (y, x), v in np.ndenumerate(out):
            if abs(v) >= 1e-6:
                want[(image_id, ch, y, x)] = v
    got = {(r["image_id"], r["channel"], r["y"], r["x"]): r["value"] for r in jobs.smooth_maps(spark, sf0001).collect()}
    near_floor = {k for k in set(got) ^ set(want) if abs(got.get(k, want.get(k))) < 1.01e-6}
    assert set(got) ^ set(want) == near_floor
    assert all(_close(got[k], want[k], 1e-5) for k in set(got) & set(want))


def test_person_geometry(spark, odd):
    ann = _pd(odd, "person_annotations")
    got = {r["ann_id"]: r for r in jobs.person_geometry(spark, odd).collect()}
    assert set(got) == set(ann["ann_id"])
    recode = {2: 1, 1: 0}
    for a in ann.itertuples():
        x, y, w, h = a.bbox
        g = got[a.ann_id]
        assert _close(g["cx"], x + w / 2) and _close(g["cy"], y + h / 2) and _close(g["scale"], h / 368)
        kp = list(a.keypoints)
        assert [(j["x"], j["y"], j["v"]) for j in g["joints"]] == [
            (kp[3 * s], kp[3 * s + 1], recode.get(kp[3 * s + 2], 2)) for s in range(17)]


def test_epoch_batches_properties(spark, sf001):
    imgs = _pd(sf001, "pose_images")
    n = int((imgs["source"] == "train").sum())
    first = jobs.epoch_batches(spark, sf001).toPandas()
    again = jobs.epoch_batches(spark, sf001).toPandas()
    key = ["epoch", "batch_id", "image_id"]
    assert first.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    for e, g in first.groupby("epoch"):
        assert len(g) == (n // 10) * 10 and g["image_id"].is_unique
        assert (g.groupby("batch_id").size() == 10).all()
    orders = [tuple(g.sort_values(["batch_id", "image_id"])["image_id"]) for _, g in first.groupby("epoch")]
    assert len(set(orders)) == len(orders)


def test_keypoint_ap_is_one_for_the_truth_itself(spark, sf001):
    from pyspark.sql import functions as F

    from wayline.keypoints import evaluation
    from wayline.sources.tables import read_table
    ann = read_table(spark, sf001, "person_annotations")
    dets = evaluation.scorable_truths(ann).select("image_id", F.lit(1).alias("category_id"), "keypoints",
                                                  F.col("area").alias("score"))
    got = {r["metric"]: r["value"] for r in evaluation.keypoint_ap(dets, ann).collect()}
    assert set(got) == {"AP", "AP50", "AP75", "AR", "AR50", "AR75", "AP_medium", "AR_medium", "AP_large", "AR_large"}
    assert all(abs(v - 1.0) < 1e-9 for v in got.values()), got


def test_keypoint_ap_hand_computed(spark):
    from wayline.keypoints import evaluation
    # Made-up image with two large people; detections rank true, false, true by score.
    a = [v for s in range(17) for v in (100 + 5 * s, 100 + 3 * s, 2)]
    b = [v for s in range(17) for v in (400 + 5 * s, 300 + 3 * s, 2)]
    far = [v for s in range(17) for v in (20, 20, 2)]
    ann = spark.createDataFrame(
        [(1, 7, 1, [90.0, 90.0, 100.0, 100.0], 10000.0, 17, 0, a),
         (2, 7, 2, [390.0, 290.0, 100.0, 100.0], 10000.0, 17, 0, b)],
        "ann_id bigint, image_id bigint, seq bigint, bbox array<double>, area double, num_keypoints int, "
        "iscrowd int, keypoints array<int>")
    det = spark.createDataFrame([(7, 1, a, 0.9), (7, 1, far, 0.8), (7, 1, b, 0.7)],
                                "image_id bigint, category_id int, keypoints array<int>, score double")
    got = {r["metric"]: r["value"] for r in evaluation.keypoint_ap(det, ann).collect()}
    # All ranges: precision 1 up to recall 0.5, then 2/3 at recall 1 (101-point interpolation).
    ap = (51 * 1.0 + 50 * (2 / 3)) / 101
    for m in ("AP", "AP50", "AP75"):
        assert abs(got[m] - ap) < 1e-12, (m, got[m])
    # The unmatched detection has no extent, so it does not count in the large range.
    assert got["AP_large"] == 1.0
    for m in ("AR", "AR50", "AR75", "AR_large"):
        assert got[m] == 1.0
    assert got["AP_medium"] == 0.0 and got["AR_medium"] == 0.0


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_type_last_n_lag_stats(spark, sf0001, odd, where):
    base = sf0001 if where == "sf0001" else odd
    ev = _pd(base, "app_actions").sort_values(["userid", "actionType", "actionTime", "seq"],
                                              ascending=[True, True, False, False])
    want = {}
    for (uid, typ), g in ev.groupby(["userid", "actionType"]):
        v = list(g["actionTime"])[:5]
        for p in range(1, 4):
            for s in range(2, 6 - p):
                want[(uid, typ, p, s)] = _stats([v[j] - v[j + p] for j in range(min(s, len(v))) if j + p < len(v)])
    got = {(r["userid"], r["actionType"], r["p"], r["s"]): [r["max"], r["min"], r["mean"], r["median"], r["std"], r["sum"]]
           for r in jobs.type_last_n_lag_stats(spark, base).collect()}
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if not all(_close(a, b) for a, b in zip(got[k], want[k]))]
    assert not bad, bad[:3]
