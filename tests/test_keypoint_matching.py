"""Detections on ignored truths, by hand."""

import pytest

from wayline.keypoints.evaluation import keypoint_ap, match_detections_by_range

DETECTION = "image_id long, category_id int, keypoints array<int>, score double"
TRUTH = "ann_id long, image_id long, seq long, bbox array<double>, area double, num_keypoints int, iscrowd int, keypoints array<int>"


def person(x, size, seen=2):
    """17 joints on a diagonal from (x, x), ``size`` pixels long."""
    return [value for i in range(17) for value in (x + i * size // 16, x + i * size // 16, seen)]


def truth(ann_id, x, size, joints=17, crowd=0):
    return (ann_id, 1, ann_id, [float(x), float(x), float(size), float(size)], float(size * size), joints, crowd,
            person(x, size) if joints else [0] * 51)


def counted(spark, detections, truths):
    found = match_detections_by_range(spark.createDataFrame([(1, 1, d, s) for d, s in detections], DETECTION),
                                      spark.createDataFrame(truths, TRUTH)).filter("threshold = 0.5").collect()
    return {name: sorted((r.det_rank, r.tp) for r in found if r.range == name) for name in ("all", "medium", "large")}


@pytest.fixture(scope="module")
def truths():
    return [truth(1, 10, 160), truth(2, 400, 60), truth(3, 1000, 200, joints=0, crowd=1), truth(4, 2000, 200, joints=0)]


def test_ignored_truths(spark, truths):
    detections = [(person(10, 160), 0.9),      # right, large
                  (person(1050, 100), 0.8),    # in the crowd
                  (person(1020, 100), 0.7),    # in the crowd again
                  (person(2050, 100), 0.6),    # on the person without joints
                  (person(2060, 100), 0.5),    # there again, but that person is taken: wrong
                  (person(400, 60), 0.4),      # right, medium
                  (person(5000, 200), 0.3)]    # on nobody, large
    assert counted(spark, detections, truths) == {"all": [(1, True), (5, False), (6, True), (7, False)],
                                                  "medium": [(6, True)], "large": [(1, True), (5, False), (7, False)]}


def test_a_counted_truth_goes_first(spark):
    """A person inside a crowd is matched, although the crowd is as similar."""
    assert counted(spark, [(person(1050, 100), 0.8)], [truth(1, 1050, 100), truth(2, 1000, 200, joints=0, crowd=1)])["all"] == [(1, True)]


def test_precision_leaves_out_detections_on_ignored_truths(spark, truths):
    detections = [(person(1050, 100), 0.95), (person(10, 160), 0.9), (person(400, 60), 0.4)]
    rows = keypoint_ap(spark.createDataFrame([(1, 1, d, s) for d, s in detections], DETECTION), spark.createDataFrame(truths, TRUTH))
    found = {r.metric: r.value for r in rows.collect()}
    assert all(found[name] == pytest.approx(1.0) for name in ("AP", "AR", "AP_medium", "AP_large"))
