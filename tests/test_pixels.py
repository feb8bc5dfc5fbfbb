"""Image readers, warped samples and face images, against plain loops and hand-computed values."""

import json
import math
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from wayline.keypoints.warping import sample_cubic, warp_images, warped
from wayline.sources.annotations import read_annotations, read_detections

FRAME = {"_cx": 100.0, "_cy": 50.0, "_k": 2.0, "_cos": 0.0, "_sin": 1.0, "_flip": True, "dx": 10, "dy": -5}


def plain_cubic(image, x, y, outside):
    """One pixel by the cubic kernel, with its definition spelled out."""
    def kernel(d):
        d, a = abs(d), -0.75
        return (a + 2) * d**3 - (a + 3) * d**2 + 1 if d <= 1 else a * d**3 - 5 * a * d**2 + 8 * a * d - 4 * a if d < 2 else 0

    total, outside = 0.0, np.full(3, outside)
    for row in range(math.floor(y) - 1, math.floor(y) + 3):
        for column in range(math.floor(x) - 1, math.floor(x) + 3):
            inside = 0 <= row < image.shape[0] and 0 <= column < image.shape[1]
            total = total + kernel(x - column) * kernel(y - row) * (image[row, column] if inside else outside)
    return np.clip(np.rint(total), 0, 255)


def test_cubic_samples_match_a_plain_loop():
    rng = np.random.default_rng(1)
    image = rng.integers(0, 256, (9, 7, 3))
    x, y = rng.uniform(-4, 11, 300), rng.uniform(-4, 13, 300)
    expected = np.array([plain_cubic(image, a, b, 127) for a, b in zip(x, y)])
    assert (np.abs(sample_cubic(image, x, y, 127) - expected) <= 1e-6).all()


def test_warped_sample():
    image = np.random.default_rng(2).integers(0, 256, (120, 200, 3))
    frame = FRAME | {"masked_blocks": [{"y": 2, "x": 6}]}
    found, mask = warped(frame, image)
    assert found.shape == (368, 368, 3) and mask.shape == (46, 46)
    assert (found[178, 170] == image[52, 113]).all()  # the joint of the first test
    assert (found[0, 0] == 127).all() and mask[0, 0] == 1
    # The blocked pixels (96-111, 32-47) lie around the frame's place of their middle
    u, v = 103.5 - 110, 39.5 - 45
    assert mask[int(184 - 2 * u) // 8, int(184 - 2 * v) // 8] == 0 and 0 < (mask < 0.5).sum() < 30


def test_samples_meet_their_image(spark):
    pixels = np.random.default_rng(3).integers(0, 256, (64, 48, 3))
    lines = [(5, y, line.ravel().tolist()) for y, line in enumerate(pixels)]
    record = "image_id long, ann_id long, key string, split string, cx double, cy double, scale double, masked_blocks array<struct<y:int,x:int>>"
    samples = [(5, 1, "a", "val", 24.0, 32.0, 0.6, []), (5, 2, "b", "val", 10.0, 10.0, 0.0, []), (6, 3, "c", "val", 1.0, 1.0, 0.6, [])]
    found = warp_images(spark.createDataFrame(samples, record), spark.createDataFrame(lines[::-1] + lines[:3], "image_id long, y int, pixels array<int>"))
    rows = {(r.key, r.plane, r.y): r.cells for r in found.collect()}
    assert len(rows) == 368 + 46 and {key for key, *_ in rows} == {"a"}
    assert rows["a", "image", 184][3 * 184:3 * 184 + 3] == pixels[32, 24].tolist()


def png(pixels, colour):
    """An image file; ``colour`` is 0 for grey, 2 for R, G, B and 6 with transparency."""
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    height, width = pixels.shape[:2]
    lines = b"".join(b"\0" + line.astype(np.uint8).tobytes() for line in pixels)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b""))


def test_annotation_file(spark, tmp_path):
    images = [{"id": 8, "file_name": "b.jpg", "height": 3, "width": 4}, {"id": 2, "file_name": "a.jpg", "height": None, "width": 1, "extra": [1]}]
    people = [{"id": 5, "image_id": 2, "bbox": [0.1, 1e-7, 3, 4.25], "area": 12345678.9, "num_keypoints": 1, "iscrowd": 0, "keypoints": [1, 2, 2]},
              {"id": 6, "image_id": 99, "bbox": [], "area": 1, "num_keypoints": 0, "iscrowd": 0, "keypoints": []},
              {"id": 4, "image_id": 8, "bbox": None, "area": 0.1, "num_keypoints": None, "iscrowd": 1, "keypoints": []}]
    (tmp_path / "file.json").write_text(json.dumps({"info": {"year": 1}, "images": images, "annotations": people}, indent=1), encoding="utf-8")
    listed, found = read_annotations(spark, f"{tmp_path}/file.json")
    assert sorted(map(tuple, listed.collect())) == [(0, 8, "b.jpg", 3, 4), (1, 2, "a.jpg", None, 1)]
    assert sorted(map(tuple, found.collect())) == [(4, 8, 2, 0, None, 0.1, None, 1, []),
                                                   (5, 2, 0, 1, [0.1, 1e-7, 3.0, 4.25], 12345678.9, 1, 0, [1, 2, 2])]
    (tmp_path / "found.json").write_text(json.dumps([{"image_id": 1, "category_id": 1, "keypoints": [3], "score": 0.25}] * 2), encoding="utf-8")
    assert [tuple(r) for r in read_detections(spark, f"{tmp_path}/found.json").collect()] == [(1, 1, [3], 0.25)] * 2
