"""Person-keypoint dataset preparation, training targets, map decoding and evaluation.

Every job works on whole tables of images, annotations or map cells, partitioned by
image; per-image work (greedy selections, dense planes) is bounded by the size of one
image.
"""
