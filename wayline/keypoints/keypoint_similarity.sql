WITH d AS (SELECT DISTINCT * FROM keypoint_detections),
r AS (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY score DESC, keypoints) AS det_rank FROM d),
t AS (SELECT * FROM person_annotations WHERE iscrowd = 0 AND num_keypoints > 0),
s AS (SELECT * FROM (VALUES (0, .026), (1, .025), (2, .025), (3, .035), (4, .035), (5, .079), (6, .079), (7, .072),
        (8, .072), (9, .062), (10, .062), (11, .107), (12, .107), (13, .087), (14, .087), (15, .089), (16, .089)) v(i, sigma))
SELECT r.image_id, r.det_rank::INT AS det_rank, t.ann_id,
  avg(exp(-((r.keypoints[3 * i + 1] - t.keypoints[3 * i + 1]) ^ 2 + (r.keypoints[3 * i + 2] - t.keypoints[3 * i + 2]) ^ 2)
      / (2 * t.area * (2 * sigma) ^ 2))) FILTER (WHERE t.keypoints[3 * i + 3] > 0) AS oks
FROM r JOIN t ON t.image_id = r.image_id, s GROUP BY ALL
