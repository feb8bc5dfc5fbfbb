WITH s AS (SELECT unnest(range(17)) AS slot),
a AS (SELECT ann_id, bbox[1] + bbox[3] / 2 AS cx, bbox[2] + bbox[4] / 2 AS cy, bbox[4] / 368 AS scale, keypoints AS kp
      FROM person_annotations)
SELECT ann_id, slot::INT AS slot,
  (kp[3 * slot + 1] - cx) * 0.6 / scale + 184 AS x,
  (kp[3 * slot + 2] - cy) * 0.6 / scale + 184 AS y,
  (CASE kp[3 * slot + 3] WHEN 2 THEN 1 WHEN 1 THEN 0 ELSE 2 END)::INT AS v
FROM a, s
