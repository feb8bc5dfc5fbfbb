WITH slots AS (SELECT * FROM (VALUES (0, 0), (1, 15), (2, 14), (3, 17), (4, 16), (5, 5), (6, 2), (7, 6), (8, 3), (9, 7),
        (10, 4), (11, 11), (12, 8), (13, 12), (14, 9), (15, 13), (16, 10)) t(s, part)),
j AS (SELECT a.image_id, a.ann_id, m.part, a.keypoints[3 * s + 1]::DOUBLE AS x, a.keypoints[3 * s + 2]::DOUBLE AS y,
        CASE a.keypoints[3 * s + 3] WHEN 2 THEN 1 WHEN 1 THEN 0 ELSE 2 END AS v
      FROM person_annotations a, slots m),
neck AS (SELECT a.image_id, a.ann_id, 1 AS part, (a.x + b.x) / 2 AS x, (a.y + b.y) / 2 AS y, least(a.v, b.v) AS v
         FROM j a JOIN j b ON a.ann_id = b.ann_id AND a.part = 2 AND b.part = 5 WHERE a.v < 2 AND b.v < 2),
p AS (SELECT * FROM j WHERE v < 2 UNION ALL SELECT * FROM neck),
g AS (SELECT image_id, ceil(height / 8)::INT AS gh, ceil(width / 8)::INT AS gw FROM pose_images),
cx AS (SELECT p.*, gh, unnest(range(greatest(0, floor((x - 40) / 8))::BIGINT, least(gw, ceil((x + 40) / 8) + 1)::BIGINT)) AS cx
       FROM p JOIN g USING (image_id)),
cc AS (SELECT *, unnest(range(greatest(0, floor((y - 40) / 8))::BIGINT, least(gh, ceil((y + 40) / 8) + 1)::BIGINT)) AS cy FROM cx)
SELECT image_id, part::INT AS part, cy::INT AS y, cx::INT AS x,
  max(exp(-((cx * 8 + 3.5 - x) ^ 2 + (cy * 8 + 3.5 - y) ^ 2) / 98)) AS heat
FROM cc GROUP BY ALL HAVING max(exp(-((cx * 8 + 3.5 - x) ^ 2 + (cy * 8 + 3.5 - y) ^ 2) / 98)) >= 1e-4
