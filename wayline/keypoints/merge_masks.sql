WITH c AS (SELECT DISTINCT image_id, position, iscrowd, num_keypoints, y, x FROM mask_cells),
bad AS (SELECT image_id FROM c WHERE iscrowd = 1 GROUP BY image_id HAVING count(DISTINCT position) > 1),
cell AS (SELECT image_id, y, x,
    bool_or(iscrowd = 0 AND num_keypoints = 0) AS unl,
    min(position) FILTER (WHERE iscrowd = 1) AS cp,
    min(position) FILTER (WHERE iscrowd = 0) AS fp
  FROM c GROUP BY ALL)
SELECT image_id, y, x, true AS mask_all,
  NOT (unl OR (cp IS NOT NULL AND NOT coalesce(fp < cp, false))) AS mask_miss
FROM cell WHERE image_id NOT IN (SELECT image_id FROM bad)
