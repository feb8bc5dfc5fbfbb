WITH v AS (SELECT image_id FROM pose_images WHERE source = 'val' ORDER BY image_id LIMIT 2645)
SELECT p.image_id, CASE WHEN v.image_id IS NOT NULL THEN 'val' ELSE 'train' END AS split
FROM pose_images p LEFT JOIN v ON v.image_id = p.image_id
