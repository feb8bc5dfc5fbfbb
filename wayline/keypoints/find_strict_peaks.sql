WITH g AS (SELECT image_id, ceil(height / 8)::INT AS gh, ceil(width / 8)::INT AS gw FROM pose_images),
c AS (SELECT m.image_id, channel, y, x, max(value)::DOUBLE AS value FROM score_maps m JOIN g USING (image_id)
      WHERE channel BETWEEN 38 AND 55 AND y < gh AND x < gw GROUP BY ALL),
n AS (SELECT a.image_id, a.channel, a.y, a.x, a.value, max(b.value) AS nb
      FROM c a LEFT JOIN c b ON b.image_id = a.image_id AND b.channel = a.channel
        AND abs(b.y - a.y) <= 1 AND abs(b.x - a.x) <= 1 AND NOT (b.y = a.y AND b.x = a.x)
      WHERE a.value > 0.1 GROUP BY ALL)
SELECT image_id, (channel - 38)::INT AS part, y, x, value AS score FROM n WHERE value > coalesce(nb, 0)
