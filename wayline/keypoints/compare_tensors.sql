WITH both_builds AS (SELECT sample_id FROM stored_tensors WHERE build IN ('a', 'b')
                     GROUP BY sample_id HAVING count(DISTINCT build) = 2),
planes AS (SELECT 'image' AS plane, unnest(range(0, 3)) AS channel, 368 AS size UNION ALL
           SELECT 'mask', 0, 46 UNION ALL SELECT 'layer', unnest(range(0, 57)), 46),
cells AS (SELECT b.sample_id, p.plane, CASE WHEN p.plane = 'image' THEN 0 ELSE p.channel END AS out_channel,
                 p.size, t.y, t.build, unnest(range(1, p.size + 1)) AS x, p.channel,
                 unnest(t.cells[1:p.size]) AS v
          FROM both_builds b, planes p
          LEFT JOIN stored_tensors t ON t.sample_id = b.sample_id AND t.plane = p.plane AND t.channel = p.channel
               AND t.y >= 0 AND t.y < p.size),
pairs AS (SELECT sample_id, plane, out_channel, channel, y, x,
                 coalesce(max(v::DOUBLE) FILTER (build = 'a'), 0) AS a, coalesce(max(v::DOUBLE) FILTER (build = 'b'), 0) AS b
          FROM cells WHERE y IS NOT NULL GROUP BY ALL),
sums AS (SELECT sample_id, plane, out_channel AS channel, sum(abs(a - b)) AS total, sum((a - b) * (a - b)) AS squares,
                count(*) FILTER (a <> b) AS unequal FROM pairs GROUP BY ALL),
outs AS (SELECT DISTINCT sample_id, plane, CASE WHEN plane = 'image' THEN 0 ELSE channel END AS channel,
                CASE WHEN plane = 'image' THEN 3 * 368 * 368 ELSE 46 * 46 END AS n,
                CASE WHEN plane = 'image' THEN 1 ELSE 255 END AS scale FROM both_builds, planes)
SELECT o.sample_id, o.plane, o.channel::INT AS channel, coalesce(total, 0) / n * scale AS mean_abs_diff,
       sqrt(coalesce(squares, 0) / n) * scale AS rms_diff, 1 - coalesce(unequal, 0) / n AS equal_share
FROM outs o LEFT JOIN sums s ON s.sample_id = o.sample_id AND s.plane = o.plane AND s.channel = o.channel
