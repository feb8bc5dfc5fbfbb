WITH s AS (SELECT unnest(range(1, 7)) AS stage),
c AS (SELECT unnest(range(0, 57)) AS channel),
l AS (SELECT unnest(range(0, 46)) AS y),
i AS (SELECT unnest(range(1, 47)) AS i),
held AS (SELECT DISTINCT sample_id FROM predicted_maps
         WHERE sample_id IN (SELECT sample_id FROM stored_tensors WHERE build = 'a')),
t AS (SELECT * FROM stored_tensors WHERE build = 'a' AND plane = 'layer'),
m AS (SELECT * FROM stored_tensors WHERE build = 'a' AND plane = 'mask' AND channel = 0),
lines AS (SELECT held.sample_id, s.stage, c.channel, p.cells AS p, t.cells AS t, m.cells AS m
          FROM held, s, c, l
          LEFT JOIN predicted_maps p ON p.sample_id = held.sample_id AND p.stage = s.stage AND p.channel = c.channel AND p.y = l.y
          LEFT JOIN t ON t.sample_id = held.sample_id AND t.channel = c.channel AND t.y = l.y
          LEFT JOIN m ON m.sample_id = held.sample_id AND m.y = l.y)
SELECT sample_id, stage::INT AS stage, CASE WHEN channel < 38 THEN 1 ELSE 2 END AS branch,
       sum(pow(coalesce(p[i]::DOUBLE, 0) * coalesce(m[i]::DOUBLE, 0) - coalesce(t[i]::DOUBLE, 0), 2)) / 2 AS loss
FROM lines, i GROUP BY ALL
