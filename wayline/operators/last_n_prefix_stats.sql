-- Statistics of each user's newest k action types (k = 2..6) and newest k time gaps
-- (k = 2..5), rank 1 the newest by (actionTime, seq); NULL where there is no value.
WITH ranked AS (
    SELECT userid, actionType, actionTime,
           row_number() OVER (PARTITION BY userid ORDER BY actionTime DESC, seq DESC) AS rk
    FROM app_actions
), gaps AS (
    SELECT userid, rk, actionTime - lead(actionTime) OVER (PARTITION BY userid ORDER BY rk) AS gap
    FROM ranked
), vals AS (
    SELECT r.userid, 'type' AS series, t.k, CAST(r.actionType AS DOUBLE) AS v
    FROM ranked r, range(2, 7) t(k)
    WHERE r.rk <= t.k
    UNION ALL
    SELECT g.userid, 'gap' AS series, t.k, CAST(g.gap AS DOUBLE) AS v
    FROM gaps g, range(2, 6) t(k)
    WHERE g.rk <= t.k AND g.gap IS NOT NULL
), grid AS (
    SELECT u.userid, s.series, s.k
    FROM (SELECT DISTINCT userid FROM app_actions) u,
         (SELECT 'type' AS series, k FROM range(2, 7) t(k)
          UNION ALL SELECT 'gap' AS series, k FROM range(2, 6) t(k)) s
)
SELECT g.userid, g.series, CAST(g.k AS INTEGER) AS k,
       max(v.v) AS max, min(v.v) AS min, avg(v.v) AS mean, median(v.v) AS median,
       stddev_samp(v.v) AS std, sum(v.v) AS sum
FROM grid g
LEFT JOIN vals v ON v.userid = g.userid AND v.series = g.series AND v.k = g.k
GROUP BY g.userid, g.series, g.k
