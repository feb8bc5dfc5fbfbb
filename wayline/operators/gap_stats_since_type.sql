WITH o AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY actionTime, seq) AS pos FROM app_actions),
n AS (SELECT userid, actionType, max(pos) AS p FROM o GROUP BY ALL),
g AS (SELECT userid, pos, (actionTime - lag(actionTime) OVER (PARTITION BY userid ORDER BY pos))::DOUBLE AS gap FROM o),
x AS (SELECT n.userid, n.actionType, g.gap FROM n LEFT JOIN g ON g.userid = n.userid AND g.pos > n.p + 1)
SELECT userid, actionType, avg(gap) AS gap_mean, var_samp(gap) AS gap_var, min(gap) AS gap_min, max(gap) AS gap_max,
  avg(gap) * var_samp(gap) AS mean_x_var FROM x GROUP BY ALL
