WITH g AS (SELECT userid, actionTime, seq, actionTime - lag(actionTime) OVER (PARTITION BY userid ORDER BY actionTime, seq) AS gap
  FROM app_actions),
r AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY actionTime DESC, seq DESC) AS rk FROM g WHERE gap IS NOT NULL),
u AS (SELECT DISTINCT userid FROM app_actions)
SELECT u.userid, avg(gap)::DOUBLE AS gap_mean, var_samp(gap)::DOUBLE AS gap_var, min(gap) AS gap_min,
  arg_min(gap, (actionTime, seq)) AS first_gap,
  max(gap) FILTER (WHERE rk = 4) AS last_1, max(gap) FILTER (WHERE rk = 3) AS last_2,
  max(gap) FILTER (WHERE rk = 2) AS last_3, max(gap) FILTER (WHERE rk = 1) AS last_4,
  avg(gap) FILTER (WHERE rk <= 3)::DOUBLE AS last3_mean, var_samp(gap) FILTER (WHERE rk <= 3)::DOUBLE AS last3_var
FROM u LEFT JOIN r ON r.userid = u.userid GROUP BY u.userid
