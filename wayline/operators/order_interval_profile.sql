WITH o AS (SELECT userid, orderTime, row_number() OVER (PARTITION BY userid ORDER BY orderTime, orderid) AS pos FROM trip_orders),
g AS (SELECT userid, pos, (orderTime - lag(orderTime) OVER (PARTITION BY userid ORDER BY pos))::DOUBLE / 360 AS gap,
        count(*) OVER (PARTITION BY userid) - pos + 1 AS rk FROM o)
SELECT userid, min(gap) AS gap_min, avg(gap) AS gap_mean, var_pop(gap) AS gap_var,
  max(gap) FILTER (WHERE rk = 4) AS last_1, max(gap) FILTER (WHERE rk = 3) AS last_2,
  max(gap) FILTER (WHERE rk = 2) AS last_3, max(gap) FILTER (WHERE rk = 1) AS last_4,
  avg(gap) FILTER (WHERE rk <= 4) AS last_mean, var_pop(gap) FILTER (WHERE rk <= 4) AS last_var
FROM g GROUP BY userid
