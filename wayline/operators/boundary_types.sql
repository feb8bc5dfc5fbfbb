WITH r AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY actionTime DESC, seq DESC) AS rk FROM app_actions)
SELECT userid, arg_min(actionType, (actionTime, seq)) AS first_type,
  max(actionType) FILTER (WHERE rk = 1) AS last_1, max(actionType) FILTER (WHERE rk = 2) AS last_2,
  max(actionType) FILTER (WHERE rk = 3) AS last_3 FROM r GROUP BY userid
