WITH r AS (SELECT *, row_number() OVER (PARTITION BY userid, actionType ORDER BY actionTime DESC, seq DESC) AS rk FROM app_actions)
SELECT userid, actionType, rk::INT AS rank, actionTime AS time,
  actionTime - lead(actionTime, 1) OVER w AS lag_1, actionTime - lead(actionTime, 2) OVER w AS lag_2,
  actionTime - lead(actionTime, 3) OVER w AS lag_3, actionTime - lead(actionTime, 4) OVER w AS lag_4
FROM r WHERE rk <= 5 WINDOW w AS (PARTITION BY userid, actionType ORDER BY rk)
