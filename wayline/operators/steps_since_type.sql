WITH t AS (SELECT unnest(range(1, 10)) AS actionType),
r AS (SELECT userid, actionType, row_number() OVER (PARTITION BY userid ORDER BY actionTime DESC, seq DESC) AS rk FROM app_actions),
u AS (SELECT DISTINCT userid FROM app_actions),
m AS (SELECT userid, actionType, min(rk) AS rk FROM r GROUP BY ALL)
SELECT u.userid, t.actionType::INT AS actionType, (m.rk - 1)::INT AS steps
FROM u, t LEFT JOIN m ON m.userid = u.userid AND m.actionType = t.actionType
