WITH a AS (SELECT max(actionTime) AS A FROM app_actions),
t AS (SELECT unnest(range(1, 10)) AS actionType),
u AS (SELECT DISTINCT userid FROM app_actions),
m AS (SELECT userid, actionType, max(actionTime) AS l FROM app_actions GROUP BY ALL)
SELECT u.userid, t.actionType::INT AS actionType, a.A - m.l AS recency
FROM u, t, a LEFT JOIN m ON m.userid = u.userid AND m.actionType = t.actionType
