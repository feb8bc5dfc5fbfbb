WITH t AS (SELECT unnest(range(1, 10)) AS actionType),
u AS (SELECT userid, max(actionTime) AS e FROM app_actions GROUP BY userid),
m AS (SELECT userid, actionType, max(actionTime) AS l, min(actionTime) AS f FROM app_actions GROUP BY ALL)
SELECT u.userid, t.actionType::INT AS actionType, u.e - m.l AS from_last, u.e - m.f AS from_first
FROM u, t LEFT JOIN m ON m.userid = u.userid AND m.actionType = t.actionType
