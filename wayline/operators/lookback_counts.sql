WITH a AS (SELECT max(actionTime) AS A FROM app_actions),
d AS (SELECT unnest([1, 2, 3, 5, 8, 13, 30, 60, 90]) AS days),
t AS (SELECT unnest(range(1, 10)) AS actionType),
u AS (SELECT DISTINCT userid FROM app_actions),
c AS (SELECT e.userid, e.actionType, d.days, count(*) AS n
      FROM app_actions e, a, d WHERE a.A - e.actionTime <= d.days * 86400 GROUP BY ALL)
SELECT u.userid, t.actionType::INT AS actionType, d.days::INT AS days, c.n AS actions
FROM u, t, d LEFT JOIN c ON c.userid = u.userid AND c.actionType = t.actionType AND c.days = d.days
