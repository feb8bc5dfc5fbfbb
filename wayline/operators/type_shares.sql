WITH t AS (SELECT unnest(range(1, 10)) AS actionType),
u AS (SELECT userid, count(*) AS n FROM app_actions GROUP BY userid),
ut AS (SELECT userid, actionType, count(*) AS n FROM app_actions GROUP BY ALL),
tot AS (SELECT actionType, count(*) AS n FROM app_actions GROUP BY ALL)
SELECT u.userid, t.actionType::INT AS actionType, ut.n / u.n AS person_pct, ut.n / tot.n AS tol_pct
FROM u, t LEFT JOIN ut ON ut.userid = u.userid AND ut.actionType = t.actionType
LEFT JOIN tot ON tot.actionType = t.actionType
