WITH g AS (SELECT *, actionTime - lag(actionTime) OVER (PARTITION BY userid ORDER BY actionTime, seq) AS gap FROM app_actions),
b AS (SELECT userid, max((actionTime, seq)) AS brk FROM g WHERE gap > 86400 GROUP BY userid)
SELECT g.userid, g.actionType, g.actionTime, g.seq FROM g LEFT JOIN b ON b.userid = g.userid
WHERE b.brk IS NULL OR (g.actionTime, g.seq) >= b.brk
