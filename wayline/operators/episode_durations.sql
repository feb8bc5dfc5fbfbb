WITH m AS (SELECT *, last_value(CASE WHEN actionType IN (5, 6) THEN actionType END IGNORE NULLS)
      OVER (PARTITION BY userid ORDER BY actionTime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mk FROM app_actions),
f AS (SELECT *, coalesce(mk = 5, false) AS ob FROM m),
c AS (SELECT *, (ob AND actionType = 6)::INT AS cl FROM f),
s AS (SELECT *, sum(cl) OVER (PARTITION BY userid) - coalesce(sum(cl) OVER (PARTITION BY userid ORDER BY actionTime, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS episode FROM c),
e AS (SELECT userid, actionType, actionTime, seq, episode::INT AS episode FROM s WHERE ob OR actionType = 5)
SELECT userid, episode, max(actionTime) - min(actionTime) AS duration FROM e WHERE episode < 21 GROUP BY ALL
