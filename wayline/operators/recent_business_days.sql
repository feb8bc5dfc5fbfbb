WITH d AS (SELECT CAST(to_timestamp(max(actionTime)) AT TIME ZONE 'UTC' AS DATE) AS D FROM app_actions),
w AS (SELECT CAST(x AS DATE) AS day FROM d, generate_series(d.D - INTERVAL 90 DAY, d.D, INTERVAL 1 DAY) s(x)
      WHERE isodow(x) <= 5 ORDER BY day DESC LIMIT 40),
c AS (SELECT epoch(min(day)::TIMESTAMP)::BIGINT AS cutoff FROM w)
SELECT userid, actionType, actionTime, seq FROM app_actions, c WHERE actionTime >= c.cutoff
