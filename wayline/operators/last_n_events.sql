WITH r AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY actionTime DESC, seq DESC) AS rk FROM app_actions),
d AS (SELECT userid, rk, actionType, actionTime,
        actionType - lead(actionType) OVER (PARTITION BY userid ORDER BY rk) AS td,
        actionTime - lead(actionTime) OVER (PARTITION BY userid ORDER BY rk) AS md
      FROM r WHERE rk <= 7)
SELECT userid, rk::INT AS rank, actionType, actionTime,
  CASE WHEN rk < 6 THEN td::INT END AS type_diff, CASE WHEN rk < 6 THEN md END AS time_diff
FROM d WHERE rk <= 6
