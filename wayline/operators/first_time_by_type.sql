WITH t AS (SELECT unnest(range(1, 10)) AS actionType),
u AS (SELECT userid, max(actionTime) AS e FROM app_actions GROUP BY userid),
m AS (SELECT userid, actionType, max(actionTime) AS l, min(actionTime) AS f FROM app_actions GROUP BY ALL)
SELECT u.userid, t.actionType::INT AS actionType, m0.f AS first_time,
  m0.f - m1.f AS diff_1,
  m0.f - m2.f AS diff_2,
  m0.f - m3.f AS diff_3,
  m0.f - m4.f AS diff_4
FROM u, t LEFT JOIN m m0 ON m0.userid = u.userid AND m0.actionType = t.actionType
LEFT JOIN m m1 ON m1.userid = u.userid AND m1.actionType = t.actionType - 1
LEFT JOIN m m2 ON m2.userid = u.userid AND m2.actionType = t.actionType - 2
LEFT JOIN m m3 ON m3.userid = u.userid AND m3.actionType = t.actionType - 3
LEFT JOIN m m4 ON m4.userid = u.userid AND m4.actionType = t.actionType - 4
