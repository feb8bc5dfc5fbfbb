SELECT userid, actionType, count(*) AS actions, max(actionTime) AS last_time
FROM app_actions WHERE actionType BETWEEN 1 AND 9 GROUP BY userid, actionType
