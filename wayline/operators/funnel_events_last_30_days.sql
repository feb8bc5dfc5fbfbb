SELECT userid, actionType, actionTime, seq FROM app_actions, (SELECT max(actionTime) AS A FROM app_actions) a
WHERE actionType BETWEEN 5 AND 9 AND a.A - actionTime <= 2592000
