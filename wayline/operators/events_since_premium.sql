SELECT e.userid, e.actionType, e.actionTime, e.seq FROM app_actions e
JOIN (SELECT userid, max(orderTime) AS p FROM trip_orders WHERE orderType = 1 GROUP BY userid) o ON o.userid = e.userid
WHERE e.actionTime >= o.p - 86400
