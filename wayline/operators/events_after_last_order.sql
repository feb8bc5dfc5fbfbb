SELECT e.userid, e.actionType, e.actionTime, e.seq FROM app_actions e
LEFT JOIN (SELECT userid, max(orderTime) AS m FROM trip_orders GROUP BY userid) o ON o.userid = e.userid
WHERE o.m IS NULL OR e.actionTime > o.m + 30
