WITH a AS (SELECT userid, arg_max(actionType, (actionTime, seq)) AS last_action_type FROM app_actions GROUP BY userid),
o AS (SELECT userid, arg_max(orderType, (orderTime, orderid)) AS last_order_type FROM trip_orders GROUP BY userid)
SELECT coalesce(a.userid, o.userid) AS userid, a.last_action_type, o.last_order_type
FROM a FULL OUTER JOIN o ON a.userid = o.userid
