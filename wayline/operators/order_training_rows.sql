WITH o AS (SELECT DISTINCT orderid, userid, orderTime, orderType FROM trip_orders),
r AS (SELECT DISTINCT orderid, rating FROM order_reviews),
prior AS (
  SELECT o.orderid, count(p.orderid) AS prior_orders, count(*) FILTER (p.orderType = 1) AS prior_premium,
         max(p.orderTime) AS last_order, avg(r.rating) AS mean_rating
  FROM o LEFT JOIN o p ON p.userid = o.userid AND p.orderTime < o.orderTime LEFT JOIN r ON r.orderid = p.orderid
  GROUP BY o.orderid),
acts AS (
  SELECT o.orderid,
         count(*) FILTER (o.orderTime - a.actionTime <= 86400) AS actions_1d,
         count(*) FILTER (o.orderTime - a.actionTime <= 8 * 86400) AS actions_8d,
         count(*) FILTER (o.orderTime - a.actionTime <= 30 * 86400) AS actions_30d,
         count(*) FILTER (o.orderTime - a.actionTime <= 90 * 86400) AS actions_90d,
         arg_max(a.actionType, (a.actionTime, a.seq)) AS last_type, max(a.actionTime) AS last_action
  FROM o LEFT JOIN app_actions a ON a.userid = o.userid AND a.actionTime < o.orderTime
  GROUP BY o.orderid)
SELECT o.orderid, o.userid, o.orderTime, o.orderType, prior_orders, prior_premium, o.orderTime - last_order AS order_gap,
       mean_rating, actions_1d, actions_8d, actions_30d, actions_90d, last_type, o.orderTime - last_action AS action_gap
FROM o JOIN prior USING (orderid) JOIN acts USING (orderid)
