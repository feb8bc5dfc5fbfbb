WITH a AS (SELECT max(orderTime) AS latest FROM trip_orders),
d AS (SELECT unnest([1, 2, 3, 5, 8, 13, 30, 60, 90]) AS days),
t AS (SELECT unnest([0, 1]) AS orderType),
u AS (SELECT DISTINCT userid FROM trip_orders),
c AS (SELECT o.userid, o.orderType, d.days, count(*) AS n
      FROM trip_orders o, a, d WHERE a.latest - o.orderTime <= d.days * 86400 GROUP BY ALL)
SELECT u.userid, t.orderType::INT AS orderType, d.days::INT AS days, c.n AS orders
FROM u, t, d LEFT JOIN c ON c.userid = u.userid AND c.orderType = t.orderType AND c.days = d.days
