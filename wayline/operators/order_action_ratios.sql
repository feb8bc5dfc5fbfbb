WITH a AS (SELECT userid, count(*) AS n,
    count(*) FILTER (WHERE actionType = 5) AS n5, count(*) FILTER (WHERE actionType = 6) AS n6,
    count(*) FILTER (WHERE actionType = 7) AS n7, count(*) FILTER (WHERE actionType = 8) AS n8
  FROM app_actions GROUP BY userid),
o AS (SELECT userid, count(*) FILTER (WHERE orderType = 1) AS p FROM trip_orders GROUP BY userid)
SELECT coalesce(a.userid, o.userid) AS userid,
  coalesce(o.p, 0) / (coalesce(a.n, 0) + 1) AS ratio_all,
  coalesce(o.p, 0) / (coalesce(a.n5, 0) + 1) AS ratio_5,
  coalesce(o.p, 0) / (coalesce(a.n6, 0) + 1) AS ratio_6,
  coalesce(o.p, 0) / (coalesce(a.n7, 0) + 1) AS ratio_7,
  coalesce(o.p, 0) / (coalesce(a.n8, 0) + 1) AS ratio_8
FROM a FULL OUTER JOIN o ON a.userid = o.userid
