SELECT userid,
  NULLIF(count(*) FILTER (WHERE orderType = 0), 0) AS type_0_orders,
  CASE WHEN count(*) FILTER (WHERE orderType = 0) > 0 THEN 1 END::INT AS type_0_ever,
  NULLIF(count(*) FILTER (WHERE orderType = 1), 0) AS type_1_orders,
  CASE WHEN count(*) FILTER (WHERE orderType = 1) > 0 THEN 1 END::INT AS type_1_ever
FROM trip_orders GROUP BY userid
