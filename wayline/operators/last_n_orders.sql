SELECT userid, rk::INT AS rank, orderid, orderTime, orderType FROM (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY orderTime DESC, orderid DESC) AS rk
  FROM (SELECT DISTINCT * FROM trip_orders)) WHERE rk <= 5
