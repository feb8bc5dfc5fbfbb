SELECT userid, total, premium, ordinary, premium / total AS premium_ratio, ordinary / total AS ordinary_ratio
FROM (SELECT userid, count(*) AS total, count(*) FILTER (WHERE orderType = 1) AS premium,
        count(*) FILTER (WHERE orderType = 0) AS ordinary FROM trip_orders GROUP BY userid)
