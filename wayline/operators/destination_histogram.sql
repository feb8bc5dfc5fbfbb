WITH l AS (SELECT userid, 'country' AS dimension, country AS category FROM trip_orders WHERE country IS NOT NULL
           UNION ALL SELECT userid, 'continent', continent FROM trip_orders WHERE continent IS NOT NULL),
v AS (SELECT DISTINCT dimension, category FROM l),
u AS (SELECT DISTINCT userid FROM trip_orders),
c AS (SELECT userid, dimension, category, count(*) AS n FROM l GROUP BY ALL)
SELECT u.userid, v.dimension, v.category, coalesce(c.n, 0) AS orders
FROM u, v LEFT JOIN c ON c.userid = u.userid AND c.dimension = v.dimension AND c.category = v.category
