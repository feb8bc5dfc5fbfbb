WITH o AS (SELECT DISTINCT orderid, userid, orderType FROM trip_orders),
c AS (SELECT DISTINCT orderid, userid, rating FROM order_reviews),
texts AS (
  SELECT split, feature, nullif(trim(v), '') AS v
  FROM (SELECT s.split, unnest(['gender', 'province', 'age']) AS feature, unnest([p.gender, p.province, p.age]) AS v
        FROM user_spine s LEFT JOIN user_profiles p USING (userid))),
per_user AS (
  SELECT userid, 'type_' || actionType AS feature, count(*)::DOUBLE AS v FROM app_actions WHERE actionType BETWEEN 1 AND 9 GROUP BY ALL
  UNION ALL SELECT userid, 'orders', count(*) FROM o GROUP BY userid
  UNION ALL SELECT userid, 'premium_orders', count(*) FROM o WHERE orderType = 1 GROUP BY userid
  UNION ALL SELECT userid, 'mean_rating', avg(rating) FROM c GROUP BY userid),
names AS (SELECT unnest(['type_1', 'type_2', 'type_3', 'type_4', 'type_5', 'type_6', 'type_7', 'type_8', 'type_9',
                         'orders', 'premium_orders', 'mean_rating']) AS feature),
numbers AS (SELECT s.split, n.feature, u.v FROM user_spine s CROSS JOIN names n LEFT JOIN per_user u USING (userid, feature)),
points AS (SELECT DISTINCT feature, v AS x FROM numbers WHERE v IS NOT NULL),
below AS (
  SELECT feature, x, avg((v <= x)::INT) FILTER (split = 'train') AS a, avg((v <= x)::INT) FILTER (split = 'test') AS b
  FROM points JOIN numbers USING (feature) GROUP BY feature, x),
shares AS (
  SELECT feature, v, count(*) FILTER (split = 'train') / sum(count(*) FILTER (split = 'train')) OVER (PARTITION BY feature) AS a,
         count(*) FILTER (split = 'test') / sum(count(*) FILTER (split = 'test')) OVER (PARTITION BY feature) AS b
  FROM texts WHERE v IS NOT NULL GROUP BY feature, v),
distances AS (SELECT feature, max(abs(a - b)) AS distance FROM below GROUP BY feature
              UNION ALL SELECT feature, sum(abs(a - b)) / 2 FROM shares GROUP BY feature),
both_kinds AS (SELECT split, feature, v IS NULL AS missing, v AS number FROM numbers
               UNION ALL SELECT split, feature, v IS NULL, NULL FROM texts)
SELECT feature, avg(missing::INT) FILTER (split = 'train') AS train_null, avg(missing::INT) FILTER (split = 'test') AS test_null,
       avg(number) FILTER (split = 'train') AS train_mean, avg(number) FILTER (split = 'test') AS test_mean,
       any_value(distance) AS distance
FROM both_kinds LEFT JOIN distances USING (feature) GROUP BY feature
