WITH v AS (
  SELECT 'gender' AS f, gender AS c FROM user_profiles WHERE gender IS NOT NULL
  UNION SELECT 'province', province FROM user_profiles WHERE province IS NOT NULL
  UNION SELECT 'age', age FROM user_profiles WHERE age IS NOT NULL),
r AS (SELECT f, c, (row_number() OVER (PARTITION BY f ORDER BY c) - 1)::INT AS code FROM v)
SELECT p.userid,
  coalesce(g.code, -1)::INT AS gender_code, coalesce(pr.code, -1)::INT AS province_code, coalesce(a.code, -1)::INT AS age_code
FROM user_profiles p
LEFT JOIN r g ON g.f = 'gender' AND g.c = p.gender
LEFT JOIN r pr ON pr.f = 'province' AND pr.c = p.province
LEFT JOIN r a ON a.f = 'age' AND a.c = p.age
