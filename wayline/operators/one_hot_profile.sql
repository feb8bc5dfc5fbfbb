WITH l AS (
  SELECT userid, 'gender' AS feature, gender AS value FROM user_profiles
  UNION ALL SELECT userid, 'province', province FROM user_profiles
  UNION ALL SELECT userid, 'age', age FROM user_profiles),
v AS (SELECT DISTINCT feature, value AS category FROM l WHERE value IS NOT NULL
      UNION SELECT f, '_NA_' FROM (VALUES ('gender'), ('province'), ('age')) t(f))
SELECT l.userid, l.feature, v.category,
  (CASE WHEN l.value IS NULL THEN v.category = '_NA_' ELSE l.value = v.category END)::INT AS indicator
FROM l JOIN v ON v.feature = l.feature
