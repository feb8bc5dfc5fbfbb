SELECT userid,
  CAST(NULLIF(count(*) FILTER (WHERE actionType = 1), 0) AS BIGINT) AS type_1_count,
  CAST(NULLIF(count(*) FILTER (WHERE actionType = 2), 0) AS BIGINT) AS type_2_count,
  CAST(NULLIF(count(*) FILTER (WHERE actionType = 3), 0) AS BIGINT) AS type_3_count,
  CAST(NULLIF(count(*) FILTER (WHERE actionType = 4), 0) AS BIGINT) AS type_4_count,
  CAST(NULLIF(count(*) FILTER (WHERE actionType = 5), 0) AS BIGINT) AS type_5_count,
  CAST(NULLIF(count(*) FILTER (WHERE actionType = 6), 0) AS BIGINT) AS type_6_count,
  CAST(NULLIF(count(*) FILTER (WHERE actionType = 7), 0) AS BIGINT) AS type_7_count,
  CAST(NULLIF(count(*) FILTER (WHERE actionType = 8), 0) AS BIGINT) AS type_8_count,
  CAST(NULLIF(count(*) FILTER (WHERE actionType = 9), 0) AS BIGINT) AS type_9_count
FROM app_actions GROUP BY userid
