SELECT userid,
  NULLIF(regexp_replace(gender, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS gender,
  NULLIF(regexp_replace(province, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS province,
  NULLIF(regexp_replace(age, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS age
FROM user_profiles
