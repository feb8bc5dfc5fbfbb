WITH s AS (SELECT regexp_split_to_array(regexp_replace(line, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+') AS f,
                  regexp_replace(line, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t
           FROM face_manifest)
SELECT f[1] AS path, CAST(f[2] AS INTEGER) AS label
FROM s WHERE t <> '' AND len(f) = 2 AND regexp_full_match(f[2], '0*[0-5]')
