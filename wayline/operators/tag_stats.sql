WITH r AS (SELECT row_number() OVER () AS rid, userid, tags FROM order_reviews),
s AS (SELECT DISTINCT rid, userid, unnest(string_split(tags, '|')) AS tag FROM r WHERE tags IS NOT NULL),
v AS (SELECT DISTINCT tag FROM s WHERE tag <> ''),
u AS (SELECT userid, count(*) AS n FROM order_reviews GROUP BY userid),
h AS (SELECT userid, tag, count(*) AS c FROM s WHERE tag <> '' GROUP BY ALL),
x AS (SELECT u.userid, v.tag, coalesce(h.c, 0) AS s, u.n FROM u, v LEFT JOIN h ON h.userid = u.userid AND h.tag = v.tag)
SELECT userid, tag, s / n AS tag_mean, s AS tag_sum, n AS tag_count,
  CASE WHEN n > 1 THEN sqrt(s * (n - s) / (n * (n - 1))) END AS tag_std FROM x
