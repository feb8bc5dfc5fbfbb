WITH r AS (SELECT DISTINCT * FROM order_reviews),
o AS (SELECT DISTINCT orderid, orderType FROM trip_orders),
pieces AS (
  SELECT orderid, rating, 'tag' AS source, unnest(string_split(tags, '|')) AS term FROM r
  UNION ALL
  SELECT orderid, rating, 'keyword', unnest(regexp_extract_all(commentsKeyWords, '''([^'']*)''', 1)) FROM r
  WHERE commentsKeyWords LIKE '[%]'),
uses AS (SELECT DISTINCT orderid, rating, source, trim(term) AS term FROM pieces WHERE trim(term) <> '')
SELECT source, term, count(*) AS reviews, avg(rating) AS mean_rating,
       avg(rating) - (SELECT avg(rating) FROM r) AS rating_lift, avg((orderType = 1)::INT) AS premium_share
FROM uses LEFT JOIN o USING (orderid)
GROUP BY source, term
