WITH shares AS (SELECT userid, avg((orderType = 1)::INT) AS share FROM trip_orders GROUP BY userid),
p AS (SELECT s.orderType = 1 AS bought, coalesce(share, 0) >= 0.5 AS guessed
      FROM user_spine s LEFT JOIN shares USING (userid) WHERE split = 'train' AND s.orderType IS NOT NULL),
c AS (SELECT count(*) FILTER (bought AND guessed) AS tp, count(*) FILTER (NOT bought AND guessed) AS fp,
             count(*) FILTER (bought AND NOT guessed) AS fn, count(*) FILTER (NOT bought AND NOT guessed) AS tn FROM p)
SELECT tp, fp, fn, tn, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1 FROM c
