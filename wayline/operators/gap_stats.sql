WITH g AS (SELECT userid,
    actionTime - lag(actionTime) OVER w AS tg, actionType - lag(actionType) OVER w AS yg
  FROM app_actions WINDOW w AS (PARTITION BY userid ORDER BY actionTime, seq))
SELECT userid, max(tg)::DOUBLE AS time_gap_max, min(tg)::DOUBLE AS time_gap_min, avg(tg)::DOUBLE AS time_gap_mean, median(tg::DOUBLE) AS time_gap_median, stddev_samp(tg::DOUBLE) AS time_gap_std, sum(tg)::DOUBLE AS time_gap_sum, max(yg)::DOUBLE AS type_gap_max, min(yg)::DOUBLE AS type_gap_min, avg(yg)::DOUBLE AS type_gap_mean, median(yg::DOUBLE) AS type_gap_median, stddev_samp(yg::DOUBLE) AS type_gap_std, sum(yg)::DOUBLE AS type_gap_sum FROM g GROUP BY userid
