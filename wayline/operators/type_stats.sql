SELECT userid, max(actionType)::DOUBLE AS type_max, min(actionType)::DOUBLE AS type_min, avg(actionType)::DOUBLE AS type_mean, median(actionType::DOUBLE) AS type_median, stddev_samp(actionType::DOUBLE) AS type_std, sum(actionType)::DOUBLE AS type_sum FROM app_actions GROUP BY userid
