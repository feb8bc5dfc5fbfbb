SELECT userid, max(rating)::DOUBLE AS rating_max, min(rating)::DOUBLE AS rating_min, avg(rating)::DOUBLE AS rating_mean, median(rating::DOUBLE) AS rating_median, stddev_samp(rating::DOUBLE) AS rating_std, sum(rating)::DOUBLE AS rating_sum, count(rating) AS rating_count, var_samp(rating) AS rating_var
FROM order_reviews GROUP BY userid
