"""Statistics of the time between a user's newest events of a type."""

from wayline.operators.sequences import type_last_n_lag_stats


def test_short_histories_have_statistics_of_what_is_there(spark):
    log = spark.createDataFrame([(1, 2, 10, 1), (1, 2, 14, 2), (1, 2, 24, 3), (1, 3, 5, 4)],
                                "userid bigint, actionType int, actionTime bigint, seq bigint")
    stats = type_last_n_lag_stats(log)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in stats.collect()}
    assert len(got) == 2 * 6
    assert got[1, 2, 1, 2] == (10.0, 4.0, 7.0, 7.0, 18 ** 0.5, 14.0)
    assert got[1, 2, 2, 2] == (14.0, 14.0, 14.0, 14.0, None, 14.0)
    assert got[1, 3, 1, 4] == (None,) * 6
    assert "lambda" not in stats._jdf.queryExecution().analyzed().toString()  # no function over arrays
