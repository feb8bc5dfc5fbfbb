"""The incremental action profile equals the batch profile over the same rows, also when
files arrive in two installments and the second run resumes from the checkpoint."""

import os

from pyspark.sql import functions as F

from wayline.sources.tables import read_table
from wayline.streaming.action_profile import current_profile, running_profile, start_profile_stream

from .compare import rows


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_matches_batch_across_arrivals(spark, sf0001, tmp_path):
    ev = read_table(spark, sf0001, "app_actions")
    source, changelog, ckpt = (str(tmp_path / d) for d in ("landing", "changelog", "ckpt"))
    os.makedirs(source)
    # Files arrive by position in the log: two now, one later (the late tail of the log
    # lands last, as it does in the source system).
    cut1, cut2 = ev.approxQuantile("seq", [0.4, 0.8], 0.0)
    _land(ev.filter(F.col("seq") < cut1), source, "part-a")
    _land(ev.filter((F.col("seq") >= cut1) & (F.col("seq") < cut2)), source, "part-b")
    start_profile_stream(spark, source + "/*", changelog, ckpt).awaitTermination(300)
    first = current_profile(spark, changelog)
    expect_first = running_profile(ev.filter(F.col("seq") < cut2))
    cols = first.columns
    assert rows(first.toPandas(), cols) == rows(expect_first.toPandas()[cols], cols)

    _land(ev.filter(F.col("seq") >= cut2), source, "part-c")
    start_profile_stream(spark, source + "/*", changelog, ckpt).awaitTermination(300)
    got = current_profile(spark, changelog)
    expect = running_profile(ev)
    assert rows(got.toPandas(), cols) == rows(expect.toPandas()[cols], cols)


def test_running_profile_counts_copies_and_nulls_missing_types(spark):
    # Made-up rows: user 1 has a repeated row, user 2 has only type 5.
    ev = spark.createDataFrame(
        [(1, 1, 100, 1), (1, 1, 100, 2), (1, 6, 200, 3), (2, 5, 50, 4)],
        "userid bigint, actionType int, actionTime bigint, seq bigint")
    got = {r["userid"]: r for r in running_profile(ev).collect()}
    assert got[1]["type_1_count"] == 2 and got[1]["type_6_count"] == 1 and got[1]["type_5_count"] is None
    assert got[1]["type_6_last_time"] == 200 and got[1]["last_time"] == 200
    assert got[2]["type_5_count"] == 1 and got[2]["type_1_count"] is None
