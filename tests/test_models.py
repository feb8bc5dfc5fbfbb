"""Boosted purchase model on a planted signal: prepared features keep missing values
distinguishable, cross-validation reports every candidate round count, and the fitted model
ranks held-out users by the planted rule."""

from pyspark.sql import functions as F

from wayline.models import boosting as Bo
from wayline.models.metrics import roc_auc


def _planted(spark, n=600):
    # Made-up users: the label is 1 exactly when x1 > 0.5; x2 is noise; x3 is missing
    # for a third of the users and carries no signal.
    df = spark.range(n).select(
        F.col("id").alias("userid"),
        F.rand(1).alias("x1"), F.rand(2).alias("x2"),
        F.when(F.col("id") % 3 == 0, F.lit(None).cast("double")).otherwise(F.rand(3)).alias("x3"))
    return df.withColumn("label", (F.col("x1") > 0.5).cast("double")).withColumn("split", F.lit("train"))


def test_prepare_fills_missing_below_range_with_flags(spark):
    ready, names = Bo.prepare(_planted(spark), ["x1", "x2", "x3"], flags=True)
    assert names == ["x1", "x1__missing", "x2", "x2__missing", "x3", "x3__missing"]
    r = ready.filter(F.col("userid") == 0).first()
    assert r["x3"] == Bo.SENTINEL and r["x3__missing"] == 1.0 and r["x1__missing"] == 0.0


def test_planted_signal_is_learned(spark):
    ready, names = Bo.prepare(_planted(spark), ["x1", "x2", "x3"])
    preset = Bo.Preset(max_depth=3, step_size=0.3, rounds=(5, 10), folds=3, seed=5)
    table, best = Bo.cross_validate_rounds(ready, names, preset)
    rows = {r["rounds"]: r for r in table.collect()}
    assert set(rows) == {5, 10} and best in rows and rows[best]["chosen"]
    assert all(r["auc_mean"] > 0.95 for r in rows.values())
    train, held = ready.filter(F.col("userid") % 5 != 0), ready.filter(F.col("userid") % 5 == 0)
    model = Bo.fit(train, names, best, preset)
    scored = Bo.score(model, held, name="score").join(held.select("userid", "label"), "userid")
    assert roc_auc(scored, "label", "score") > 0.97
