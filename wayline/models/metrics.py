"""Classification metrics computed as Spark jobs."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import count_when_zero


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> float | None:
    """Area under the ROC curve; tied scores count half. None when a class is empty.

    Uses Spark's exact (un-binned, ``numBins=0``) curve: the scores are sorted by a
    distributed sort and only per-partition counts reach the driver.
    """
    counts = scored.agg(count_when_zero(F.col(label) == 1).alias("p"), count_when_zero(F.col(label) == 0).alias("n")).first()
    if counts["p"] == 0 or counts["n"] == 0:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                           F.col(label).cast("double").alias(label))))


def auc_table(spark: SparkSession, scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: auc, n_pos, n_neg."""
    c = scored.agg(count_when_zero(F.col(label) == 1).alias("n_pos"), count_when_zero(F.col(label) == 0).alias("n_neg")).first()
    auc = roc_auc(scored, label, score) if c["n_pos"] and c["n_neg"] else None
    return spark.createDataFrame([(auc, c["n_pos"], c["n_neg"])], "auc double, n_pos bigint, n_neg bigint")


def precision_recall_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                        positive: float = 1.0) -> DataFrame:
    """Binary confusion counts, precision, recall and F1 for one positive class; a ratio over 0 is NULL."""
    y, p = F.col(label) == positive, F.col(prediction) == positive
    c = scored.agg(count_when_zero(y & p).alias("tp"), count_when_zero(~y & p).alias("fp"),
                   count_when_zero(y & ~p).alias("fn"), count_when_zero(~y & ~p).alias("tn"))
    prec = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    rec = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    return c.select("*", prec.alias("precision"), rec.alias("recall"),
                    F.try_divide(2.0 * F.col("tp"), (2 * F.col("tp") + F.col("fp") + F.col("fn")).cast("double")).alias("f1"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose predicted class equals the label."""
    return scored.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")).alias("accuracy"))


def cross_entropy(scored: DataFrame, label: str = "label", probability: str = "probability") -> DataFrame:
    """Summed and mean cross-entropy of the true class probability."""
    from pyspark.ml.functions import vector_to_array
    p = F.get(vector_to_array(F.col(probability)), F.col(label).cast("int"))
    ce = -F.log(F.greatest(p, F.lit(1e-15)))
    return scored.agg(F.sum(ce).alias("cross_entropy_sum"), F.avg(ce).alias("cross_entropy_mean"))


def accuracy_and_cross_entropy(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                               probability: str = "probability") -> DataFrame:
    """Accuracy and summed and mean cross-entropy in one aggregate (one pass, one row)."""
    from pyspark.ml.functions import vector_to_array
    p = F.get(vector_to_array(F.col(probability)), F.col(label).cast("int"))
    ce = -F.log(F.greatest(p, F.lit(1e-15)))
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return scored.agg(F.avg(hit).alias("accuracy"), F.sum(ce).alias("cross_entropy_sum"),
                      F.avg(ce).alias("cross_entropy_mean"))
