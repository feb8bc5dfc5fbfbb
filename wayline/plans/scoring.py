"""Premium-purchase scoring: tables to features, rounds by k-fold AUC, fit, score, reports."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import boosting as Bo
from ..models.metrics import auc_table, precision_recall_f1, roc_auc
from ..session import scratch_path
from ..sources.tables import BEHAVIOUR_TABLES, read_tables
from .blocks import save_block
from .matrices import scoring_matrix


@dataclass
class ScoringRun:
    predictions: DataFrame
    rounds: DataFrame
    importance: DataFrame
    chosen_rounds: int


def prepared_matrix(spark: SparkSession, base: str, fmt: str = "parquet") -> tuple[DataFrame, list[str]]:
    """The scoring matrix with sentinel-filled features, persisted.

    It is stored first. Training runs hundreds of small jobs over it, and each task reports to the driver: read back, the matrix has as
    many parts as there are cores to read them, not one per shuffle partition.
    """
    t = read_tables(spark, base, BEHAVIOUR_TABLES, fmt)
    m = scoring_matrix(t, store=True)
    feats = Bo.feature_columns(m)
    ready, names = Bo.prepare(m, feats)
    stored = save_block(ready, scratch_path(spark, "scoring-matrix"))
    return stored.persist(StorageLevel.MEMORY_AND_DISK), names


def labelled_train(data: DataFrame) -> DataFrame:
    """Train users that carry a label (a train row without one can be neither learned from nor
    scored against), with the label as a double."""
    return data.filter((F.col("split") == "train") & F.col("label").isNotNull()).withColumn(
        "label", F.col("label").cast("double"))


def run_scoring(spark: SparkSession, base: str, out_dir: str, preset: Bo.Preset = Bo.SHALLOW) -> ScoringRun:
    """Fit on the train users, choose the rounds by k-fold AUC, score the test users, and
    write ``predictions.csv`` (userid,orderType), ``rounds.csv`` and ``importance.csv``."""
    data, names = prepared_matrix(spark, base)
    train = labelled_train(data)
    test = data.filter(F.col("split") == "test")
    rounds, best = Bo.cross_validate_rounds(train, names, preset)
    model = Bo.fit(train, names, best, preset)
    preds = Bo.score(model, test)
    preds.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "predictions.csv"))
    rounds.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "rounds.csv"))
    imp = Bo.split_counts(model, names, scratch_path(spark, "gbt-model"))
    imp.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "importance.csv"))
    read_back = spark.read.schema("userid long, orderType double").option("header", True).csv(
        os.path.join(out_dir, "predictions.csv"))
    return ScoringRun(read_back, rounds, imp, best)


def holdout_aucs(spark: SparkSession, base: str, preset: Bo.Preset = Bo.SHALLOW, parts: int = 5) -> list[float | None]:
    """AUC on each of ``parts`` parts of the train users, of a model fitted on the others."""
    data, names = prepared_matrix(spark, base)
    train = Bo.fold_column(labelled_train(data), parts, preset.seed)

    def held_out(part: int) -> float | None:
        model = Bo.fit(train.filter(F.col("fold") != part), names, max(preset.rounds), preset)
        held = train.filter(F.col("fold") == part)
        return roc_auc(Bo.score(model, held, key="label", name="score"))

    with ThreadPoolExecutor(parts) as pool:
        found = list(pool.map(held_out, range(parts)))
    data.unpersist()
    return found


def premium_share_scores(spine: DataFrame, od: DataFrame) -> DataFrame:
    """(label, score) of every labelled train user; the score is the user's share of premium
    orders, 0 without orders."""
    share = od.groupBy("userid").agg(F.avg((F.col("orderType") == 1).cast("double")).alias("_s"))
    train = spine.filter((F.col("split") == "train") & F.col("orderType").isNotNull())
    return train.join(share, "userid", "left").select(
        F.col("orderType").cast("double").alias("label"), F.coalesce(F.col("_s"), F.lit(0.0)).alias("score"))


def premium_share_auc(spark: SparkSession, spine: DataFrame, od: DataFrame) -> DataFrame:
    """AUC of the train label against each train user's share of premium orders: a sanity metric
    of the label. One row: auc, n_pos, n_neg."""
    return auc_table(spark, premium_share_scores(spine, od))


def premium_share_hits(spine: DataFrame, od: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and F1 of calling a user a buyer when at least
    ``threshold`` of their orders were premium."""
    scored = premium_share_scores(spine, od).withColumn("prediction", (F.col("score") >= threshold).cast("double"))
    return precision_recall_f1(scored)
