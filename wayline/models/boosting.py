"""Boosted-tree purchase model: feature assembly, round selection by k-fold AUC, scoring,
and split-count feature importance.

Missing features stay meaningful in this domain (no order, no comment), but Spark's
trees reject NaN, so every missing value becomes a below-range sentinel: one split then
separates "missing" from every real value, which is what a separate missing flag would
add, at half the feature width.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENTINEL = -1.0e9


@dataclass(frozen=True)
class Preset:
    """Tree settings: depth, learning rate, row sampling, rounds to try, folds, seed."""

    max_depth: int = 2
    step_size: float = 0.1
    subsampling: float = 0.7
    min_per_node: int = 20
    rounds: tuple = tuple(range(5, 41, 5))
    folds: int = 3
    seed: int = 1024


SHALLOW = Preset()
DEEP = Preset(max_depth=8, step_size=0.05, rounds=(40, 80), folds=5, seed=27)
LEAFY = Preset(max_depth=7, step_size=0.05, subsampling=0.7, rounds=(50, 100), folds=5, seed=7)


def feature_columns(matrix: DataFrame, exclude=("userid", "label", "orderType", "split")) -> list[str]:
    """Numeric columns of the matrix that may be used as features (ids and label never)."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.BooleanType)
    return [f.name for f in matrix.schema.fields if f.name not in exclude and isinstance(f.dataType, numeric)]


def prepare(matrix: DataFrame, features: list[str], flags: bool = False) -> tuple[DataFrame, list[str]]:
    """Sentinel-filled doubles (plus 0/1 missing flags when ``flags``); returns the frame and
    the final feature list."""
    cols, names = [], []
    for c in features:
        x = F.col(c).cast("double")
        cols.append(F.coalesce(F.when(~F.isnan(x), x), F.lit(SENTINEL)).alias(c))
        names.append(c)
        if flags:
            flag = f"{c}__missing"
            cols.append((x.isNull() | F.isnan(x)).cast("double").alias(flag))
            names.append(flag)
    keep = [c for c in matrix.columns if c not in features]
    return matrix.select(*keep, *cols), names


def fold_column(df: DataFrame, k: int, seed: int, key: str = "userid") -> DataFrame:
    """Deterministic fold id 0..k-1 from a hash of the key (stable under retries)."""
    return df.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(k)).cast("int"))


def _gbt(p: Preset) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", maxDepth=p.max_depth, stepSize=p.step_size,
                         subsamplingRate=p.subsampling, seed=p.seed, maxBins=32,
                         minInstancesPerNode=p.min_per_node)


def staged_margins(model: PipelineModel, df: DataFrame, rounds) -> DataFrame:
    """Add ``margin_{r}`` for each r in ``rounds``: the boosted margin of the first r trees.

    Each tree of the fitted ensemble is applied as its own JVM-side model, so the margins
    of every prefix come from one fit instead of one fit per round count.
    """
    assembled = model.stages[0].transform(df)
    gbt = model.stages[-1]
    trees, weights = gbt.trees, gbt.treeWeights
    out = assembled
    for i, tree in enumerate(trees[:max(rounds)]):
        out = tree.copy().setPredictionCol(f"_tree{i}").transform(out)
    margins = []
    for r in rounds:
        terms = [F.col(f"_tree{i}") * float(weights[i]) for i in range(min(r, len(trees)))]
        margins.append(sum(terms[1:], terms[0]).alias(f"margin_{r}"))
    return out.select(*df.columns, *margins)


def cross_validate_rounds(train: DataFrame, features: list[str], preset: Preset = SHALLOW) -> tuple[DataFrame, int]:
    """k-fold AUC for each candidate number of rounds; returns (table, best rounds).

    Each fold is fitted once with the largest round count and every candidate is scored
    from the staged margins; folds are fitted concurrently. The table has one row per
    candidate: rounds, auc_mean, auc_std, chosen.
    """
    from concurrent.futures import ThreadPoolExecutor
    from statistics import mean, stdev

    data = fold_column(train, preset.folds, preset.seed).persist(StorageLevel.MEMORY_AND_DISK)
    rounds = sorted(preset.rounds)
    evaluator = BinaryClassificationEvaluator(labelCol="label", numBins=0)

    def one_fold(k):
        model = fit(data.filter(F.col("fold") != k), features, max(rounds), preset)
        staged = staged_margins(model, data.filter(F.col("fold") == k).select("label", *features), rounds)
        staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
        aucs = [evaluator.setRawPredictionCol(f"margin_{r}").evaluate(staged) for r in rounds]
        staged.unpersist()
        return aucs

    with ThreadPoolExecutor(max_workers=preset.folds) as pool:
        per_fold = list(pool.map(one_fold, range(preset.folds)))
    data.unpersist()
    means = [mean(f[i] for f in per_fold) for i in range(len(rounds))]
    stds = [stdev(f[i] for f in per_fold) if len(per_fold) > 1 else 0.0 for i in range(len(rounds))]
    best = max(range(len(rounds)), key=lambda i: means[i])
    rows = [(int(r), float(m), float(s), i == best) for i, (r, m, s) in enumerate(zip(rounds, means, stds))]
    table = train.sparkSession.createDataFrame(rows, "rounds int, auc_mean double, auc_std double, chosen boolean")
    return table, int(rounds[best])


def fit(train: DataFrame, features: list[str], rounds: int, preset: Preset = SHALLOW) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, _gbt(preset).setMaxIter(rounds)]).fit(train)


def score(model: PipelineModel, df: DataFrame, key: str = "userid", name: str = "orderType") -> DataFrame:
    """Positive-class probability per row."""
    out = model.transform(df)
    return out.select(key, F.get(vector_to_array(F.col("probability")), 1).alias(name))


def split_counts(model: PipelineModel, features: list[str], path: str) -> DataFrame:
    """Number of splits per feature over all trees, descending.

    The fitted trees are saved and their node table is read back as Parquet: inner nodes
    carry ``split.featureIndex`` >= 0, leaves -1.
    """
    model.stages[-1].write().overwrite().save(path)
    spark = SparkSession.getActiveSession()
    nodes = spark.read.parquet(f"{path}/data")
    names = spark.createDataFrame(list(enumerate(features)), "featureIndex int, feature string")
    counts = nodes.filter(F.col("nodeData.split.featureIndex") >= 0).groupBy(
        F.col("nodeData.split.featureIndex").alias("featureIndex")).agg(F.count(F.lit(1)).alias("splits"))
    return counts.join(F.broadcast(names), "featureIndex").select("feature", "splits").orderBy(
        F.col("splits").desc(), F.col("feature"))
