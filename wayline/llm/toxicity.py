"""Toxicity scores from a linear classifier over character n-grams.

An n-gram counts as present or absent in a text. Its weight is scaled by the naive Bayes log-count
ratio, how much more often toxic documents hold it than others. Both the ratios and the classifier, a
logistic regression, are learned from bounded samples of the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .labelled import labelled_sample

SIZES = (3, 4, 5)        # characters in an n-gram
BUCKET_BITS = 20         # n-grams are hashed to so many bits
FEATURES = 5000          # n-gram buckets that tell the classes apart best
LEAST_DOCUMENTS = 3      # that a bucket must occur in
COUNTED_PER_CLASS = 20_000  # labelled documents of each class that the ratios are counted over
SAMPLE_PER_CLASS = 1500  # labelled documents of each class that the weights are fitted on
THRESHOLD = 0.7


def ngram_buckets(text: str, slots: np.ndarray) -> np.ndarray:
    """Hash buckets of the distinct character n-grams of a text, lower-cased and framed by spaces.

    ``slots`` is scratch space with an entry per bucket; what it holds does not matter.
    """
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    code, found = np.zeros(len(chars), np.uint32), []
    for size in range(1, max(SIZES) + 1):
        count = max(0, len(chars) - size + 1)
        code = code[:count] * np.uint32(0x01000193) ^ (chars[size - 1:] * np.uint32(0x9E3779B1) + np.uint32(size))
        if size in SIZES:
            found.append(code * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS))
    buckets, place = np.concatenate(found), np.arange(sum(map(len, found)), dtype=np.int32)
    slots[buckets] = place  # of equal buckets, only the last finds its own place again
    return buckets[slots[buckets] == place]


def new_slots() -> np.ndarray:
    return np.zeros(1 << BUCKET_BITS, np.int32)


def count_ratios(texts: DataFrame, features: int = FEATURES) -> pd.DataFrame:
    """``(bucket, ratio)`` of the most telling n-gram buckets over all rows of ``(text, label)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, seen, documents = new_slots(), np.zeros((2, 1 << BUCKET_BITS), np.int64), [0, 0]
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                seen[toxic, ngram_buckets(text, slots)] += 1
                documents[toxic] += 1
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_pydict({"bucket": np.append(used, -1).astype(np.int32),  # -1 counts the documents
                                          "clean": np.append(seen[0, used], documents[0]), "toxic": np.append(seen[1, used], documents[1])})

    counts = cut_lineage(texts.mapInArrow(count, "bucket int, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    clean, toxic = counts.filter("bucket = -1").agg(F.sum("clean"), F.sum("toxic")).first()
    clean, toxic = clean or 0, toxic or 0
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2.0)) - F.log((F.col("clean") + 1) / F.lit(clean + 2.0))
    apart = F.col("toxic") / F.lit(max(toxic, 1)) - F.col("clean") / F.lit(max(clean, 1))
    telling = apart * apart / (F.col("clean") + F.col("toxic"))
    return (counts.filter((F.col("bucket") >= 0) & (F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS))
            .orderBy(telling.desc(), "bucket").limit(features).select("bucket", ratio.alias("ratio")).toPandas())


@dataclass(frozen=True)
class ToxicityModel:
    """Buckets with their weights, the ratios multiplied in, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; a NULL text counts as empty."""
        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            slots, weights = new_slots(), np.zeros(1 << BUCKET_BITS)
            known = np.zeros(1 << BUCKET_BITS, bool)
            weights[self.buckets], known[self.buckets] = self.weights, True
            for texts in batches:
                margins = []
                for text in texts:
                    found = ngram_buckets(text, slots)
                    margins.append(weights[found].sum() / np.sqrt(known[found].sum() + 1))
                yield pd.Series(sigmoid(np.array(margins, np.float64) + self.intercept))

        return scored(F.coalesce(text, F.lit("")))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, steps: int = 300, penalty: float = 1e-4) -> ToxicityModel:
    """Fit on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``; rows with another label than 0 or 1 do not count.

    Up to ``COUNTED_PER_CLASS`` documents of each class are read, and the classifier is fitted on up to
    ``SAMPLE_PER_CLASS`` of them. A document with both labels counts as toxic. A text's features are
    scaled to length one. Without labels of both kinds, all texts get the share of toxic labels as
    score, or one half without any.
    """
    ratios = count_ratios(labelled_sample(docs, labels, "toxic", COUNTED_PER_CLASS).select("text", "label"))
    buckets = ratios["bucket"].to_numpy(np.int64)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, number = new_slots(), np.full(1 << BUCKET_BITS, -1, np.int32)
        number[buckets] = np.arange(len(buckets))
        for batch in batches:
            found = [number[ngram_buckets(text, slots)] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "found": pa.array([f[f >= 0] for f in found], pa.list_(pa.int32()))})

    sample = labelled_sample(docs, labels, "toxic", SAMPLE_PER_CLASS).select("text", "label").mapInArrow(
        present, "label int, found array<int>").toPandas()
    label = sample["label"].to_numpy(np.float64)
    if not len(buckets) or len(set(label)) < 2:
        share = np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99)
        return ToxicityModel(buckets, np.zeros(len(buckets)), float(np.log(share / (1 - share))))
    counts = np.array([len(found) for found in sample["found"]])
    row, feature = np.repeat(np.arange(len(label)), counts), np.concatenate(list(sample["found"])).astype(np.int64)
    ratio = ratios["ratio"].to_numpy()
    value = ratio[feature] / np.sqrt(counts + 1)[row]
    weights, pace = np.zeros(len(buckets) + 1), 1 / (np.bincount(row, value ** 2, len(label)).mean() / 4 + 0.25)
    momentum = np.zeros_like(weights)  # the intercept is the last weight
    for _ in range(steps):
        error = sigmoid(np.bincount(row, weights[feature] * value, len(label)) + weights[-1]) - label
        slope = np.append(np.bincount(feature, error[row] * value, len(buckets)), error.sum()) / len(label)
        slope[:-1] += penalty * weights[:-1]
        momentum = 0.9 * momentum + slope
        weights -= pace * momentum
    return ToxicityModel(buckets, weights[:-1] * ratio, float(weights[-1]))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; the labels of a third of the ids, chosen by checksum, are held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
