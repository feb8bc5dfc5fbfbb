"""Bounded samples of labelled documents for fitting the models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import size_of


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_bytes: int = 1 << 20) -> DataFrame:
    """``(id, text, label)`` of up to ``per_class`` documents with label 0 and as many with label 1.

    The ids with the smallest hashes are drawn, so the sample is the same in every run. A document that
    has both labels counts as 1. Texts over ``most_bytes`` are left out of the sample. Both arguments
    bound what a fit has to read and hold, and only drawn ids meet the texts.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    drawn = reduce(DataFrame.union, [known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
                                     for value in (0, 1)])
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(size_of(F.col("text")) <= most_bytes)
    return rows.join(F.broadcast(drawn), "doc_id").withColumnRenamed("doc_id", "id")
