"""From raw documents to token ids: filter, de-duplicate, mask secrets, mix sources, encode.

Every stage takes ``(spark, docs, sf_dir)``, with the documents that its predecessor left and the
folder of the input tables, and returns a DataFrame. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import bpe, mixing, quality, secrets, simhash
from wayline.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the line field is fitted on the quality labels."""
    field = quality.fit(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.good_documents(docs, field)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_first_of_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets that the scan finds; every document stays."""
    return secrets.redacted_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's target weight asks for."""
    return mixing.mixed_documents(docs, mixing.words_in(F.col("text")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each one's result is written and read again by the next."""
    path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        result = stage(spark, spark.read.parquet(path), sf_dir)
        path = scratch_path(spark, name.replace(" ", "-"))
        result.write.parquet(path)
    return spark.read.parquet(path)
