"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters the documents over the shards, and within a shard over buckets that fit in
a task's memory, by seeded hashes. The second pass shuffles every bucket in memory (Spark's
``shuffle`` is a Fisher-Yates shuffle) and writes it. Both passes are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import scratch_path
from .components import size_of

SHARDS = 24
BUCKET_BYTES = 16 << 20
SEED = 17


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """Shard of a key: the one whose seeded hash with the key is largest.

    Only the key and the number of shards decide. One more shard wins some keys and changes no other.
    """
    draws = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def shard_key(id_: Column, doc: Column) -> Column:
    """What a row is dealt by: its id, or without one its whole content."""
    return F.coalesce(id_.cast("string"), F.concat(F.lit("row "), F.xxhash64(doc)))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = SEED,
                 id_col: str = "doc_id", text_col: str = "text") -> StructType:
    """Write all rows of ``docs`` under ``path`` as Parquet, shuffled within each of ``shards`` shards.

    Returns the schema, which ``read_shards`` needs, as an empty table leaves no file. The files are
    partitioned by ``shard``. ``bucket`` is the group a row was shuffled in, and ``place`` is a row's position in its
    bucket, and reading a shard in the order of bucket and place gives its shuffled sequence. The
    columns of ``docs`` are kept in a struct ``doc``, so their names cannot clash. A row's size is
    its text's UTF-8 bytes plus eight; buckets hold about ``bucket_bytes``, so their number grows
    with the input. Rows whose id is NULL are spread by their whole content.
    """
    key = shard_key(F.col("id"), F.col("doc"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"),
                       (size_of(F.col(text_col)) + 8).alias("size"))
    total = docs.agg(F.sum(size_of(F.col(text_col)) + 8)).first()[0] or 0
    buckets = total // (shards * bucket_bytes) + 1
    scattered = (rows.withColumn("shard", shard_of(key, shards, seed))
                 .withColumn("bucket", F.pmod(F.xxhash64("doc", F.lit(seed), F.lit("bucket")), F.lit(buckets)).cast("int")))
    shuffled = (scattered.groupBy("shard", "bucket").agg(F.collect_list(F.struct("size", "doc")).alias("rows"))
                .select("shard", "bucket", F.posexplode(F.shuffle(F.array_sort("rows"), seed)).alias("place", "row")))
    placed = shuffled.select("shard", "bucket", "place", "row.size", "row.doc")
    placed.write.partitionBy("shard").parquet(path)
    return placed.schema


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of written shards with ``slot``, their gapless position from 0 within the shard."""
    rows = spark.read.schema(schema).parquet(path)
    held = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return rows.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place")).drop("start", "place")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 24 shuffled shards and report where each one lies."""
    path = scratch_path(spark, "shards")
    schema = write_shards(spark.read.parquet(f"{folder}/documents.parquet"), path)
    rows = read_shards(spark, path, schema)
    text = F.coalesce(rows["doc.text"], F.lit(""))
    return rows.select("doc.doc_id", "size", F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                       "shard", "slot", shard_of(shard_key(F.col("doc.doc_id"), F.col("doc")), SHARDS + 1).alias("grown_shard"))
