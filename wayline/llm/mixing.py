"""Mixing sources to target weights by systematic sampling.

A source's target is its share of the mix by weight. Each of its documents is then expected
``target / size of the source`` times. The expected copies are summed up along the source, a random
offset is added once, and a document is taken once for every whole number that the sum passes at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
CHUNK_ROWS = 5_000   # rows that are put in order in one task
SALTS = 64           # parts that a source's rows meet its plan in
SEED = 29


def words_in(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space) of a text; none for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row ``(source, source_size)`` per source.

    Sources in code-point order, NULL last, take the weights in turn and share ``total_share`` of
    all sizes by weight. No target exceeds ``most`` times its source's size: the excess is shared
    by weight among the other sources until none is above. That is the share per unit of weight
    that, with the sources in the order in which they reach their limit, first leaves the next one
    below its own. One row per source is all that these windows hold.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limited = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * most).withColumn("reach", F.col("most") / F.col("weight")))
    by_reach = Window.orderBy("reach", F.col("source").asc_nulls_last())
    earlier = by_reach.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) * F.lit(total_share) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    shared = limited.withColumn("share", rest / weight)
    level = F.max(F.when(F.col("share") <= F.col("reach"), F.col("share"))).over(everything)
    return (shared.withColumn("level", level)
            .select("source", "source_size", F.when(F.col("reach") > F.col("level"), F.col("level") * F.col("weight"))
                    .otherwise(F.col("most").cast("double")).alias("target")))


def mix(docs: DataFrame, size: Column, source_col: str = "source", id_col: str = "doc_id", seed: int = SEED,
        **targets) -> DataFrame:
    """Every row of ``docs``, as struct ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix takes the row. Within a source, chunks of about ``CHUNK_ROWS``
    rows follow one another, each ordered by size, so a large source is spread over many tasks and
    documents of all sizes are drawn evenly. Chunks, order and offset follow from ids and the seed:
    a repeated run draws the same. Rows that repeat an id count separately. A source without words
    has target 0 and is not taken.
    """
    named = F.coalesce(F.concat(F.lit("source "), F.col("source")), F.lit("none"))  # NULL is a source of its own
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(source_col).alias("source"),
                       F.col(id_col).alias("id"), size.alias("size")).withColumn("name", named).drop("source")
    sizes = (docs.select(F.col(source_col).alias("source"), size.alias("size"))
             .groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")))
    aims = source_targets(sizes.select("source", "source_size"), **targets)
    plans = (aims.withColumn("name", named).drop("source")
             .join(sizes.select(named.alias("name"), F.ceil(F.col("rows") / CHUNK_ROWS).alias("chunks")), "name")
             .withColumn("expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))

    part = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(SALTS))
    salted = plans.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("part", part).join(salted, ["name", "part"]).withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("chunks")))
    held = dealt.groupBy("name", "chunk").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("name", "chunk", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("name", "chunk").orderBy("size", "id"))
    offset = F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    passed = (dealt.withColumn("place", place).join(starts, ["name", "chunk"])
              .withColumn("upto", F.col("start") + F.col("place")))
    copies = (F.floor(F.col("upto") * F.col("expected") + offset)
              - F.floor((F.col("upto") - 1) * F.col("expected") + offset)).cast("int")
    return passed.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, size: Column, **how) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it was taken, with the columns of ``docs``."""
    taken = mix(docs, size, **how).filter("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, and its source's target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    narrow = docs.select("doc_id", "source", words_in(F.col("text")).alias("words"))
    return mix(narrow, F.col("words")).select("doc.doc_id", "size", "source_size", "target",
                                              (F.col("copies") * F.col("size")).alias("taken"))
