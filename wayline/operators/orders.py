"""Per-user aggregates over the order history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordered import ORDERS, newest_first_rank, with_previous
from ..functions.stats import count_when, count_when_zero

DESTINATIONS = ("city", "country", "continent")
# Vocabularies up to this many entries are collected and exploded on each row; larger
# ones are paired by a salted, chunked equi-join over VOCAB_SALTS salts.
VOCAB_CHUNK = 20000
VOCAB_SALTS = 64


def order_type_flags(od: DataFrame) -> DataFrame:
    """Per order type 0 and 1: the count of orders and an ever-bought flag (1 or NULL)."""
    t = F.col("orderType")
    aggs = []
    for k in (0, 1):
        aggs.append(count_when(t == k).alias(f"type_{k}_orders"))
        aggs.append(F.max(F.when(t == k, F.lit(1))).cast("int").alias(f"type_{k}_ever"))
    return od.groupBy("userid").agg(*aggs)


def order_mix(od: DataFrame) -> DataFrame:
    """Total, premium and ordinary order counts and their shares of the total."""
    t = F.col("orderType")
    agg = od.groupBy("userid").agg(F.count(F.lit(1)).alias("total"),
                                   count_when_zero(t == 1).alias("premium"),
                                   count_when_zero(t == 0).alias("ordinary"))
    return agg.select("userid", "total", "premium", "ordinary",
                      (F.col("premium") / F.col("total")).alias("premium_ratio"),
                      (F.col("ordinary") / F.col("total")).alias("ordinary_ratio"))


def destination_counts(od: DataFrame) -> DataFrame:
    """Orders with a known city, country and continent (row counts, not distinct counts)."""
    return od.groupBy("userid").agg(*[F.count(c).alias(f"{c}_count") for c in DESTINATIONS])


def premium_destination_ratios(od: DataFrame) -> DataFrame:
    """Destination counts over premium orders and their ratio to the counts over all orders."""
    prem = F.col("orderType") == 1
    aggs = []
    for c in DESTINATIONS:
        aggs.append(F.count(F.when(prem, F.col(c))).alias(f"premium_{c}"))
        aggs.append(F.count(c).alias(f"_all_{c}"))
    agg = od.groupBy("userid").agg(*aggs)
    return agg.select("userid", *[F.col(f"premium_{c}") for c in DESTINATIONS],
                      *[F.try_divide(F.col(f"premium_{c}").cast("double"),
                                     F.col(f"_all_{c}").cast("double")).alias(f"premium_{c}_ratio")
                        for c in DESTINATIONS])


def _vocab_join(left: DataFrame, vocab: DataFrame) -> DataFrame:
    """Pair every row of ``left`` with every vocabulary entry (the zero cells of a histogram).

    The vocabulary is hashed into chunks of about ``VOCAB_CHUNK`` entries. The rows of ``left`` are
    spread over ``VOCAB_SALTS`` salts and repeated once per chunk, each chunk is repeated once per
    salt, and the two sides meet in an equi-join on (chunk, salt), so every task holds one chunk and
    one slice of the rows. Spark broadcasts a vocabulary that it finds small.
    """
    cols = vocab.columns
    chunks = vocab.count() // VOCAB_CHUNK + 1
    rows = (left.withColumn("_salt", F.pmod(F.xxhash64(*left.columns), F.lit(VOCAB_SALTS)))
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    parts = (vocab.withColumn("_chunk", F.pmod(F.xxhash64(*cols), F.lit(chunks)))
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(VOCAB_SALTS - 1)))))
    return rows.join(parts, ["_chunk", "_salt"]).select(*left.columns, *cols)


def destination_histogram(od: DataFrame, dims=("country", "continent")) -> DataFrame:
    """Long form (user, dimension, category): orders per category seen anywhere in the table.

    Categories are compared exactly as stored. The sparse counts come from one aggregate;
    the zero rows come from pairing the distinct users with the
    category vocabulary.
    """
    tagged = od.select("userid", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("category")) for d in dims])).alias("_d"))
    tagged = tagged.select("userid", "_d.dimension", "_d.category").filter(F.col("category").isNotNull())
    counts = tagged.groupBy("userid", "dimension", "category").agg(F.count(F.lit(1)).alias("_c"))
    vocab = tagged.select("dimension", "category").distinct()
    grid = _vocab_join(od.select("userid").distinct(), vocab)
    return (grid.join(counts, ["userid", "dimension", "category"], "left")
            .select("userid", "dimension", "category", F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("orders")))


def order_interval_profile(od: DataFrame, unit: float = 360.0) -> DataFrame:
    """Gaps between consecutive orders in ``unit``-second units: min, mean, population variance,
    the four newest gaps oldest first (NULL-padded on the left) and their mean and variance.
    Everything is NULL for a user with fewer than two orders."""
    spec = ORDERS
    g = with_previous(od.select("userid", "orderid", "orderTime"), ["orderTime"], spec)
    g = g.filter(F.col("prev_orderTime").isNotNull()).withColumn(
        "gap", (F.col("orderTime") - F.col("prev_orderTime")).cast("double") / unit)
    overall = g.groupBy("userid").agg(F.min("gap").alias("gap_min"), F.avg("gap").alias("gap_mean"),
                                      F.var_pop("gap").alias("gap_var"))
    # Exact copies tie on (time, orderid); the copy with the later previous time is newer.
    last = newest_first_rank(g, 4, spec, then=["prev_orderTime"]).groupBy("userid").agg(
        *[F.max(F.when(F.col("rank") == 5 - j, F.col("gap"))).alias(f"last_{j}") for j in range(1, 5)],
        F.avg("gap").alias("last_mean"), F.var_pop("gap").alias("last_var"))
    users = od.select("userid").distinct()
    return (users.join(overall, "userid", "left").join(last, "userid", "left")
            .select("userid", "gap_min", "gap_mean", "gap_var", "last_1", "last_2", "last_3", "last_4",
                    "last_mean", "last_var"))


def last_n_orders(od: DataFrame, n: int = 5) -> DataFrame:
    """The user's ``n`` newest distinct orders by (orderTime, orderid), rank 1 the latest."""
    ranked = newest_first_rank(od.dropDuplicates(), n, ORDERS)
    return ranked.select("userid", F.col("rank").cast("int").alias("rank"), "orderid", "orderTime", "orderType")
