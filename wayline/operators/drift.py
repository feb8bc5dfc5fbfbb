"""Whether the users of two splits differ in profile or behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordered import ACTIONS
from ..functions.stats import count_when, count_when_zero
from ..sources.profiles import clean_profiles
from .actions import type_counts

TEXTS = ("gender", "province", "age")
SPLITS = ("train", "test")


def user_features(spine: DataFrame, profiles: DataFrame, ev: DataFrame, od: DataFrame, cm: DataFrame) -> DataFrame:
    """One row per user of the spine: the cleaned profile, actions of each type, orders, premium orders and mean rating;
    NULL, never 0, where there is nothing."""
    counts = type_counts(ev).withColumnsRenamed({f"type_{t}_count": f"type_{t}" for t in ACTIONS.domain})
    orders = od.dropDuplicates(["orderid"]).groupBy("userid").agg(
        F.count(F.lit(1)).alias("orders"), count_when(F.col("orderType") == 1).alias("premium_orders"))
    ratings = cm.dropDuplicates(["orderid"]).groupBy("userid").agg(F.avg("rating").alias("mean_rating"))
    users = spine.select("userid", "split")
    for part in (clean_profiles(profiles), counts, orders, ratings):
        users = users.join(part, "userid", "left")
    return users


def split_drift(users: DataFrame) -> DataFrame:
    """One row per feature: shares of NULLs and means in both splits, and the distance of the two distributions.

    For numbers the distance is the largest difference between the splits' shares of users at or below a value, for texts half
    the sum of the differences of all values' shares. Users are counted by feature and value first, so only different values are
    ordered. What an empty set leaves undefined is NULL.
    """
    features = [c for c in users.columns if c not in ("userid", "split")]
    cells = [F.struct(F.lit(c).alias("feature"), (F.col(c) if c in TEXTS else F.lit(None).cast("string")).alias("text"),
                      (F.lit(None) if c in TEXTS else F.col(c)).cast("double").alias("number")) for c in features]
    values = users.select("split", F.inline(F.array(*cells))).groupBy("feature", "text", "number").agg(
        *[count_when_zero(F.col("split") == s).alias(s) for s in SPLITS])
    given = F.col("text").isNotNull() | F.col("number").isNotNull()
    whole = Window.partitionBy("feature")
    up_to = whole.orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def apart(share_of) -> Column:
        train, test = [F.try_divide(share_of(F.when(given, F.col(s))), F.col(f"{s}_given")) for s in SPLITS]
        return F.abs(train - test)

    values = values.select("*", *[F.sum(F.when(given, F.col(s))).over(whole).alias(f"{s}_given") for s in SPLITS])
    values = values.select("*", apart(lambda n: F.sum(n).over(up_to)).alias("below"), apart(lambda n: n).alias("here"))
    drift = values.groupBy("feature").agg(
        *[F.try_divide(F.sum(F.when(~given, F.col(s)).otherwise(0)), F.sum(s)).alias(f"{s}_null") for s in SPLITS],
        *[F.try_divide(F.sum(F.col("number") * F.col(s)), F.sum(F.when(F.col("number").isNotNull(), F.col(s)))).alias(f"{s}_mean")
          for s in SPLITS],
        F.when(F.first("feature").isin(*TEXTS), F.sum("here") / 2).otherwise(F.max(F.when(given, F.col("below")))).alias("distance"))
    listed = users.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return listed.join(drift, "feature", "left")
