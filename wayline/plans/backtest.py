"""Backtest of the purchase model: who buys a premium order within 90 days of a past moment?

The same question is asked at several cutoffs. One pass over the action log, the orders and the
reviews sums them up by user and period of 30 days; a cutoff is the end of a period, so what was known
at it, and what followed, are sums over periods. Cutoffs whose 90 days have passed by the last one
are learned from, and the last one is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..models.metrics import roc_auc

DAY = 86_400
PERIOD = 30 * DAY
AHEAD = 3                    # periods in which a purchase counts
LEARNED = (3, 4, 5, 6, 7)    # cutoffs that are learned from, in periods before the last
ACTION_TYPES = range(1, 10)
FIRST_FUNNEL_TYPE = 5
PROFILE = ("gender", "province", "age")
COUNTS = (*[f"actions_{kind}" for kind in ACTION_TYPES], "last_week", "orders", "premium", "reviews")
TIMES = ("action", "funnel", "order", "premium_order")


@dataclass
class Backtest:
    """``scores (userid, bought, probability)`` at the last cutoff, and their AUC, None without both kinds of users."""

    scores: DataFrame
    cutoff: int
    auc: float | None


def last_cutoff(orders: DataFrame) -> int | None:
    """The moment ``AHEAD`` periods before the latest order; None without orders."""
    latest = orders.agg(F.max("orderTime")).first()[0]
    return None if latest is None else latest - AHEAD * PERIOD


def by_period(actions: DataFrame, orders: DataFrame, reviews: DataFrame, cutoff: int) -> DataFrame:
    """Sums per user and ``period``: 0 holds the 30 days up to the cutoff, 1 the 30 before, -1 the 30 after."""
    def period(time: str) -> Column:
        return F.floor((F.lit(cutoff) - F.col(time)) / F.lit(PERIOD)).cast("int").alias("period")

    def number(condition: Column | bool = True) -> Column:
        return F.sum(F.when(F.lit(condition) if condition is True else condition, 1).otherwise(0))

    kind, premium = F.col("actionType"), F.col("orderType") == 1
    last_days = F.pmod(F.lit(cutoff) - F.col("actionTime"), F.lit(PERIOD)) < 7 * DAY
    acted = actions.groupBy("userid", period("actionTime")).agg(
        *[number(kind == k).alias(f"actions_{k}") for k in ACTION_TYPES], number(last_days).alias("last_week"),
        F.max("actionTime").alias("action"), F.max(F.when(kind >= FIRST_FUNNEL_TYPE, F.col("actionTime"))).alias("funnel"))
    ordered = orders.groupBy("userid", period("orderTime")).agg(
        number().alias("orders"), number(premium).alias("premium"), F.max("orderTime").alias("order"),
        F.max(F.when(premium, F.col("orderTime"))).alias("premium_order"))
    times = orders.select("orderid", "orderTime").distinct()
    reviewed = reviews.join(times, "orderid").groupBy("userid", period("orderTime")).agg(
        number().alias("reviews"), F.sum("rating").alias("rating"))
    return acted.unionByName(ordered, allowMissingColumns=True).unionByName(reviewed, allowMissingColumns=True)


def as_of_cutoffs(periods: DataFrame, cutoff: int, cutoffs: tuple[int, ...]) -> DataFrame:
    """One row per user and cutoff (``back`` periods before the last) for users with a row at or before it.

    Counts cover the last one and three periods and all time, on a logarithmic scale. Times since the
    latest event fade from 1 to 0, which stands for never.
    """
    age = F.col("period") - F.col("back")
    reached = F.filter(F.array(*map(F.lit, cutoffs)), lambda back: back <= F.col("period") + AHEAD)
    spans = {"1": age == 0, "3": (age >= 0) & (age < 3), "all": age >= 0}
    counts = [F.log1p(F.coalesce(F.sum(F.when(span, F.col(name))), F.lit(0)).cast("double")).alias(f"{name}_{length}")
              for name in COUNTS for length, span in spans.items()]
    until = F.lit(cutoff) - F.col("back") * PERIOD
    fading = [F.coalesce(F.exp((F.max(F.when(age >= 0, F.col(name))) - until) / F.lit(30.0 * DAY)), F.lit(0.0)).alias(f"since_{name}")
              for name in TIMES]
    rating = F.coalesce(F.try_divide(F.sum(F.when(age >= 0, F.col("rating"))), F.sum(F.when(age >= 0, F.col("reviews")))), F.lit(0.0))
    bought = F.coalesce(F.max(F.when((age < 0) & (F.col("premium") > 0), 1)), F.lit(0))
    return (periods.withColumn("back", F.explode(reached)).groupBy("userid", "back")
            .agg(*counts, *fading, rating.alias("mean_rating"), bought.alias("bought"), F.max(age).alias("_latest"),
                 F.max(F.when(age >= 0, 1)).alias("_known"))
            .filter("_known = 1").drop("_known", "_latest"))


def backtest(profiles: DataFrame, actions: DataFrame, orders: DataFrame, reviews: DataFrame) -> Backtest:
    """Learn from the earlier cutoffs and score every user with an action or order up to the last one.

    Rows after the last cutoff only decide ``bought``; no probability depends on them. Without a
    purchase to learn from, all probabilities are 0.
    """
    cutoff = last_cutoff(orders)
    known = profiles.select("userid", *PROFILE).dropDuplicates(["userid"])
    rows = as_of_cutoffs(by_period(actions, orders, reviews, cutoff or 0), cutoff or 0, (0, *LEARNED)).join(known, "userid", "left")
    features = [name for name in rows.columns if name not in ("userid", "back", "bought", *PROFILE)]
    rows = rows.persist()
    learned, asked = rows.filter("back > 0"), rows.filter("back = 0")
    if learned.select("bought").distinct().count() < 2:
        return Backtest(asked.select("userid", "bought", F.lit(0.0).alias("probability")), cutoff, None)
    model = Pipeline(stages=[FeatureHasher(inputCols=list(PROFILE), outputCol="profile", numFeatures=256),
                             VectorAssembler(inputCols=[*features, "profile"], outputCol="features"),
                             LogisticRegression(labelCol="bought", regParam=0.01, maxIter=100)]).fit(learned)
    # Sums in another order differ in their last digits; rounding keeps that out of the result
    scores = model.transform(asked).select("userid", "bought", F.round(vector_to_array("probability")[1], 6).alias("probability"))
    return Backtest(scores, cutoff, roc_auc(scores, "bought", "probability"))
