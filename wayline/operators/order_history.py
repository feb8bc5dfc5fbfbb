"""What was known about a user just before each of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordered import CountBefore, EventSpec, LastNonNull, prefix_scan
from .actions import DAY

ACTION_DAYS = (1, 8, 30, 90)
TIMELINE = EventSpec(time="at", tie="turn")


def order_training_rows(ev: DataFrame, od: DataFrame, cm: DataFrame, days=ACTION_DAYS) -> DataFrame:
    """One row per order with its type as the label; all else comes from what the user did strictly before it.

    Actions, orders and questions share one timeline per user. An order asks at its own time and at the start of each look-back
    window how many actions came before; the difference is the window's count. So one ordered scan answers every
    order, however active its user, and no order meets the actions themselves. Questions come first among rows of the same
    time, which hides the order itself and those placed with it.
    """
    orders = od.dropDuplicates(["orderid"]).select("orderid", "userid", "orderTime", "orderType")
    rated = orders.join(cm.dropDuplicates(["orderid"]).select("orderid", "rating"), "orderid", "left")

    actions = ev.select("userid", F.col("actionTime").alias("at"), F.struct(F.lit(1), "seq").alias("turn"), "actionType")
    history = rated.select("userid", F.col("orderTime").alias("at"), F.struct(F.lit(1), "orderid").alias("turn"),
                           F.col("orderType").alias("ordered"), "rating")
    asked = orders.select("*", F.explode(F.array(*[F.lit(d) for d in (0, *days)])).alias("days_back"))
    asked = asked.withColumn("at", F.col("orderTime") - F.col("days_back") * DAY).withColumn("turn", F.struct(F.lit(0), "orderid"))
    timeline = actions.unionByName(history, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)

    acted, bought = F.col("actionType").isNotNull(), F.col("ordered").isNotNull()
    known = prefix_scan(timeline, [
        CountBefore("actions", acted.cast("long")), CountBefore("prior_orders", bought.cast("long")),
        CountBefore("prior_premium", F.coalesce(F.col("ordered") == 1, F.lit(False)).cast("long")),
        CountBefore("ratings", F.col("rating").isNotNull().cast("long")), CountBefore("rating_sum", F.coalesce("rating", F.lit(0.0))),
        LastNonNull("last_order", F.when(bought, F.col("at"))),
        LastNonNull("last_action", F.when(acted, F.struct("at", "actionType")))], TIMELINE).filter(F.col("days_back").isNotNull())

    def now(c: str):
        return F.max(F.when(F.col("days_back") == 0, F.col(c))).alias(c)

    once = known.groupBy("orderid", "userid", "orderTime", "orderType").agg(
        *[now(c) for c in ("prior_orders", "prior_premium", "ratings", "rating_sum", "last_order", "last_action")],
        *[F.max(F.when(F.col("days_back") == d, F.col("actions"))).alias(f"before_{d}") for d in (0, *days)])
    return once.select(
        "orderid", "userid", "orderTime", "orderType", "prior_orders", "prior_premium",
        (F.col("orderTime") - F.col("last_order")).alias("order_gap"),
        F.when(F.col("ratings") > 0, F.col("rating_sum") / F.col("ratings")).alias("mean_rating"),
        *[(F.col("before_0") - F.col(f"before_{d}")).alias(f"actions_{d}d") for d in days],
        F.col("last_action.actionType").alias("last_type"), (F.col("orderTime") - F.col("last_action.at")).alias("action_gap"))
