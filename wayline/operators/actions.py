"""Per-user aggregates over the app action log.

All of these are one ``groupBy(userid).agg(...)`` of conditional aggregates, so each is a
single scan with map-side partial aggregation: a user holding a large share of the log is
combined inside every input task before anything is shuffled. Table-wide anchors (the
log's latest time, per-type totals) are one-row or nine-row aggregates joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordered import ACTIONS, EventSpec, join_per_key, newest_struct
from ..functions.stats import count_when, count_when_zero, six_stats
from ._long import to_long

LOOKBACK_DAYS = (1, 2, 3, 5, 8, 13, 30, 60, 90)
DAY = 86400


def _t(spec: EventSpec):
    return F.col(spec.kind)


def table_anchor(ev: DataFrame, spec: EventSpec = ACTIONS, name: str = "_anchor") -> DataFrame:
    """One-row table holding the table-wide latest time (the log's end)."""
    return ev.agg(F.max(spec.time).alias(name))


def with_anchor(df: DataFrame, anchor: DataFrame) -> DataFrame:
    """Attach the columns of a one-row anchor table to every row.

    The anchor becomes one struct-valued scalar subquery: it is computed once and its
    value is inlined into the projection, so there is no join and nothing to shuffle.
    """
    packed = anchor.select(F.struct(*anchor.columns).alias("_anchor_row")).scalar()
    return df.select("*", packed.alias("_anchor_row")).select(*df.columns, *[F.col("_anchor_row")[c].alias(c) for c in anchor.columns])


def type_counts(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Actions of each type per user; NULL where the user has none of a type."""
    return ev.groupBy(spec.key).agg(
        *[count_when(_t(spec) == t).alias(f"type_{t}_count") for t in spec.domain])


def type_stats(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Six statistics of the type code taken as a number."""
    return ev.groupBy(spec.key).agg(*six_stats(spec.kind, "type_"))


def funnel_ratios(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Browse (types 1-4), funnel (5-9) and payment (9) counts and their ratios to browsing."""
    t = _t(spec)
    agg = ev.groupBy(spec.key).agg(
        count_when_zero(t.between(1, 4)).alias("browse"),
        count_when_zero(t.between(5, 9)).alias("funnel"),
        count_when_zero(t == 9).alias("pay"))
    return agg.select(spec.key, "browse", "funnel", "pay",
                      (F.col("pay") / (F.col("browse") + 1)).alias("pay_ratio"),
                      (F.col("funnel") / (F.col("browse") + 1)).alias("funnel_ratio"))


def lookback_counts(ev: DataFrame, days=LOOKBACK_DAYS, as_of: DataFrame | None = None,
                    spec: EventSpec = ACTIONS) -> DataFrame:
    """Long form (user, type, days): actions of the type within ``days`` of the log's end.

    The end is the table-wide latest time unless a one-row ``as_of`` table is given.
    """
    anchor = as_of if as_of is not None else table_anchor(ev, spec)
    anchor = anchor.select(F.col(anchor.columns[0]).alias("_anchor"))
    age = F.col("_anchor") - F.col(spec.time)
    t = _t(spec)
    wide = with_anchor(ev.select(spec.key, spec.kind, spec.time), anchor).groupBy(spec.key).agg(
        *[count_when((t == k) & (age <= d * DAY)).alias(f"c_{k}_{d}") for k in spec.domain for d in days])
    rows = [(k, d) for k in spec.domain for d in days]
    return to_long(wide, [spec.key], "_kd", range(len(rows)),
                   lambda i: [F.lit(rows[i][0]).cast("int").alias(spec.kind),
                              F.lit(rows[i][1]).cast("int").alias("days"),
                              F.col(f"c_{rows[i][0]}_{rows[i][1]}").alias("actions")]).drop("_kd")


def type_recency(ev: DataFrame, as_of: DataFrame | None = None, spec: EventSpec = ACTIONS) -> DataFrame:
    """Long form (user, type): the log's latest time minus the user's latest time of the type."""
    anchor = as_of if as_of is not None else table_anchor(ev, spec)
    anchor = anchor.select(F.col(anchor.columns[0]).alias("_anchor"))
    t = _t(spec)
    wide = ev.groupBy(spec.key).agg(
        *[F.max(F.when(t == k, F.col(spec.time))).alias(f"l_{k}") for k in spec.domain])
    wide = with_anchor(wide, anchor)
    return to_long(wide, [spec.key], spec.kind, spec.domain,
                   lambda k: [(F.col("_anchor") - F.col(f"l_{k}")).alias("recency")])


def _type_totals(ev: DataFrame, spec: EventSpec) -> DataFrame:
    """One row of per-type totals over the whole table (nine values)."""
    t = _t(spec)
    return ev.agg(*[count_when(t == k).alias(f"_tot_{k}") for k in spec.domain])


def type_shares(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Long form (user, type): share of the user's actions and of the population's actions."""
    t = _t(spec)
    wide = ev.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"),
                                    *[count_when(t == k).alias(f"n_{k}") for k in spec.domain])
    wide = with_anchor(wide, _type_totals(ev, spec))
    return to_long(wide, [spec.key], spec.kind, spec.domain,
                   lambda k: [(F.col(f"n_{k}") / F.col("_n")).alias("person_pct"),
                              (F.col(f"n_{k}") / F.col(f"_tot_{k}")).alias("tol_pct")])


def _type_extremes(ev: DataFrame, spec: EventSpec, with_end: bool = False) -> DataFrame:
    t, time = _t(spec), F.col(spec.time)
    aggs = []
    for k in spec.domain:
        aggs.append(F.max(F.when(t == k, time)).alias(f"l_{k}"))
        aggs.append(F.min(F.when(t == k, time)).alias(f"f_{k}"))
    if with_end:
        aggs.append(F.max(time).alias("_end"))
    return ev.groupBy(spec.key).agg(*aggs)


def type_span(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Long form (user, type): latest minus earliest time of the type; 0 for one action."""
    wide = _type_extremes(ev, spec)
    return to_long(wide, [spec.key], spec.kind, spec.domain,
                   lambda k: [(F.col(f"l_{k}") - F.col(f"f_{k}")).alias("span")])


def last_time_by_type(ev: DataFrame, spec: EventSpec = ACTIONS, lags: int = 6) -> DataFrame:
    """Long form (user, type): latest time of the type and its differences to lower types."""
    wide = _type_extremes(ev, spec)
    dom = list(spec.domain)

    def build(k):
        cols = [F.col(f"l_{k}").alias("last_time")]
        for p in range(1, lags + 1):
            lower = k - p
            cols.append((F.col(f"l_{k}") - F.col(f"l_{lower}")).alias(f"diff_{p}") if lower in dom
                        else F.lit(None).cast("bigint").alias(f"diff_{p}"))
        return cols
    return to_long(wide, [spec.key], spec.kind, dom, build)


def first_time_by_type(ev: DataFrame, spec: EventSpec = ACTIONS, lags: int = 4) -> DataFrame:
    """Long form (user, type): earliest time of the type and its differences to lower types."""
    wide = _type_extremes(ev, spec)
    dom = list(spec.domain)

    def build(k):
        cols = [F.col(f"f_{k}").alias("first_time")]
        for p in range(1, lags + 1):
            lower = k - p
            cols.append((F.col(f"f_{k}") - F.col(f"f_{lower}")).alias(f"diff_{p}") if lower in dom
                        else F.lit(None).cast("bigint").alias(f"diff_{p}"))
        return cols
    return to_long(wide, [spec.key], spec.kind, dom, build)


def time_to_end(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Long form (user, type): the user's final time minus the last and first time of the type."""
    wide = _type_extremes(ev, spec, with_end=True)
    return to_long(wide, [spec.key], spec.kind, spec.domain,
                   lambda k: [(F.col("_end") - F.col(f"l_{k}")).alias("from_last"),
                              (F.col("_end") - F.col(f"f_{k}")).alias("from_first")])


def steps_since_type(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Long form (user, type): events newer than the user's newest event of the type.

    Computed as aggregates rather than a full-history rank: the newest event of each type
    per user is found by partial aggregation, joined back to the log (a hot user in parts),
    and the newer events are counted by another partial aggregate.
    """
    t, order = _t(spec), newest_struct(spec)
    newest = ev.groupBy(spec.key).agg(
        *[F.max(F.when(t == k, order)).alias(f"n_{k}") for k in spec.domain])
    joined = join_per_key(ev.select(spec.key, spec.tie, order.alias("_o")), newest, spec)
    wide = joined.groupBy(spec.key).agg(
        *[F.when(F.first(F.col(f"n_{k}")).isNotNull(),
                 count_when_zero(F.col("_o") > F.col(f"n_{k}"))).cast("int").alias(f"s_{k}")
          for k in spec.domain])
    return to_long(wide, [spec.key], spec.kind, spec.domain, lambda k: [F.col(f"s_{k}").alias("steps")])


def order_action_ratios(ev: DataFrame, od: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Premium orders over (all actions + 1) and over (type-t actions + 1), t = 5..8."""
    t = _t(spec)
    acts = ev.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"),
                                   *[count_when_zero(t == k).alias(f"_n{k}") for k in (5, 6, 7, 8)])
    prem = od.groupBy("userid").agg(count_when_zero(F.col("orderType") == 1).alias("_p"))
    both = acts.join(prem, spec.key, "full_outer")
    p = F.coalesce(F.col("_p"), F.lit(0))

    def n(c):
        return F.coalesce(F.col(c), F.lit(0))
    return both.select(spec.key, (p / (n("_n") + 1)).alias("ratio_all"),
                       *[(p / (n(f"_n{k}") + 1)).alias(f"ratio_{k}") for k in (5, 6, 7, 8)])


def latest_values(ev: DataFrame, od: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """The user's latest action type and latest order type (ties broken by seq / orderid)."""
    a = ev.groupBy(spec.key).agg(F.max_by(spec.kind, newest_struct(spec)).alias("last_action_type"))
    o = od.groupBy("userid").agg(
        F.max_by("orderType", F.struct("orderTime", "orderid")).alias("last_order_type"))
    return a.join(o, spec.key, "full_outer").select(spec.key, "last_action_type", "last_order_type")
