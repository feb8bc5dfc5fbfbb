"""Per-user feature matrices: the spine left-joined with feature blocks.

Each block is computed over whole tables and stored as its own Parquet table before the
final join (``store``), which keeps plans narrow (a thousand-column plan is costly even on
small data), cuts lineage, and lets blocks be reused across matrices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordered import ORDERS
from ..operators import actions as A
from ..operators import comments as C
from ..operators import encode as En
from ..operators import orders as O
from ..operators import scopes as Sc
from ..operators import sequences as Sq
from ..operators.newest import with_newest_features
from ..session import scratch_path
from ..sources.profiles import clean_profiles
from . import blocks as B
from .cross import cross_spec, extended_cross_spec, feature_cross, with_crosses

T = B.T


def _store(blocks: dict[str, DataFrame], store: bool) -> list[DataFrame]:
    if not store:
        return list(blocks.values())
    out = []
    for name, df in blocks.items():  # the newest events are a stored table already
        out.append(df if name == "newest" else B.save_block(df, scratch_path(df.sparkSession, f"block-{name}")))
    return out


def spine_of(t: dict[str, DataFrame]) -> DataFrame:
    """userid, split and label (NULL on test rows) for every user to score."""
    return t["user_spine"].select("userid", "split", F.col("orderType").alias("label"))


def full_matrix(t: dict[str, DataFrame], store: bool = True) -> DataFrame:
    """The main matrix: history, destination histogram, one-hot profile, ratings, the sequence
    block over all actions, the behaviour block after the last order (``predict_order_``),
    the behaviour block and times to end of the latest session (``less_day_``), and the
    66 crosses."""
    ev, od = t["app_actions"], t["trip_orders"]
    parts = {
        "history": B.history_block(od),
        "destinations": B.destination_histogram_wide(od),
        "profile": B.profile_block(clean_profiles(t["user_profiles"])),
        "ratings": B.rating_block(t["order_reviews"]),
        **B.sequence_parts(ev, derived=False),
        "predict_order": B.behaviour_block(Sc.events_after_last_order(ev, od), "predict_order_"),
        "less_day": B.behaviour_block(Sc.last_session(ev), "less_day_", first_to_end=True),
    }
    m = B.join_blocks(spine_of(t), _store(parts, store))
    return with_crosses(with_newest_features(m, parts["newest"]))


def crossed_columns(t: dict[str, DataFrame], store: bool = True) -> DataFrame:
    """The main matrix's 66 crosses alone, from the blocks that hold their operands."""
    ev, od = t["app_actions"], t["trip_orders"]
    parts = {
        "premium": O.order_mix(od).select("userid", F.col("premium").alias("premium_orders")),
        **B.sequence_parts(ev, episodes=False, derived=False),
        "predict_order": B.behaviour_block(Sc.events_after_last_order(ev, od), "predict_order_", episodes=False),
        "less_day": B.behaviour_block(Sc.last_session(ev), "less_day_", episodes=False),
    }
    operands = {c for _, left, right, _, _ in cross_spec() for c in (left, right)}
    parts = {name: df if name == "newest" else df.select("userid", *[c for c in df.columns if c in operands]) for name, df in parts.items()}
    return feature_cross(with_newest_features(B.join_blocks(spine_of(t), _store(parts, store)), parts["newest"], wanted=operands))


def basic_matrix(t: dict[str, DataFrame], store: bool = True) -> DataFrame:
    """Encoded profile, type counts, order flags, mean rating, look-back counts of actions and orders,
    recency, steps since each type, latest values and order intervals.

    Without ``store`` the last tasks aggregate and sort for all blocks at once, and need memory for all of them."""
    ev, od = t["app_actions"], t["trip_orders"]
    days = A.LOOKBACK_DAYS
    look = B.widen(A.lookback_counts(ev), ["actionType", "days"], [(k, d) for k in T for d in days], ["actions"],
                   lambda lab, v: f"type_{lab[0]}_last_{lab[1]}_days")
    order_look = B.widen(A.lookback_counts(od, spec=ORDERS), ["orderType", "days"], [(k, d) for k in ORDERS.domain for d in days],
                         ["actions"], lambda lab, v: f"order_type_{lab[0]}_last_{lab[1]}_days")
    rec = B.widen(A.type_recency(ev), ["actionType"], [(k,) for k in T], ["recency"], lambda lab, v: f"type_{lab[0]}_recency")
    steps = B.widen(A.steps_since_type(ev), ["actionType"], [(k,) for k in T], ["steps"], lambda lab, v: f"type_{lab[0]}_steps")
    mean_rating = t["order_reviews"].groupBy("userid").agg(F.avg("rating").alias("rating_mean"))
    oip = O.order_interval_profile(od)
    oip = oip.select("userid", *[F.col(c).alias(f"order_{c}") for c in oip.columns if c != "userid"])
    parts = {
        "profile_codes": En.label_encode(clean_profiles(t["user_profiles"])),
        "type_counts": A.type_counts(ev), "order_flags": O.order_type_flags(od), "mean_rating": mean_rating,
        "lookback": look, "order_lookback": order_look, "recency": rec, "steps": steps, "latest": A.latest_values(ev, od), "order_intervals": oip,
    }
    return B.join_blocks(spine_of(t), _store(parts, store))


def compact_matrix(t: dict[str, DataFrame], store: bool = False) -> DataFrame:
    """History, destinations, comments, one-hot profile, population shares, the oldest-first
    last-n block and the latest time of each type."""
    ev, od = t["app_actions"], t["trip_orders"]
    shares = B.widen(A.type_shares(ev), ["actionType"], [(k,) for k in T], ["tol_pct"], lambda lab, v: f"type_{lab[0]}_tol_pct")
    last = B.widen(A.last_time_by_type(ev), ["actionType"], [(k,) for k in T], ["last_time"],
                   lambda lab, v: f"type_{lab[0]}_last_time")
    lnof = Sq.last_n_oldest_first(ev)
    lnof = lnof.select("userid", *[F.col(c).alias(f"oldest_first_{c}") for c in lnof.columns if c != "userid"])
    parts = {"history": B.history_block(od), "destinations": B.destination_histogram_wide(od),
             "ratings": B.rating_block(t["order_reviews"]), "comment_value": C.comment_value(t["order_reviews"]),
             "profile": B.profile_block(clean_profiles(t["user_profiles"])), "shares": shares,
             "oldest_first": lnof, "last_times": last}
    return B.join_blocks(spine_of(t), _store(parts, store))


def anchored_matrix(t: dict[str, DataFrame], store: bool = True) -> DataFrame:
    """History, profile and rating blocks; the sequence and latest-session blocks over the
    actions since the latest premium order (``anchored_``); the behaviour block after the
    last order (``predict_order_``)."""
    ev, od = t["app_actions"], t["trip_orders"]
    anchored = Sc.events_since_premium(ev, od)
    if store:  # three scans read it
        anchored = B.save_block(anchored, scratch_path(anchored.sparkSession, "since-premium"))
    seq = {name: df if name == "newest" else B.prefixed(df, "anchored_") for name, df in B.sequence_parts(anchored, derived=not store).items()}
    parts = {"history": B.history_block(od), "profile": B.profile_block(clean_profiles(t["user_profiles"])),
             "ratings": B.rating_block(t["order_reviews"]), **seq,
             "anchored_less_day": B.behaviour_block(Sc.last_session(anchored), "anchored_less_day_"),
             "predict_order": B.behaviour_block(Sc.events_after_last_order(ev, od), "predict_order_")}
    return with_newest_features(B.join_blocks(spine_of(t), _store(parts, store)), seq["newest"], "anchored_")


def extended_matrix(t: dict[str, DataFrame], store: bool = True) -> DataFrame:
    """Version five: history, profile, ratings with variance, comment value, funnel ratios and long look-back
    horizons; the sequence block over all actions and the behaviour blocks after the last order and of the latest session,
    all without episodes, first times over all actions only; and its own crosses."""
    ev, od, cm = t["app_actions"], t["trip_orders"], t["order_reviews"]
    long_days = (7, 180, 360)
    look = B.widen(A.lookback_counts(ev, days=long_days), ["actionType", "days"],
                   [(k, d) for k in T for d in long_days], ["actions"], lambda lab, v: f"type_{lab[0]}_last_{lab[1]}_days")
    parts = {"history": B.history_block(od), "profile": B.profile_block(clean_profiles(t["user_profiles"])),
             "ratings": B.rating_block(cm), "comment_value": C.comment_value(cm), "funnel": A.funnel_ratios(ev),
             "lookback": look, **B.sequence_parts(ev, episodes=False, derived=False),
             "predict_order": B.behaviour_block(Sc.events_after_last_order(ev, od), "predict_order_", episodes=False, first_times=False),
             "less_day": B.behaviour_block(Sc.last_session(ev), "less_day_", episodes=False, first_times=False, first_to_end=True)}
    return with_crosses(with_newest_features(B.join_blocks(spine_of(t), _store(parts, store)), parts["newest"]), extended_cross_spec())


def scoring_matrix(t: dict[str, DataFrame], store: bool = True) -> DataFrame:
    """A focused matrix for the purchase model (about sixty columns and the encoded profile): order history and
    destinations, ratings and comment value, type counts and shares, funnel ratios, type
    recency, gap statistics and the latest action and order types. Narrow on purpose: with
    a few thousand labelled users, hundreds of weak columns cost accuracy and time."""
    ev, od, cm = t["app_actions"], t["trip_orders"], t["order_reviews"]
    rec = B.widen(A.type_recency(ev), ["actionType"], [(k,) for k in T], ["recency"], lambda lab, v: f"type_{lab[0]}_recency")
    shares = B.widen(A.type_shares(ev), ["actionType"], [(k,) for k in T], ["person_pct"],
                     lambda lab, v: f"type_{lab[0]}_person_pct")
    late = ev.groupBy("userid").agg(F.avg(F.col("actionType").isin(7, 8).cast("double")).alias("late_funnel_share"))
    parts = {"history": B.history_block(od), "profile": B.profile_block(clean_profiles(t["user_profiles"])), "ratings": B.rating_block(cm), "comment_value": C.comment_value(cm),
             "type_counts": A.type_counts(ev), "shares": shares, "late_funnel": late, "funnel": A.funnel_ratios(ev), "recency": rec,
             "gaps": Sq.gap_stats(ev), "latest": A.latest_values(ev, od)}
    return B.join_blocks(spine_of(t), _store(parts, store))
