"""Wide per-user feature blocks, and block storage.

A block over an event scope scans the scope in order once and sums it up per user once; its
columns are then arithmetic on that row. ``widen`` serves results that only exist in long form, one
row per user and label: it pivots them over declared labels, so that an absent one shifts no name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordered import ACTIONS, DEFAULT_CHUNK, CountBefore, Lag, LastNonNull, hot_keys, prefix_scan, with_chunks
from ..functions.stats import SIX, count_when, six_stats
from ..operators import actions as A
from ..operators import comments as C
from ..operators import episodes as E
from ..operators import orders as O
from ..operators.encode import one_hot_wide
from ..operators.newest import newest_events, with_newest_features
from ..session import scratch_path

T = tuple(ACTIONS.domain)
NEWEST_EPISODES = 21


def widen(long: DataFrame, by: list[str], labels: list[tuple], values: list[str], name, key: str = "userid") -> DataFrame:
    """Pivot ``long`` (one row per key and ``by`` combination) to one row per key.

    ``labels`` lists the ``by`` combinations to keep (a declared domain); ``name(label,
    value)`` gives each output column's name, or None to skip it.
    """
    tags = ["_".join(str(x) for x in lab) for lab in labels]
    tag = F.concat_ws("_", *[F.col(b).cast("string") for b in by])
    wide = long.withColumn("_p", tag).groupBy(key).pivot("_p", tags).agg(*[F.first(v).alias(v) for v in values])
    cols = [F.col(key)]
    for lab, t in zip(labels, tags):
        for v in values:
            n = name(lab, v)
            if n is None:
                continue
            src = t if len(values) == 1 else f"{t}_{v}"
            cols.append(F.col(f"`{src}`").alias(n))
    return wide.select(*cols)


def prefixed(df: DataFrame, prefix: str, key: str = "userid") -> DataFrame:
    return df.select(key, *[F.col(c).alias(f"{prefix}{c}") for c in df.columns if c != key])


def join_blocks(base: DataFrame, blocks: list[DataFrame], key: str = "userid", how: str = "left") -> DataFrame:
    """Left-join blocks onto a spine by key, refusing duplicate column names.

    A block has a row per user. Stored, it is so well compressed that Spark would take it for a small table and
    collect it on the driver to broadcast it, so the joins are merge joins.
    """
    seen = set(base.columns)
    out = base
    for b in blocks:
        dup = (set(b.columns) - {key}) & seen
        if dup:
            raise ValueError(f"duplicate feature columns: {sorted(dup)[:5]}")
        seen |= set(b.columns)
        out = out.join(b.hint("merge"), key, how)
    return out


def save_block(df: DataFrame, path: str) -> DataFrame:
    """Store a feature block as a Parquet table and return the stored table (cuts lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_blocks(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    return [spark.read.parquet(p) for p in paths]


# --- blocks over an event scope -------------------------------------------------------
def _saved(df: DataFrame, name: str, store: bool) -> DataFrame:
    return save_block(df, scratch_path(df.sparkSession, name)) if store else df


def scanned_scope(ev: DataFrame, name: str, store: bool = True, episodes: bool = True, derived: bool = True, places: bool = True) -> DataFrame:
    """The scope's events with all that depends on their order, from a single ordered scan.

    Adds ``time_gap`` and ``type_gap`` to the user's previous event, ``position`` (the events before it) and
    ``latest_marker``, the latest form or submit before it; with ``episodes`` also the
    number of its booking ``episode``. Every sub-block is an aggregate over these rows. With ``store`` they
    are written once as a table in the checkpoint folder. A ``derived`` scope is stored before its scan too, so that it is
    worked out once; a table that is read as it is needs no copy. Without ``places``, ``position`` and the tie-breaker are left out.
    """
    s = ACTIONS
    ev = _saved(ev.select(s.key, s.kind, s.time, s.tie), f"scope-{name}", store and derived)
    kind, time = F.col(s.kind), F.col(s.time)
    hot = hot_keys(ev, s.key)
    scan = prefix_scan(with_chunks(ev, s, DEFAULT_CHUNK, hot=hot), [Lag("_time", time), Lag("_kind", kind), CountBefore("position", F.lit(1)),
                            LastNonNull("latest_marker", F.when(kind.isin(E.OPEN, E.CLOSE), kind))], hot=hot)
    if episodes:
        scan = E.with_episodes(scan, hot=hot)
    kept = [s.key, s.kind, s.time, *[s.tie, "position"] * places, *["latest_marker", "episode"] * episodes]
    return _saved(scan.select(*kept, (time - F.col("_time")).alias("time_gap"),
                              (kind - F.col("_kind")).alias("type_gap")), f"scanned-{name}", store)


def scope_profile(scan: DataFrame) -> DataFrame:
    """One row per user of a scanned scope, from one aggregate: gap and type statistics, and for each type t its number
    ``_n_t``, first and last time ``_first_t`` and ``_last_t``, and, if the scan has places, the steps since it. ``_n`` and ``_end`` are the user's number
    of events and final time, ``_all_t`` everyone's number of type t."""
    s = ACTIONS
    kind, time, n = F.col(s.kind), F.col(s.time), F.count(F.lit(1))
    profile = scan.groupBy(s.key).agg(
        *six_stats("time_gap", "time_gap_"), *six_stats("type_gap", "type_gap_"), *six_stats(s.kind, "type_"),
        n.alias("_n"), F.max(time).alias("_end"), *[count_when(kind == t).alias(f"_n_{t}") for t in T],
        *[F.min(F.when(kind == t, time)).alias(f"_first_{t}") for t in T],
        *[F.max(F.when(kind == t, time)).alias(f"_last_{t}") for t in T],
        *[(n - 1 - F.max(F.when(kind == t, F.col("position")))).cast("int").alias(f"_steps_{t}") for t in T if "position" in scan.columns])
    return A.with_anchor(profile, scan.agg(*[count_when(kind == t).alias(f"_all_{t}") for t in T]))


def _earlier_types(t: int, lags: int) -> list[int]:
    return [p for p in range(1, lags + 1) if t - p in T]


def share_columns() -> list[Column]:
    return [c for t in T for c in ((F.col(f"_n_{t}") / F.col("_n")).alias(f"type_{t}_person_pct"),
                                   (F.col(f"_n_{t}") / F.col(f"_all_{t}")).alias(f"type_{t}_tol_pct"))]


def time_columns(which: str, lags: int) -> list[Column]:
    """Each type's ``first`` or ``last`` time and how far it is from those of up to ``lags`` lower types."""
    at = {t: F.col(f"_{which}_{t}") for t in T}
    return [at[t].alias(f"type_{t}_{which}_time") for t in T] + [
        (at[t] - at[t - p]).alias(f"type_{t}_{which}_time_diff_{p}") for t in T for p in _earlier_types(t, lags)]


def common_columns(first_times: bool = True) -> list[Column]:
    """The behaviour block's columns of a ``scope_profile``."""
    gaps = [F.col(f"{g}_{stat}") for g in ("time_gap", "type_gap", "type") for stat in SIX]
    spans = [(F.col(f"_last_{t}") - F.col(f"_first_{t}")).alias(f"type_{t}_span") for t in T]
    return gaps + share_columns() + spans + (time_columns("first", 4) if first_times else [])


def episode_table(scan: DataFrame) -> DataFrame:
    """One row per user and booking episode of a scanned scope: its duration and the statistics of the time gaps inside it.

    An episode's events follow one another, so each has its gap inside the episode but the form that opens it.
    """
    s = ACTIONS
    opens = (F.col(s.kind) == E.OPEN) & (F.coalesce(F.col("latest_marker"), F.lit(E.CLOSE)) == E.CLOSE)
    inside = F.when(~opens, F.col("time_gap"))
    return scan.filter(F.col("episode").isNotNull()).groupBy(s.key, "episode").agg((F.max(s.time) - F.min(s.time)).alias("duration"), *six_stats(inside, "gap_"))


def episode_totals(episodes: DataFrame) -> DataFrame:
    return episodes.groupBy("userid").agg(*six_stats("duration", "duration_"))


def behaviour_block(ev: DataFrame, prefix: str = "", store: bool = True, episodes: bool = True, first_times: bool = True,
                    first_to_end: bool = False, derived: bool = True) -> DataFrame:
    """The common behaviour block (86 columns) over any event scope: gap statistics, type
    statistics, type shares of the user and population, type spans, first times and their
    cross-type differences, and the episode-duration summary.

    ``episodes`` and ``first_times`` leave those parts out; ``first_to_end`` adds the time from each type's first event to the
    user's final one. ``derived`` is False for a stored table."""
    scan = scanned_scope(ev, f"behaviour-{prefix or 'all'}", store, episodes, derived, places=False)
    to_end = [(F.col("_end") - F.col(f"_first_{t}")).alias(f"type_{t}_first_to_end") for t in T] if first_to_end else []
    block = scope_profile(scan).select("userid", *common_columns(first_times), *to_end)
    return prefixed(join_blocks(block, [episode_totals(episode_table(scan))] if episodes else []), prefix)


def sequence_parts(ev: DataFrame, store: bool = True, episodes: bool = True, derived: bool = True) -> dict[str, DataFrame]:
    """What the sequence block is made of, each with a row per user: its ``sequence`` columns, the ``newest`` events and, with
    ``episodes``, all that concerns those.

    A matrix joins them with its other blocks, and then calls ``with_newest_features``."""
    scan = scanned_scope(ev, "sequence", store, episodes, derived)
    parts = {"sequence": scope_profile(scan).select(
        "userid", *common_columns(), *time_columns("last", 6), *[F.col(f"_steps_{t}").alias(f"type_{t}_steps") for t in T],
        *[(F.col("_end") - F.col(f"_last_{t}")).alias(f"type_{t}_last_to_end") for t in T])}
    parts["newest"] = _saved(newest_events(scan), "newest", store)
    if episodes:
        found = _saved(episode_table(scan), "episodes", store)
        newest = found.filter(F.col("episode") < NEWEST_EPISODES)
        parts["episodes"] = join_blocks(episode_totals(found), [
            widen(newest, ["episode"], [(e,) for e in range(NEWEST_EPISODES)],
                  ["duration", *[f"gap_{stat}" for stat in SIX]], lambda lab, v: f"episode_{lab[0]}_{v}")])
    return parts


def sequence_block(ev: DataFrame, store: bool = True, episodes: bool = True, derived: bool = True) -> DataFrame:
    """The sequence block (912 columns): the behaviour block plus the newest-six view, prefix statistics,
    window shares, per-type lags and their statistics, last times, steps since each type,
    times to the end and the per-episode durations and gap statistics. ``episodes`` leaves out all that concerns episodes; ``derived`` is False for a stored table."""
    block, *others = (parts := sequence_parts(ev, store, episodes, derived)).values()
    return with_newest_features(join_blocks(block, others), parts["newest"])


# --- order, comment and profile blocks ---------------------------------------------------
def history_block(od: DataFrame) -> DataFrame:
    """Order counts and shares, destination counts and premium destination ratios."""
    mix = O.order_mix(od).withColumnRenamed("premium", "premium_orders").withColumnRenamed("total", "orders")
    return join_blocks(mix, [O.destination_counts(od), O.premium_destination_ratios(od)])


def destination_histogram_wide(od: DataFrame) -> DataFrame:
    """Orders per country and continent, one column per category code (vocabulary sorted)."""
    h = O.destination_histogram(od)
    vocab = [(r["dimension"], r["category"]) for r in
             h.select("dimension", "category").distinct().orderBy("dimension", "category").collect()]
    codes = {}
    for d, c in vocab:
        codes.setdefault(d, []).append(c)
    labels = [(d, c) for d in sorted(codes) for c in codes[d]]
    index = {lab: i for d in codes for i, lab in enumerate((d, c) for c in codes[d])}
    return widen(h, ["dimension", "category"], labels, ["orders"],
                 lambda lab, v: f"{lab[0]}_{index[lab]}_orders")


def profile_block(profiles: DataFrame) -> DataFrame:
    return one_hot_wide(profiles)


def rating_block(cm: DataFrame) -> DataFrame:
    return C.rating_stats(cm)
