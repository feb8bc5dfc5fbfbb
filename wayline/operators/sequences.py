"""Order-dependent features of each user's action sequence.

Events are ordered by (time, seq); rank 1 is the newest. Two building blocks carry all of
this module:

* ``with_previous`` (a chunked ordered scan, see ``functions.ordered``) for consecutive
  differences over the whole history, followed by partial aggregates;
* ``newest_first_rank`` for the newest-k views, whose rank filter Spark pushes below the
  shuffle, so that at most k rows per user and input partition are exchanged; arrays
  collected after it are bounded by k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordered import (ACTIONS, EventSpec, hot_keys, join_per_key, newest_first_rank, newest_struct,
                                 with_previous)
from ..functions.stats import SIX, array_six_stats, count_when, six_stats
from ._long import to_long
from .actions import with_anchor
from .newest import row_statistics


def with_gaps(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Adds ``time_gap`` and ``type_gap``: differences to the user's previous event (NULL for the first)."""
    g = with_previous(ev, [spec.time, spec.kind], spec)
    return g.select(*ev.columns,
                    (F.col(spec.time) - F.col(f"prev_{spec.time}")).alias("time_gap"),
                    (F.col(spec.kind) - F.col(f"prev_{spec.kind}")).alias("type_gap"))


def gap_stats(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Six statistics of the time gaps and of the type-code gaps of each user's sequence."""
    g = with_gaps(ev, spec)
    return g.groupBy(spec.key).agg(*six_stats("time_gap", "time_gap_"), *six_stats("type_gap", "type_gap_"))


def last_n_events(ev: DataFrame, n: int = 6, spec: EventSpec = ACTIONS) -> DataFrame:
    """The user's ``n`` newest events by rank with differences to the next older event
    (NULL for the oldest event of the history and for rank ``n``)."""
    top = newest_first_rank(ev, n, spec)
    w = Window.partitionBy(spec.key).orderBy("rank")
    return top.select(spec.key, F.col("rank").cast("int").alias("rank"), spec.kind, spec.time,
                      (F.col(spec.kind) - F.lead(spec.kind).over(w)).cast("int").alias("type_diff"),
                      (F.col(spec.time) - F.lead(spec.time).over(w)).alias("time_diff"))


def newest_arrays(ev: DataFrame, n: int, spec: EventSpec = ACTIONS) -> DataFrame:
    """Per user, arrays ``types`` and ``times`` of the ``n`` newest events, newest first."""
    top = newest_first_rank(ev, n, spec)
    agg = top.groupBy(spec.key).agg(F.array_sort(F.collect_list(F.struct("rank", spec.kind, spec.time))).alias("_e"))
    return agg.select(spec.key, F.transform("_e", lambda e: e[spec.kind]).alias("types"),
                      F.transform("_e", lambda e: e[spec.time]).alias("times"))


def last_n_prefix_stats(ev: DataFrame, spec: EventSpec = ACTIONS, type_ks=range(2, 7), gap_ks=range(2, 6)) -> DataFrame:
    """Long form (user, series, k): six statistics of the newest k types ('type') and of the
    newest k time gaps ('gap'), over the values available."""
    need = max(max(type_ks), max(gap_ks) + 1)
    arr = newest_arrays(ev, need, spec)
    gaps = F.transform(F.slice("times", 1, need - 1),
                       lambda t, i: t - F.get(F.col("times"), i + 1))
    arr = arr.select(spec.key, "types", F.filter(gaps, lambda x: x.isNotNull()).alias("gaps"))
    series = [("type", k) for k in type_ks] + [("gap", k) for k in gap_ks]

    def build(i):
        name, k = series[i]
        src = "types" if name == "type" else "gaps"
        stats = array_six_stats(F.slice(src, 1, k), "")
        return [F.lit(name).alias("series"), F.lit(k).cast("int").alias("k")] + stats
    return to_long(arr, [spec.key], "_i", range(len(series)), build).drop("_i")


def last_n_type_shares(ev: DataFrame, ks=range(1, 6), spec: EventSpec = ACTIONS) -> DataFrame:
    """Long form (user, k, type): within the user's k newest events, the type's share of
    the window and of all users' type-t events in their own k-windows."""
    top = newest_first_rank(ev, max(ks), spec)
    t, r = F.col(spec.kind), F.col("rank")
    cells = [(k, d) for k in ks for d in spec.domain]
    wide = top.groupBy(spec.key).agg(
        *[count_when(r <= k).alias(f"w_{k}") for k in ks],
        *[count_when((r <= k) & (t == d)).alias(f"n_{k}_{d}") for k, d in cells])
    totals = top.agg(*[count_when((r <= k) & (t == d)).alias(f"tot_{k}_{d}") for k, d in cells])
    wide = with_anchor(wide, totals)

    def build(i):
        k, d = cells[i]
        return [F.lit(k).cast("int").alias("k"), F.lit(d).cast("int").alias(spec.kind),
                (F.col(f"n_{k}_{d}") / F.col(f"w_{k}")).alias("person_pct"),
                (F.col(f"n_{k}_{d}") / F.col(f"tot_{k}_{d}")).alias("tol_pct")]
    return to_long(wide, [spec.key], "_i", range(len(cells)), build).drop("_i")


def type_last_n_lags(ev: DataFrame, n: int = 5, spec: EventSpec = ACTIONS) -> DataFrame:
    """Per (user, type), the ``n`` newest times of the type and their lag-p differences
    ``v[rank] - v[rank + p]`` for p = 1..n-1 (NULL past rank ``n``)."""
    top = newest_first_rank(ev, n, spec, by_kind=True)
    w = Window.partitionBy(spec.key, spec.kind).orderBy("rank")
    return top.select(spec.key, spec.kind, F.col("rank").cast("int").alias("rank"), F.col(spec.time).alias("time"),
                      *[(F.col(spec.time) - F.lead(spec.time, p).over(w)).alias(f"lag_{p}") for p in range(1, n)])


def type_last_n_lag_stats(ev: DataFrame, n: int = 5, spec: EventSpec = ACTIONS) -> DataFrame:
    """Long form (user, type, p, s): six statistics of the first ``s`` lag-p differences of
    the type's ``n`` newest times, for s = 2..n-p.

    They are computed in Arrow batches: Spark interprets functions over arrays value by value."""
    top = newest_first_rank(ev, n, spec, by_kind=True)
    newest = top.groupBy(spec.key, spec.kind).agg(
        *[F.max(F.when(F.col("rank") == r, F.col(spec.time))).cast("double").alias(f"time_{r}") for r in range(1, n + 1)])
    windows = [(p, s) for p in range(1, n - 1) for s in range(2, n - p + 1)]

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            times = np.column_stack([rows[f"time_{r}"].to_numpy(zero_copy_only=False) for r in range(1, n + 1)])
            for p, s in windows:
                stats = row_statistics(times[:, :s] - times[:, p:p + s])
                yield pa.RecordBatch.from_pydict({
                    spec.key: rows[spec.key], spec.kind: rows[spec.kind], "p": pa.array(np.full(len(times), p, np.int32)),
                    "s": pa.array(np.full(len(times), s, np.int32)), **{k: pa.array(v, from_pandas=True) for k, v in stats.items()}})

    keys = ", ".join(f"`{c}` {newest.schema[c].dataType.simpleString()}" for c in (spec.key, spec.kind))
    return newest.mapInArrow(statistics, f"{keys}, p int, s int, " + ", ".join(f"`{stat}` double" for stat in SIX))


def action_gap_profile(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Gap mean, sample variance, min, the first gap, the last four gaps oldest first and
    the mean and sample variance of the newest three gaps; all NULL for one event."""
    g = with_gaps(ev, spec).select(spec.key, spec.time, spec.tie, "time_gap")
    has = F.col("time_gap").isNotNull()
    overall = g.groupBy(spec.key).agg(
        F.avg("time_gap").alias("gap_mean"), F.var_samp("time_gap").alias("gap_var"),
        F.min("time_gap").alias("gap_min"),
        F.min_by("time_gap", F.when(has, newest_struct(spec))).alias("first_gap"))
    last = newest_first_rank(g.filter(has), 4, spec)
    r = F.col("rank")
    tail = last.groupBy(spec.key).agg(
        *[F.max(F.when(r == 5 - j, F.col("time_gap"))).alias(f"last_{j}") for j in range(1, 5)],
        F.avg(F.when(r <= 3, F.col("time_gap"))).alias("last3_mean"),
        F.var_samp(F.when(r <= 3, F.col("time_gap"))).alias("last3_var"))
    return overall.join(tail, spec.key, "left").select(
        spec.key, "gap_mean", "gap_var", "gap_min", "first_gap", "last_1", "last_2", "last_3", "last_4",
        "last3_mean", "last3_var")


def boundary_types(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """The user's first action type and the types of the three newest actions."""
    first = ev.groupBy(spec.key).agg(F.min_by(spec.kind, newest_struct(spec)).alias("first_type"))
    top = newest_first_rank(ev, 3, spec).groupBy(spec.key).agg(
        *[F.max(F.when(F.col("rank") == i, F.col(spec.kind))).alias(f"last_{i}") for i in (1, 2, 3)])
    return first.join(top, spec.key).select(spec.key, "first_type", "last_1", "last_2", "last_3")


def gap_stats_since_type(ev: DataFrame, spec: EventSpec = ACTIONS) -> DataFrame:
    """Long form (user, type the user has): mean, sample variance, min, max and mean times
    variance of the gaps among the events strictly after the newest event of the type.

    A gap belongs to that suffix exactly when its earlier event is itself newer than the
    type's newest event, so one ordered scan and one aggregate serve all nine types.
    """
    hot = hot_keys(ev, spec.key)
    g = with_previous(ev, [spec.time, spec.tie], spec, hot=hot)
    prev = F.struct(F.col(f"prev_{spec.time}").alias("t"), F.col(f"prev_{spec.tie}").alias("s"))
    t = F.col(spec.kind)
    newest = ev.groupBy(spec.key).agg(*[F.max(F.when(t == k, newest_struct(spec))).alias(f"n_{k}") for k in spec.domain])
    gaps = g.select(spec.key, spec.tie, (F.col(spec.time) - F.col(f"prev_{spec.time}")).cast("double").alias("_g"),
                 F.when(F.col(f"prev_{spec.time}").isNotNull(), prev).alias("_p"))
    j = join_per_key(gaps, newest, spec, hot)
    aggs = []
    for k in spec.domain:
        x = F.when(F.col("_p") > F.col(f"n_{k}"), F.col("_g"))
        aggs += [F.first(F.col(f"n_{k}").isNotNull()).alias(f"has_{k}"), F.avg(x).alias(f"m_{k}"),
                 F.var_samp(x).alias(f"v_{k}"), F.min(x).alias(f"lo_{k}"), F.max(x).alias(f"hi_{k}")]
    wide = j.groupBy(spec.key).agg(*aggs)
    out = to_long(wide, [spec.key], spec.kind, spec.domain,
                  lambda k: [F.col(f"has_{k}").alias("_has"), F.col(f"m_{k}").alias("gap_mean"),
                             F.col(f"v_{k}").alias("gap_var"), F.col(f"lo_{k}").alias("gap_min"),
                             F.col(f"hi_{k}").alias("gap_max"),
                             (F.col(f"m_{k}") * F.col(f"v_{k}")).alias("mean_x_var")])
    return out.filter("_has").drop("_has")


def last_n_oldest_first(ev: DataFrame, n: int = 6, per_type: int = 5, spec: EventSpec = ACTIONS) -> DataFrame:
    """The compact pipeline's last-n block, numbered from the oldest kept event.

    Per user (wide): the types and times of the ``n`` newest events at positions 1..n
    (1 = the oldest of them, so a short history fills the low positions), the time
    differences between neighbours, each type's count within the kept events over the
    population's count of that type within everyone's kept events, and, per type, the
    ``per_type`` newest times oldest first with their differences. Six statistics are
    given for the kept types, the kept times and the kept differences.
    """
    top = newest_first_rank(ev, n, spec)
    cnt = Window.partitionBy(spec.key)
    pos = top.withColumn("pos", F.count(F.lit(1)).over(cnt) - F.col("rank") + 1)
    t = F.col(spec.kind)
    wide = pos.groupBy(spec.key).agg(
        *[F.max(F.when(F.col("pos") == i, t)).alias(f"type_{i}") for i in range(1, n + 1)],
        *[F.max(F.when(F.col("pos") == i, F.col(spec.time))).alias(f"time_{i}") for i in range(1, n + 1)],
        *[count_when(t == d).alias(f"_n_{d}") for d in spec.domain])
    totals = top.agg(*[count_when(t == d).alias(f"_tot_{d}") for d in spec.domain])
    wide = with_anchor(wide, totals)
    types = F.array(*[F.col(f"type_{i}") for i in range(1, n + 1)])
    times = F.array(*[F.col(f"time_{i}") for i in range(1, n + 1)])
    diffs = [(F.col(f"time_{i + 1}") - F.col(f"time_{i}")).alias(f"diff_{i}") for i in range(1, n)]
    diff_arr = F.array(*[F.col(f"time_{i + 1}") - F.col(f"time_{i}") for i in range(1, n)])
    block = wide.select(
        spec.key, *[F.col(f"type_{i}") for i in range(1, n + 1)], *[F.col(f"time_{i}") for i in range(1, n + 1)],
        *diffs, *[(F.col(f"_n_{d}") / F.col(f"_tot_{d}")).alias(f"type_{d}_tol_pct") for d in spec.domain],
        *array_six_stats(types, "types_"), *array_six_stats(times, "times_"), *array_six_stats(diff_arr, "diffs_"))

    per = newest_first_rank(ev, per_type, spec, by_kind=True)
    per = per.withColumn("pos", F.count(F.lit(1)).over(Window.partitionBy(spec.key, spec.kind)) - F.col("rank") + 1)
    aggs = []
    for d in spec.domain:
        for i in range(1, per_type + 1):
            aggs.append(F.max(F.when((t == d) & (F.col("pos") == i), F.col(spec.time))).alias(f"t{d}_time_{i}"))
    pt = per.groupBy(spec.key).agg(*aggs)
    cols = [spec.key]
    for d in spec.domain:
        cols += [F.col(f"t{d}_time_{i}") for i in range(1, per_type + 1)]
        cols += [(F.col(f"t{d}_time_{i + 1}") - F.col(f"t{d}_time_{i}")).alias(f"t{d}_diff_{i}") for i in range(1, per_type)]
        cols += array_six_stats(F.array(*[F.col(f"t{d}_time_{i + 1}") - F.col(f"t{d}_time_{i}")
                                          for i in range(1, per_type)]), f"t{d}_diffs_")
    return block.join(pt.select(*cols), spec.key, "left")
