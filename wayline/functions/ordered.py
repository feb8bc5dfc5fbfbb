"""Ordered scans over per-user event logs that stay balanced when one user is huge.

A user's events are ordered by ``(time, tie)``. Many features need, for every event, a
state of the strictly earlier events of the same user: the previous event's values, the
last non-NULL value of some expression, or a running count. A plain window partitioned by
the user would sort each user's whole history inside one task, which is a straggler (or
a spill storm) when one user holds a large share of the log.

``prefix_scan`` therefore splits the history of each hot user (one holding more than
``1 / HOT_SHARE`` of all events) into time chunks of ``chunk`` seconds; every other user
is one chunk. Chunks preserve the order because they depend on time alone. The hot-user
list is bounded by construction (at most ``HOT_SHARE`` users) and part of the plan. The state is
computed inside each (user, chunk) window, and the state carried in from earlier chunks
comes from a small per-(user, chunk) summary table whose own window only holds one row per
chunk. The summary is joined back on (user, chunk), which is the partitioning the chunk
windows already produced. Only hot users have one: a history in a single chunk needs no
state from elsewhere, so the log itself is shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 3600
HOT_SHARE = 1000
SALTS = 64


@dataclass(frozen=True)
class EventSpec:
    """Names of the key, time, tie-breaker and type columns of an event log."""

    key: str = "userid"
    time: str = "actionTime"
    tie: str = "seq"
    kind: str = "actionType"
    domain: tuple = field(default=tuple(range(1, 10)))


ACTIONS = EventSpec()
ORDERS = EventSpec(key="userid", time="orderTime", tie="orderid", kind="orderType", domain=(0, 1))


@dataclass(frozen=True)
class Lag:
    """Value of ``expr`` at the previous event (NULL for the first)."""

    name: str
    expr: Column


@dataclass(frozen=True)
class LastNonNull:
    """Latest non-NULL value of ``expr`` among strictly earlier events."""

    name: str
    expr: Column


@dataclass(frozen=True)
class CountBefore:
    """Sum of the 0/1 (or numeric) ``expr`` over strictly earlier events; 0 for the first.

    With ``total`` set, also adds ``{name}_total``: the sum over all the user's events.
    """

    name: str
    expr: Column
    total: bool = False


def hot_keys(df: DataFrame, key: str, share: int = HOT_SHARE) -> list:
    """Keys holding more than 1/``share`` of all rows, so at most ``share`` of them.

    They are found once, by a job of its own; scans over rows derived from ``df`` can be given the same list.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1))).scalar()
    hot = counts.filter(F.col(key).isNotNull() & (F.col("_n") * share > total)).select(key)
    return [row[0] for row in hot.collect()]


def with_chunks(df: DataFrame, spec: EventSpec, chunk: int, share: int = HOT_SHARE, hot: list | None = None) -> DataFrame:
    """Add ``_chunk``: the time chunk for hot keys, a single chunk (-1) for all others.

    Rows that already have it keep it, and with it their place: further scans do not shuffle them again."""
    if "_chunk" in df.columns:
        return df
    hot = hot_keys(df, spec.key, share) if hot is None else hot
    return df.withColumn("_chunk", F.when(F.col(spec.key).isin(hot), F.floor(F.col(spec.time) / F.lit(chunk))).otherwise(
        F.lit(-1).cast("long")))


def join_per_key(df: DataFrame, per_key: DataFrame, spec: EventSpec, hot: list | None = None) -> DataFrame:
    """Join events with one row per key, the events of a hot key in ``SALTS`` parts by their tie-breaker.

    An aggregate by key over the result combines each part before anything is shuffled by key.
    """
    is_hot = F.col(spec.key).isin(hot_keys(df, spec.key) if hot is None else hot)
    parts = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salt = F.when(is_hot, F.pmod(F.xxhash64(spec.tie), F.lit(SALTS)).cast("int")).otherwise(0)
    return df.withColumn("_salt", salt).join(per_key.withColumn("_salt", F.explode(parts)), [spec.key, "_salt"]).drop("_salt")


def prefix_scan(df: DataFrame, steps, spec: EventSpec = ACTIONS, chunk: int = DEFAULT_CHUNK,
                share: int = HOT_SHARE, hot: list | None = None) -> DataFrame:
    """Add one column per step with the state over strictly earlier events of the same key."""
    key, time, tie = spec.key, spec.time, spec.tie
    cols = df.columns
    hot = hot_keys(df, key, share) if hot is None else hot
    base = with_chunks(df, spec, chunk, share, hot)
    order = [F.col(time), F.col(tie)]
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    inner = [F.row_number().over(w).alias("_pos")]
    tail = []
    for i, s in enumerate(steps):
        v = s.expr  # not a column of its own, which would be shuffled beside those it is made of
        if isinstance(s, Lag):
            inner.append(F.lag(v).over(w).alias(f"_in{i}"))
            tail.append(F.max_by(v, F.struct(*order)).alias(f"_t{i}"))
        elif isinstance(s, LastNonNull):
            inner.append(F.last(v, ignorenulls=True).over(before).alias(f"_in{i}"))
            tail.append(F.max_by(v, F.when(v.isNotNull(), F.struct(*order))).alias(f"_t{i}"))
        elif isinstance(s, CountBefore):
            inner.append(F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_in{i}"))
            if s.total:
                inner.append(F.coalesce(F.sum(v).over(Window.partitionBy(key, "_chunk")), F.lit(0)).alias(f"_own{i}"))
            tail.append(F.coalesce(F.sum(v), F.lit(0)).alias(f"_t{i}"))
        else:
            raise TypeError(f"unknown step {s!r}")
    scanned = base.select("*", *inner)

    summary = base.filter(F.col(key).isin(hot)).groupBy(key, "_chunk").agg(*tail)
    wc = Window.partitionBy(key).orderBy("_chunk")
    wc_before = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.col(key), F.col("_chunk")]
    for i, s in enumerate(steps):
        t = F.col(f"_t{i}")
        if isinstance(s, Lag):
            carry.append(F.lag(t).over(wc).alias(f"_c{i}"))
        elif isinstance(s, LastNonNull):
            carry.append(F.last(t, ignorenulls=True).over(wc_before).alias(f"_c{i}"))
        else:
            carry.append(F.coalesce(F.sum(t).over(wc_before), F.lit(0)).alias(f"_c{i}"))
            if s.total:
                carry.append(F.sum(t).over(Window.partitionBy(key)).alias(f"_tot{i}"))
    carried = summary.select(*carry)

    joined = scanned.join(carried, [key, "_chunk"], "left") if hot else scanned
    out = [F.col(c) for c in cols]
    for i, s in enumerate(steps):
        inn, car = F.col(f"_in{i}"), F.col(f"_c{i}") if hot else F.lit(None)
        if isinstance(s, Lag):
            out.append(F.when(F.col("_pos") == 1, car).otherwise(inn).alias(s.name))
        elif isinstance(s, LastNonNull):
            out.append(F.coalesce(inn, car).alias(s.name))
        else:
            out.append((inn + F.coalesce(car, F.lit(0))).alias(s.name))
            if s.total:
                out.append((F.coalesce(f"_tot{i}", f"_own{i}") if hot else F.col(f"_own{i}")).alias(f"{s.name}_total"))
    return joined.select(*out)


def with_previous(df: DataFrame, cols, spec: EventSpec = ACTIONS, chunk: int = DEFAULT_CHUNK, hot: list | None = None) -> DataFrame:
    """Add ``prev_{c}`` for each column ``c``: its value at the user's previous event."""
    return prefix_scan(df, [Lag(f"prev_{c}", F.col(c)) for c in cols], spec, chunk, hot=hot)


def newest_first_rank(df: DataFrame, k: int, spec: EventSpec = ACTIONS, by_kind: bool = False,
                      then=()) -> DataFrame:
    """Keep each user's (or each user-and-type's) ``k`` newest events with ``rank`` 1..k.

    The rank filter becomes a ``WindowGroupLimit`` that Spark also applies before the
    shuffle, so only ``k`` rows per key and input partition travel, however hot the key.
    ``then`` names further columns that order rows equal in (time, tie), e.g. exact copies.
    """
    parts = [spec.key, spec.kind] if by_kind else [spec.key]
    w = Window.partitionBy(*parts).orderBy(F.col(spec.time).desc(), F.col(spec.tie).desc(),
                                           *[F.col(c).desc() for c in then])
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def newest_struct(spec: EventSpec = ACTIONS) -> Column:
    """Ordering struct ``(time, tie)``; its max is the newest event."""
    return F.struct(F.col(spec.time).alias("t"), F.col(spec.tie).alias("s"))
