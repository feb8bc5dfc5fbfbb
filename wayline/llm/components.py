"""Connected components over a distributed edge table, and the links inside one posting list.

Near-duplicate operators find links between rows and need the group each row belongs to.
Neither the links nor the groups ever pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph with edges ``(a, b)``: one row ``(node, component)`` per node that has an edge.

    ``component`` is the smallest node reachable. Each pass points every node at its smallest
    neighbour, follows the pointers to their roots (their depth halves with every join) and keeps
    only the edges between different roots, so at least half of the nodes vanish per pass. A NULL
    end makes an edge void; loops and repeated edges do no harm.
    """
    labels = None
    edges = cut_lineage(edges.filter("a != b").select("a", "b").distinct())
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        roots = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")))
        moved = True
        while moved:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("up"))
            roots = cut_lineage(roots.join(above, "root").select("node", F.col("up").alias("root"),
                                                                 (F.col("up") != F.col("root")).alias("moved")))
            moved = not roots.filter("moved").isEmpty()
            roots = roots.select("node", "root")
        left, right = (roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab")
        edges = cut_lineage(edges.join(left, "a").join(right, "b").filter("root_a != root_b")
                            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
        if labels is None:
            labels = roots
        else:
            later = roots.select(F.col("node").alias("root"), F.col("root").alias("up"))
            labels = labels.join(later, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
    return labels.select("node", F.col("root").alias("component"))


def in_blocks(rows: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """Rows of every key that occurs at least twice, dealt so that no group of ``(*keys, lo, hi)`` is large.

    A key with more than ``size`` rows is cut into blocks by a hash of ``member``; each pair of
    blocks ``lo <= hi`` becomes one group holding the rows of both, so any two rows of a key meet
    in some group and a group holds about ``2 * size`` rows however common its key is. ``block`` is
    each row's own block.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return (rows.join(counts.select(*keys, F.ceil(F.col("n") / size).cast("int").alias("blocks")), keys)
            .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")})
            .drop("blocks", "other")
            .repartition(*keys, "lo", "hi"))


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterable[tuple[int, np.ndarray]]:
    """Links that connect what ``near`` connects among ``n`` rows: (root, members), each member named once.

    ``near(i, others)`` tells which of ``others`` are linked to row ``i``. Rows leave the search
    as soon as they are reached, so a dense group costs about one comparison a row and yields one
    link a row, not one per pair.
    """
    left = np.arange(n)
    while left.size > 1:
        root, left, reached = left[0], left[1:], []
        queue = [root]
        while queue and left.size:
            hit = near(queue.pop(), left)
            found, left = left[hit], left[~hit]
            queue.extend(found)
            reached.append(found)
        yield root, np.concatenate(reached)


def size_of(text: Column) -> Column:
    """UTF-8 bytes of a text, none for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
