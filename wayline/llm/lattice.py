"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects the unit vectors onto eight random directions and decodes the
result to the nearest point of the E8 lattice. A vector is posted under that point and under the
neighbouring points it lies closest to, so two vectors with a cosine at or above the threshold
meet in at least one cell of one table with near certainty; a cell's pairs are then verified by
cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components, in_blocks, spanning_links

MIN_COSINE = 0.98
TABLES = 6
PROBES = 4     # lattice points a vector is posted under in each table
SPREAD = 1.4   # standard deviation of the projections, in lattice units: larger means smaller cells
BLOCK = 1024   # vectors of a cell that are compared in one go


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest E8 vectors: two entries of +-1, or all entries +-1/2 with an even number of minus signs."""
    pairs = [[{i: a, j: b}.get(k, 0.0) for k in range(8)] for i, j in combinations(range(8), 2)
             for a, b in product((1.0, -1.0), repeat=2)]
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(pairs + halves)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: the closer of the nearest points of D8 and of D8 moved by one half."""
    def even_sum(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        odd = np.flatnonzero(point.sum(1) % 2)
        worst = np.abs(y - point)[odd].argmax(1)
        point[odd, worst] += np.where(y[odd, worst] >= point[odd, worst], 1, -1)
        return point

    whole, half = even_sum(x), even_sum(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cells_of(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = 0) -> np.ndarray:
    """Cell codes (rows x tables * probes) of unit vectors: their lattice point and its nearest neighbours per table."""
    rng, steps = np.random.default_rng(seed), lattice_neighbours()
    mix = rng.integers(1, 1 << 62, (tables, 8)) * 2 + 1
    codes = []
    for table in range(tables):
        x = unit @ (rng.standard_normal((unit.shape[1], 8)) * SPREAD)
        point = nearest_point(x)
        near = np.argsort(-((x - point) @ steps.T), axis=1, kind="stable")[:, :probes - 1]
        points = np.concatenate([point[:, None], point[:, None] + steps[near]], axis=1)
        codes.append((np.rint(2 * points).astype(np.int64) * mix[table]).sum(2))
    return np.concatenate(codes, axis=1)


def matrix(lists: pa.Array) -> np.ndarray:
    """A list column whose lists have one length, as rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows divided by their length in double precision; their largest entry is divided out first, against overflow."""
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def with_cells(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """Add ``cells``, the codes of the lattice points that each row's ``embedding`` is posted under."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for dim in set(table["dim"].to_pylist()):
                same = table.filter(pa.compute.equal(table["dim"], dim)).combine_chunks()
                codes = cells_of(unit_rows(matrix(same["embedding"].combine_chunks())), tables, probes)
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, codes.shape[1], np.int32), codes.ravel())
                yield from same.append_column("cells", lists).to_batches()

    schema = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(add, f"{schema}, cells array<bigint>")


def linked_in_cells(groups: DataFrame, min_cosine: float) -> DataFrame:
    """Verified links of each cell's vectors: ``(node, links, root)``, ``links`` counting copies of the partners.

    Two vectors may share several cells. Their link counts only in the one with the smallest code,
    which both rows know from their cell lists, so no pair has to be written down to be counted once.
    """
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {"node": [], "links": [], "root": []}
            for cell, across, rows in zip(batch["cell"].to_pylist(), batch["across"].to_pylist(), batch["rows"]):
                rows = rows.values
                node, copies, block = (rows.field(c).to_numpy() for c in ("node", "copies", "block"))
                unit = unit_rows(matrix(rows.field("embedding")))
                near = unit @ unit.T >= min_cosine
                np.fill_diagonal(near, False)
                if across:
                    near &= block[:, None] != block[None]
                codes = matrix(rows.field("cells"))
                row, _ = np.nonzero(codes < cell)
                _, code, seen = np.unique(codes[codes < cell], return_inverse=True, return_counts=True)
                shared = seen[code] > 1
                if shared.any():
                    member = np.zeros((len(node), len(seen)), np.float32)
                    member[row[shared], code[shared]] = 1
                    member = member[:, seen > 1]
                    near &= member @ member.T == 0
                links, root = near @ copies, node.copy()
                for first, others in spanning_links(len(node), lambda i, left: near[i, left]):
                    root[others] = node[first]
                for name, values in (("node", node), ("links", links), ("root", root)):
                    found[name].append(values[links > 0])
            yield pa.RecordBatch.from_pydict({k: np.concatenate(v).astype(np.int64) if v else np.array([], np.int64)
                                              for k, v in found.items()})

    return groups.mapInArrow(verify, "node long, links long, root long")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, probes: int = PROBES,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row ``(id, n_links, component_id, kept)`` per vector.

    Two vectors are linked when their labels are equal and not NULL and their cosine is at least
    ``min_cosine``; ``n_links`` counts a vector's direct links, ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the rows that are their group's smallest. Vectors that
    are NULL, empty, zero or hold a NULL or non-finite entry link with nothing, like those of
    another length. Equal vectors are compared once and counted as often as they occur.
    """
    number = F.col("embedding")
    whole = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("embedding"), F.col(label_col).alias("label"))
    comparable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & whole & F.exists(number, lambda x: x != 0), F.lit(False))
    usable = rows.filter(comparable)
    distinct = usable.groupBy("label", "embedding").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    coded = cut_lineage(with_cells(distinct.withColumn("dim", F.size("embedding")), tables, probes))

    keys = ["label", "dim", "cell"]
    posted = coded.select("label", "dim", "node", F.explode(F.array_distinct("cells")).alias("cell"))
    members = in_blocks(posted, keys, "node", BLOCK).join(coded.drop("label", "dim"), "node")
    groups = (members.groupBy(*keys, "lo", "hi")
              .agg(F.collect_list(F.struct("node", "copies", "block", "embedding", "cells")).alias("rows"))
              .select("cell", (F.col("lo") != F.col("hi")).alias("across"), "rows"))
    found = cut_lineage(linked_in_cells(groups, min_cosine))

    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (coded.select("label", "embedding", "node", "copies").join(links, "node", "left")
             .join(components, "node", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = usable.join(named, ["label", "embedding"]).select("id", "n_links", "component_id")
    alone = rows.filter(~comparable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def lattice_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: direct links and smallest linked id per vector."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
