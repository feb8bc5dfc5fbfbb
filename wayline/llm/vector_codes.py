"""Compression of vectors to short codes: every part of a vector is replaced by its nearest codebook entry.

The codebooks are trained on all vectors by rounds of assigning and averaging, in whole numbers, so
every run gives the same codes. Few parts change their entry in a late round, and adaptive bounds
find them without measuring all distances: a part keeps its closest entries in order, each with a
lower bound on the distance to that entry and all later ones, and one outer bound for the entries it
does not list. Entries move between rounds, and the bounds shrink by as much. Only entries whose bound
does not exceed the distance to the present one are measured, in integers; if the outer bound is
among them, all entries are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .latest_table import LatestTable

PARTS = 8
ENTRIES = 16       # of a codebook; at most 256, as a code holds a byte per part
ROUNDS = 6
SCALE = 4096       # whole numbers per unit
LISTED = 8         # entries that a part lists at first
COVERED = 0.99     # share of the parts that the list has to be long enough for
SLACK = 1e-6       # relative error that stored bounds may have
UNKNOWN = np.iinfo(np.int64).max


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts - entries) ** 2).sum(-1)


def ordered(bounds: np.ndarray) -> np.ndarray:
    """Bounds that hold for all later entries of the list too."""
    return np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1].astype(np.float32)


def measure_all(parts: np.ndarray, book: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``listed`` nearest entries of each part, their bounds and the squared distance to the first."""
    distance = np.stack([squared(parts, entry) for entry in book], axis=1)
    near = np.argsort(distance, axis=1, kind="stable")  # ties go to the lower index
    distance = np.take_along_axis(distance, near, 1)
    beyond = np.full((len(parts), 1), np.inf)
    bounds = np.concatenate([np.sqrt(distance[:, 1:]) * (1 - SLACK), beyond], axis=1)
    return near[:, :listed].astype(np.uint8), ordered(bounds)[:, :listed], distance[:, 0]


def reassign(parts: np.ndarray, near: np.ndarray, bounds: np.ndarray, book: np.ndarray,
             moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lists, bounds and squared distances after the entries ``moved``, and how many bounds were not enough.

    ``near`` lists each part's entries, the present one first. ``bounds`` has one for each entry after
    it, and the outer bound last.
    """
    listed = near.shape[1]
    distance = np.full(near.shape, UNKNOWN)
    distance[:, 0] = squared(parts, book[near[:, 0]])
    shrink = np.concatenate([moved[near[:, 1:]], np.full((len(parts), 1), moved.max())], axis=1)
    bounds = ordered(bounds * (1 - SLACK) - shrink * (1 + SLACK))
    unsure = (bounds <= np.sqrt(distance[:, :1]) * (1 + SLACK)).sum(1)
    for place in range(1, listed):
        rows = np.flatnonzero((unsure >= place) & (unsure < listed))
        distance[rows, place] = squared(parts[rows], book[near[rows, place]])
    # Measured entries lead the list; they are put in order again, ties by index
    order = np.lexsort((np.where(distance < UNKNOWN, near, np.arange(listed)), distance))
    own = np.concatenate([np.zeros((len(parts), 1)), bounds[:, :-1]], axis=1)
    own = np.where(distance < UNKNOWN, np.sqrt(distance) * (1 - SLACK), own)
    near, own, distance = (np.take_along_axis(values, order, 1) for values in (near, own, distance))
    bounds, best = ordered(np.concatenate([own[:, 1:], bounds[:, -1:]], axis=1)), distance[:, 0]
    far = np.flatnonzero(unsure == listed)
    near[far], bounds[far], best[far] = measure_all(parts[far], book, listed)
    return near, bounds, best, unsure


def as_binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one value."""
    data = np.ascontiguousarray(rows).reshape(len(rows), -1).view(np.uint8)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(data.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def from_binary(values: pa.Array, kind: type, parts: int) -> np.ndarray:
    """What ``as_binary`` packed, as (rows, parts, values)."""
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(len(values), parts, -1)


@dataclass(frozen=True)
class Codebooks:
    """``entries`` has the axes part, entry and component; ``moved`` is how far each entry came in the last round."""

    entries: np.ndarray
    moved: np.ndarray | None = None

    def averaged(self, sums: np.ndarray, counts: np.ndarray) -> Codebooks:
        """The entries replaced by the average of their parts, rounded down; unused ones stay."""
        means = sums // np.maximum(counts, 1)[..., None]
        entries = np.where(counts[..., None] > 0, means, self.entries).astype(np.int64)
        return Codebooks(entries, np.sqrt(squared(entries, self.entries)))

    def digest(self) -> str:
        """SHA-256 of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def assign(state: DataFrame, books: Codebooks, listed: int) -> DataFrame:
    """Assign every part to its nearest entry, with the lists and bounds of the round before if there are any.

    The first row of each batch also carries ``tally``: per entry the sum and the number of its parts,
    and how many parts needed how many entries measured.
    """
    parts, entries, width = books.entries.shape

    def round_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = batch["components"].flatten().to_numpy().reshape(len(batch), parts, width).astype(np.int64)
            found = []
            if books.moved is not None:
                near, bounds = from_binary(batch["near"], np.uint8, parts), from_binary(batch["bounds"], np.float32, parts)
            for part, book in enumerate(books.entries):
                if books.moved is None:
                    found.append((*measure_all(rows[:, part], book, listed), np.zeros(len(batch), np.int64)))
                else:
                    found.append(reassign(rows[:, part], near[:, part, :listed], bounds[:, part, :listed], book, books.moved[part]))
            near, bounds, distance, unsure = (np.stack(values, axis=1) for values in zip(*found))
            code = near[:, :, 0]
            sums = [[np.bincount(code[:, part], rows[:, part, i], entries) for i in range(width)] for part in range(parts)]
            counts = [np.bincount(code[:, part], minlength=entries) for part in range(parts)]
            tally = np.concatenate([np.transpose(sums, (0, 2, 1)).ravel().astype(np.int64), np.ravel(counts),
                                    np.bincount(unsure.ravel(), minlength=entries + 1)])
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "label": batch["label"], "components": batch["components"],
                "near": as_binary(near), "bounds": as_binary(bounds), "code": as_binary(code), "error": distance.sum(1),
                "tally": pa.array([tally, *[None] * (len(batch) - 1)], pa.list_(pa.int64()))})

    kept = ", ".join(f"{name} {kind}" for name, kind in state.dtypes if name in ("id", "label"))
    return state.mapInArrow(round_of, f"{kept}, components array<int>, near binary, bounds binary, code binary, error long, "
                                      "tally array<bigint>")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
             id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, Codebooks]:
    """Codes ``(id, label, code, error)`` of all vectors, and the codebooks that they refer to.

    A component x counts as floor(scale * x), limited in size so that squared distances fit in 64 bits
    (to 2 ** 27 in 64 components). ``code`` has a byte per part, the index of its entry; ``error`` is the
    squared distance to those entries. Vectors that are NULL or hold a NULL or non-finite component are
    left out. Those shorter than the longest, or than a
    multiple of ``parts``, count as filled up with zeros. The codebooks start with the vectors of the
    smallest ids (NULL last, equal ids by vector); with fewer vectors than ``entries`` they are smaller.
    Repeated rows count separately.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).filter(whole)
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        none = rows.select("id", "label", F.lit(None).cast("binary").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, Codebooks(np.zeros((parts, 0, 0), np.int64))
    width = max(1, -(-longest // parts))
    most = float(min(math.isqrt((1 << 62) // (parts * width)) // 2, 1 << 30))
    number = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(most)), F.lit(-most))).cast("int"))
    filled = F.concat(number, F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("vector")))
    rows = rows.select("id", "label", filled.alias("components"))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "components").limit(entries).select("components").collect()
    books = Codebooks(np.array([row[0] for row in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2))

    entries = books.entries.shape[1]
    listed, state, table = min(LISTED, entries), rows, LatestTable(vectors.sparkSession, "vector-codes")
    for done in range(rounds + 1):
        state = table.store(assign(state, books, listed))
        if done < rounds:
            tally = (state.filter("tally IS NOT NULL").select(F.posexplode("tally").alias("place", "n"))
                     .groupBy("place").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).orderBy("place").collect())
            sums, counts, unsure = np.split(np.array([int(row["n"]) for row in tally], object),
                                            [books.entries.size, books.entries.size + parts * entries])
            if done:
                enough = np.cumsum(unsure) >= COVERED * unsure.sum()
                listed = min(listed, max(2, int(enough.argmax()) + 1))
            books = books.averaged(sums.reshape(books.entries.shape), counts.reshape(parts, entries))
    return state.select("id", "label", "code", "error"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings with their errors, the errors summed over equal labels and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    # Stored first: the totals' size is then known, and a label with most of the rows can be split in the join
    path = scratch_path(spark, "label-errors")
    (codes.groupBy("label").agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error"))
     .withColumnRenamed("label", "of").write.parquet(path))
    return (codes.join(spark.read.parquet(path), F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(books.digest()).alias("codebooks_sha256")))
