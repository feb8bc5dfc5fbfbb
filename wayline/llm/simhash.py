"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most four bits agree in at least four of their eight bytes. The
index therefore posts every distinct fingerprint under its bytes and their positions. A single
byte has 256 values, so its posting lists would hold every 256th fingerprint; bytes are posted in
threes instead, chosen so that any four equal bytes contain one of the triples. Within a posting
list the equal bytes of each pair are counted, pairs short of the guaranteed four are dropped, and
the bit distance of the others is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components, in_blocks, spanning_links

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK = 2048  # fingerprints of a posting list that are compared in one go


def byte_triples() -> list[tuple[int, ...]]:
    """20 triples of byte positions such that any four positions contain one of them.

    The positions form three rings; a triple lies in one ring or takes two positions of a ring
    and one of the next.
    """
    ring = {p: p // 3 for p in range(8)}

    def chosen(triple: tuple[int, ...]) -> bool:
        rings = sorted(ring[p] for p in triple)
        return len(set(rings)) == 1 or any(rings.count(r) == 2 and rings.count((r + 1) % 3) == 1 for r in range(3))

    return [t for t in combinations(range(8), 3) if chosen(t)]


def fingerprint_of(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: A-Z lowered, shingles of ``width`` words hashed with XXH64, majority per bit."""
    words = text.lower().split()
    if not words:
        return 0
    counts, shingles = np.zeros(64, np.int64), max(1, len(words) - width + 1)
    for start in range(0, shingles, 1 << 16):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), HASH_SEED)
                              for i in range(start, min(shingles, start + (1 << 16)))), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view(np.int64)[0])


def simhash(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column (bigint) of a text column; a NULL text counts as empty and has fingerprint 0."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, width) for t in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")).cast("binary"))


def linked_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between the nodes of ``(node, fp)``, distinct fingerprints at most ``max_bits`` apart.

    The links span each group: they connect everything that is within reach, without naming every pair.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the byte triples guarantee a shared posting list for up to 4 differing bits")
    masks = [sum(0xFF << (8 * p) for p in triple) for triple in byte_triples()]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posted = nodes.select("node", "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed]))
                          .alias("triple", "bytes"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(fps: pd.Series, ids: pd.Series) -> pd.Series:
        out = []
        for fp, node in zip(fps, ids):
            fp = np.ascontiguousarray(fp, np.int64).view(np.uint64)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                diff = fp[i] ^ fp[others]
                hit = (diff.view(np.uint8).reshape(-1, 8) == 0).sum(1) >= 8 - max_bits
                hit[hit] = np.bitwise_count(diff[hit]) <= max_bits
                return hit

            out.append([{"a": node[root], "b": node[m]} for root, found in spanning_links(len(fp), near) for m in found])
        return pd.Series(out)

    lists = (in_blocks(posted, ["triple", "bytes"], "fp", BLOCK).groupBy("triple", "bytes", "lo", "hi")
             .agg(F.collect_list(F.struct("fp", "node")).alias("rows")).filter(F.size("rows") > 1))
    return lists.select(F.explode(links("rows.fp", "rows.node")).alias("link")).select("link.a", "link.b")


def fingerprint_groups(docs: DataFrame, width: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, text_key, fp, group)`` of every document; ``group`` is the smallest fingerprint reachable from its own."""
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                                   simhash(F.col(text_col), width).alias("fp")))
    nodes = cut_lineage(rows.select("fp").distinct())
    groups = connected_components(linked_fingerprints(nodes.select(F.col("fp").alias("node"), "fp"), max_bits))
    named = nodes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select("fp", F.coalesce("component", "fp").alias("group"))
    return cut_lineage(rows.join(cut_lineage(named), "fp"))  # stored first, as one fingerprint may have very many documents


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row ``(id, fingerprint, component_id)`` per document.

    ``component_id`` is the smallest id reachable over fingerprints at most ``max_bits`` apart, the
    document itself included. Documents with one fingerprint are one node, so copies cost nothing
    beyond their row. Documents without words share fingerprint 0 and are linked like any other.
    A NULL id is never a component id; a row that holds one gets its group's component.
    """
    rows = fingerprint_groups(docs, width, max_bits, id_col, text_col)
    # Stored first, so that the join can split a group with very many documents
    first = cut_lineage(rows.groupBy("group").agg(F.min("id").alias("component_id")))
    return rows.join(first, "group").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0"))
                                            .alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates of a smaller id; all columns are kept.

    Of each group the row with the smallest id stays. Rows that repeat an id are told apart by their
    texts, so different texts with one id are different documents. Rows without an id all stay.
    """
    groups = fingerprint_groups(docs, width, max_bits, id_col, text_col)
    first = (groups.filter("id IS NOT NULL").groupBy("group").agg(F.min(F.struct("id", "text_key")).alias("_first"))
             .select(F.col("_first.id").alias("_id"), F.col("_first.text_key").alias("_key")))
    keyed = docs.withColumn("_text_key", F.xxhash64(text_col))
    kept = keyed.join(first, (F.col(id_col) == F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left_semi")
    return kept.dropDuplicates([id_col, "_text_key"]).select(docs.columns).union(docs.filter(F.col(id_col).isNull()))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of all documents: fingerprint and smallest linked id per document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
