"""Alignment of the tokens that two tokenizers give for the same texts.

Both cut the same bytes, so their tokens can be grouped between the places where a token of each
ends. Such a place is looked for from the middle of a text outwards, by bisection in the other
tokenizer's ends, and both halves are treated in the same way; an interval without one is a group.
All intervals of a slice of documents take each step together.

Two tokens that end together are linked. The shorter one is then a suffix of the longer, so the
vocabularies bound how many different pairs there can be, however large the corpus is.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import scratch_path
from .byte_encoder import ByteEncoder
from .ragged import slices_of, starts_of

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20  # of text that is aligned in one go


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The text that each piece stands for: U+2581 is a space, and byte pieces such as <0x0A> are that byte."""
    return [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(len(pieces))]


def token_bytes(encoder: ByteEncoder) -> list[bytes]:
    found = [b""] * encoder.size
    for token, number in encoder.ranks.items():
        found[number] = token
    return found


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Codes ``a_id * len(b) + b_id``, ascending, of all pairs of which one token is the other's suffix."""
    by_bytes: tuple = (defaultdict(list), defaultdict(list))
    for known, tokens in zip(by_bytes, (a, b)):
        for number, token in enumerate(tokens):
            known[token].append(number)
    shorter_b = [i * len(b) + j for i, token in enumerate(a) for at in range(len(token)) for j in by_bytes[1].get(token[at:], ())]
    shorter_a = [i * len(b) + j for j, token in enumerate(b) for at in range(1, len(token)) for i in by_bytes[0].get(token[at:], ())]
    return np.sort(np.array(shorter_b + shorter_a, np.int64))


def common_ends(a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Indices, ascending, of the entries of ``a`` that ``b`` holds too; both ascend without repeats.

    ``known`` has some of these indices, the last one of ``a`` among them.
    """
    low, high, tried, found = np.append(0, known + 1)[:-1], known, np.zeros(len(known), np.int64), [known]
    while len(low):
        open_ = tried < high - low
        low, high, tried = low[open_], high[open_], tried[open_]
        place = low + (high - low) // 2 + np.where(tried % 2, -(tried + 1) // 2, tried // 2)
        shared = b[np.searchsorted(b, a[place])] == a[place]
        cuts = place[shared]
        found.append(cuts)
        low, high, tried = (np.concatenate([low[~shared], low[shared], cuts + 1]), np.concatenate([high[~shared], cuts, high[shared]]),
                            np.concatenate([tried[~shared] + 1, np.zeros(2 * len(cuts), np.int64)]))
    return np.sort(np.concatenate(found))


def joined(values: pa.Array, picked: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The picked values, joined from each of ``starts`` to the next."""
    if not len(picked):
        return [b""] * (len(starts) - 1)
    _, ends, data = values.take(pa.array(picked)).buffers()
    ends = np.frombuffer(ends, np.int64)[starts].tolist()
    return [data[start:end].to_pybytes() if end > start else b"" for start, end in zip(ends, ends[1:])]


class Aligner:
    """Aligns slices of texts; ``vocabulary`` is a tokenizers file as text, ``model`` a sentencepiece file."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        self.encoder, self.pieces = ByteEncoder(vocabulary, plain_specials=True), SentencePieceProcessor(model_proto=model)
        tokens = token_bytes(self.encoder), piece_bytes(self.pieces)
        self.links = possible_links(*tokens)
        self.sizes = [np.array([len(token) for token in known], np.int64) for known in tokens]
        self.piece_table = pa.array(tokens[1], pa.large_binary())
        # Each id as text, followed by what may come after it
        self.width = max(map(len, tokens))
        self.names = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.width)], pa.large_string()).cast(pa.large_binary())

    def aligned(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Number of tokens of both kinds, groups as text, links and their number of every text; texts must not be empty.

        A text that the pieces don't give back byte by byte has no tokens.
        """
        a = [self.encoder.encode(" " + text) for text in texts]
        b = self.pieces.encode(texts, num_threads=1)
        b_starts = starts_of(np.array([len(ids) for ids in b], np.int64))
        b_ids = np.fromiter(chain.from_iterable(b), np.int64, b_starts[-1])
        same = np.array([found == b" " + text.encode() for found, text in zip(joined(self.piece_table, b_ids, b_starts), texts)], bool)
        b_counts = np.where(same, np.diff(b_starts), 0)
        b_ids = b_ids[np.repeat(same, np.diff(b_starts))]
        a_counts = np.array([len(ids) if kept else 0 for ids, kept in zip(a, same)], np.int64)
        a_ids = np.concatenate([np.array([], np.int64), *[ids for ids, kept in zip(a, same) if kept]]).astype(np.int64)

        a_ends, b_ends = (np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (a_ids, b_ids)))
        last = np.cumsum(a_counts)[same] - 1
        a_cuts = common_ends(a_ends, b_ends, last)
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
        links = np.searchsorted(self.links, a_ids[a_cuts] * len(self.piece_table) + b_ids[b_cuts]).astype(np.int32)
        link_starts = np.searchsorted(a_cuts, starts_of(a_counts))
        return a_counts, b_counts, self.groups(a_ids, b_ids, a_cuts, b_cuts, link_starts), links, np.diff(link_starts)

    def groups(self, a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, starts: np.ndarray) -> list[str]:
        """Groups as ``a1,a2|b1;a3|b2,b3``; document i has the groups from ``starts[i]`` on."""
        a_group, b_group = (np.searchsorted(cuts, np.arange(len(ids))) for cuts, ids in ((a_cuts, a_ids), (b_cuts, b_ids)))
        a_before, b_before = np.append(0, a_cuts + 1), np.append(0, b_cuts + 1)
        named = np.zeros(len(a_ids) + len(b_ids), np.int64)
        a_names, b_names = a_ids.copy(), b_ids.copy()
        a_names[a_cuts] += self.width
        b_names[b_cuts] += 2 * self.width
        named[np.arange(len(a_ids)) + b_before[a_group]] = a_names
        named[np.arange(len(b_ids)) + a_before[b_group + 1]] = b_names
        return [text[:-1].decode() for text in joined(self.names, named, (a_before + b_before)[starts])]


def align(docs: DataFrame, vocabulary: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, n_a, n_b, groups, links)`` per document.

    ``n_a`` and ``n_b`` count the tokens of both kinds. ``groups`` lists their ids, as in
    ``a1,a2|b1;a3|b2,b3``. ``links`` has for every group its last tokens, which end together, as index
    into ``possible_links``. Texts that are NULL or empty, or that the pieces don't give back byte by
    byte, have no tokens. Repeated and NULL ids do no harm.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).alias("size"))

    def align_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, model)
        for batch in batches:
            for part in slices_of(batch["size"].to_numpy(), SLICE_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                filled = np.flatnonzero(rows["size"].to_numpy())
                a, b, links, groups = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.array([], np.int32), [""] * len(rows)
                counts = np.zeros(len(rows), np.int64)
                if len(filled):
                    a[filled], b[filled], found, links, counts[filled] = aligner.aligned(rows["text"].take(pa.array(filled)).to_pylist())
                    for i, text in zip(filled, found):
                        groups[i] = text
                yield pa.RecordBatch.from_pydict({
                    "id": rows["id"], "n_a": a, "n_b": b, "groups": pa.array(groups, pa.string()),
                    "links": pa.ListArray.from_arrays(starts_of(counts).astype(np.int32), links)})

    return rows.mapInArrow(align_texts, f"id {dict(rows.dtypes)['id']}, n_a long, n_b long, groups string, links array<int>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each link occurs: ``(link, n)``, at most one row per possible link."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))


def scored(aligned: DataFrame, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    """Add ``n_best``, how many of a row's links are in ``best``, and ``count_sum``, their summed ``counts``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, ends = batch["links"].flatten().to_numpy(), starts_of(batch["links"].value_lengths().to_numpy())
            for name, values in (("n_best", best), ("count_sum", counts)):
                batch = batch.append_column(name, pa.array(np.diff(starts_of(values[links])[ends])))
            yield batch

    return aligned.mapInArrow(score, ", ".join(f"{name} {kind}" for name, kind in aligned.dtypes) + ", n_best long, count_sum long")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how usual its links are in the corpus."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, BYTE_FILE), encoding="utf-8") as text, open(os.path.join(tokenizers, PIECE_FILE), "rb") as data:
        vocabulary, model = text.read(), data.read()
    path = scratch_path(spark, "aligned")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    (align(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), vocabulary, model)
     .select("id", "n_a", "n_b", digest.alias("groups_sha256"), "links").write.parquet(path))
    rows = spark.read.parquet(path)

    aligner = Aligner(vocabulary, model)
    counts, found = np.zeros(len(aligner.links), np.int64), link_counts(rows).toPandas()
    counts[found["link"]] = found["n"]
    highest, piece = np.zeros(len(aligner.piece_table), np.int64), aligner.links % len(aligner.piece_table)
    np.maximum.at(highest, piece, counts)
    links = F.size("links").cast("long")
    return scored(rows, counts, counts == highest[piece]).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), "n_best", "count_sum",
        "groups_sha256")
