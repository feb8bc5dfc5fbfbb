"""Packing documents into training sequences along a space-filling curve.

A document's vector of hashed tokens is projected to a few dimensions, and the Hilbert curve through
that space gives its key. Range-sorted by key, similar documents are neighbours and fill the same
sequences. The documents of a partition follow one another without gaps, cut wherever a sequence is
full; what is left at its end fills sequences of 512, 256 and so on, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .byte_encoder import ByteEncoder
from .ragged import slices_of, starts_of

TOKENIZER_FILE = "byte_bpe_50k.json"
LENGTH = 1024         # tokens of a sequence, a power of two
END_ID = 0
BUCKETS = 1 << 14     # of the hashed document vectors
DIMENSIONS = 4
BITS = 15             # of a coordinate on the curve
SLICE_BYTES = 1 << 21  # of text that is encoded, or of ids that are cut, in one go


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each cell (a row of coordinates below ``2 ** bits``) along the Hilbert curve.

    From the coarsest to the finest level, every half of the space that the curve runs through in
    another direction is turned back. The coordinates' bits then interleave to a Gray code.
    """
    axes = [np.array(axis, np.int64) for axis in cells.T]
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axes[axis]) & below)
            axes[axis] ^= swapped
            axes[0] ^= np.where(upper, below, swapped)
    gray = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    shift = 1
    while shift < bits * len(axes):  # from the Gray code to the number it stands for
        gray ^= gray >> shift
        shift *= 2
    return gray


def curve_keys(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hilbert keys of the documents that begin at ``starts`` in ``ids``; equal texts have equal keys.

    A vector tells which buckets a document's tokens fall into. Its projections, scaled by its length,
    are about normally distributed, and the logistic function spreads them over the cells.
    """
    directions = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))
    document = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    bucket = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % BUCKETS
    document, bucket = np.divmod(np.unique(document * BUCKETS + bucket), BUCKETS)
    held = np.bincount(document, minlength=len(starts) - 1)
    projected = np.stack([np.bincount(document, directions[bucket, axis], len(held)) for axis in range(DIMENSIONS)], axis=1)
    spread = 1 / (1 + np.exp(-1.7 * projected / np.sqrt(np.maximum(held, 1))[:, None]))
    return hilbert_keys(np.minimum(spread * (1 << BITS), (1 << BITS) - 1).astype(np.int64))


def encoded(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``(id, key, row, ids)``: the curve's key, a number that tells equal ids apart, and the token ids as 16 or 32 bit integers."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = ByteEncoder(vocabulary), TaskContext.get().partitionId() << 33
        kind = id_type(encoder.size)
        for batch in batches:
            for part in slices_of(batch["size"].to_numpy(), SLICE_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                found = [np.append(encoder.encode(text), end_id).astype(kind) for text in rows["text"].to_pylist()]
                starts = starts_of(np.array([len(ids) for ids in found], np.int64))
                yield pa.RecordBatch.from_pydict({
                    "id": rows["id"], "key": curve_keys(np.concatenate(found), starts), "row": number + np.arange(len(rows)),
                    "ids": pa.array([ids.tobytes() for ids in found], pa.binary())})
                number += len(rows)

    return docs.mapInArrow(encode, f"id {dict(docs.dtypes)['id']}, key long, row long, ids binary")


def id_type(size: int) -> type:
    return np.uint16 if size <= 1 << 16 else np.uint32


def cut(spans: pa.Table, ids: np.ndarray, sequences: np.ndarray, first: int) -> pa.RecordBatch:
    """The ids of all ``spans`` cut into sequences of the given lengths, which they fill; ``first`` numbers the first one."""
    span_starts, sequence_starts = starts_of(spans["length"].to_numpy()), starts_of(sequences)
    at = np.unique(np.concatenate([span_starts, sequence_starts]))
    span, sequence = (np.searchsorted(starts, at[:-1], "right") - 1 for starts in (span_starts, sequence_starts))
    rows = spans.take(pa.array(span)).combine_chunks()
    data = np.ascontiguousarray(ids, np.dtype("<u4"))
    return pa.RecordBatch.from_pydict({
        "id": rows["id"].combine_chunks(), "start": rows["start"].to_numpy() + at[:-1] - span_starts[span], "length": np.diff(at),
        "doc_tokens": rows["doc_tokens"].combine_chunks(), "sequence_id": first + sequence, "offset": at[:-1] - sequence_starts[sequence],
        "ids": pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(data)])})


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pieces ``(id, start, length, doc_tokens, sequence_id, offset, ids)`` of all documents in their sequences.

    ``vocabulary`` is a tokenizers file as text; ``end_id`` follows each document. A piece holds the
    ``length`` ids of its document from ``start`` on, as little-endian unsigned 32-bit integers, and
    lies at ``offset`` in its sequence. Sequences have ``length`` tokens (a power of two) or, at the end
    of a partition, a smaller power of two. A NULL text counts as empty; NULL and repeated ids do no harm.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).alias("size"))
    path = scratch_path(docs.sparkSession, "curve")  # else sorting by range would encode every text twice
    encoded(rows, vocabulary, end_id).write.parquet(path)
    kind = id_type(ByteEncoder(vocabulary).size)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, left, left_ids = TaskContext.get().partitionId() << 33, None, np.array([], kind)
        for batch in batches:
            for part in slices_of(batch["size"].to_numpy(), SLICE_BYTES):
                found = batch.slice(part.start, part.stop - part.start)
                sizes = found["size"].to_numpy().astype(np.int64) // np.dtype(kind).itemsize
                spans = pa.table({"id": found["id"], "start": np.zeros(len(found), np.int64), "length": sizes, "doc_tokens": sizes})
                spans = pa.concat_tables([left, spans]) if left else spans
                ids = np.concatenate([left_ids, np.frombuffer(b"".join(found["ids"].to_pylist()), kind)])
                # Whole sequences leave; the rest of the last documents waits for what follows
                ends, full = starts_of(spans["length"].to_numpy())[1:], len(ids) // length
                split = int(np.searchsorted(ends, full * length, "right"))
                left, left_ids = spans.slice(split), ids[full * length:]
                if full:
                    inside = full * length - (int(ends[split - 1]) if split else 0)
                    used = spans.slice(0, split)
                    if inside:
                        used = pa.concat_tables([used, with_span(left.slice(0, 1), 0, inside)])
                        left = pa.concat_tables([with_span(left.slice(0, 1), inside, None), left.slice(1)])
                    yield cut(used, ids[:full * length], np.full(full, length), number)
                    number += full
        if len(left_ids):
            powers = 1 << np.arange(length.bit_length())[::-1]
            yield cut(left, left_ids, powers[len(left_ids) & powers > 0], number)

    ordered = (docs.sparkSession.read.parquet(path).repartitionByRange("key", "id", "row").sortWithinPartitions("key", "id", "row")
               .select("id", "ids", F.octet_length("ids").alias("size")))
    return ordered.mapInArrow(fill, f"id {dict(rows.dtypes)['id']}, start long, length long, doc_tokens long, sequence_id long, "
                                    "offset long, ids binary")


def with_span(row: pa.Table, skipped: int, length: int | None) -> pa.Table:
    """One span without its first ``skipped`` ids, and with ``length`` of the others or all."""
    [span] = row.to_pylist()
    span |= {"start": span["start"] + skipped, "length": span["length"] - skipped if length is None else length}
    return pa.Table.from_pylist([span], row.schema)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its token ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        pieces = pack(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), file.read())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
