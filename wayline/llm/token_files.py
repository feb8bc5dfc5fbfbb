"""Token ids of a corpus in compact binary files.

The documents are range-partitioned and sorted by id, so the files hold them in ascending order. A
file is a run of blocks of Simple-8b words, followed by the documents' ids and lengths, the start
and length of every block, and a footer; a block is decoded on its own, all its words at once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path
from . import simple8b
from .blob_files import read_blobs, write_blobs
from .ragged import starts_of
from .word_encoder import WordEncoder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 23
SLICE = 512  # documents that are encoded together
DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "<i8"), ("ids", "<i8")])
BLOCK = np.dtype([("start", "<i8"), ("ids", "<i8")])
FOOTER = np.dtype([("part", "<i8"), ("number", "<i8"), ("documents", "<i8"), ("blocks", "<i8"), ("end", "S4")])
END = b"S8B\n"


def file_bytes(part: int, number: int, documents: np.ndarray, ids: np.ndarray) -> bytes:
    """A file with the given documents; ``part`` and ``number`` order it among the others."""
    packed = [simple8b.encode(ids[at:at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
    blocks = np.zeros(len(packed), BLOCK)
    blocks["start"] = starts_of(np.array([len(words) for words in packed], np.int64))[:-1]
    blocks["ids"] = [min(BLOCK_IDS, len(ids) - at) for at in range(0, len(ids), BLOCK_IDS)]
    footer = np.array([(part, number, len(documents), len(blocks), END)], FOOTER)
    return b"".join([*[words.tobytes() for words in packed], documents.tobytes(), blocks.tobytes(), footer.tobytes()])


def parse_file(content: bytes) -> tuple[np.void, np.ndarray, np.ndarray]:
    """Footer, documents and ids of a file."""
    footer = np.frombuffer(content[-FOOTER.itemsize:], FOOTER)[0]
    blocks_at = len(content) - FOOTER.itemsize - int(footer["blocks"]) * BLOCK.itemsize
    documents_at = blocks_at - int(footer["documents"]) * DOCUMENT.itemsize
    blocks = np.frombuffer(content[blocks_at:-FOOTER.itemsize], BLOCK)
    words = np.frombuffer(content[:documents_at], "<u8")
    ends = np.append(blocks["start"][1:], len(words))
    ids = [simple8b.decode(words[start:end], int(count)) for (start, count), end in zip(blocks, ends)]
    return footer, np.frombuffer(content[documents_at:blocks_at], DOCUMENT), np.concatenate([*ids, np.array([], np.uint64)])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the ids of every row of ``docs``, each followed by ``end_id``, in ascending order of its id.

    ``tokenizer`` is a tokenizers file as text. A NULL text has only the end id; rows with a NULL
    id come first; rows that repeat an id follow one another.
    """
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        part, number, documents, parts = TaskContext.get().partitionId(), 0, [], []

        def file() -> pa.RecordBatch:
            content = file_bytes(part, number, np.concatenate(documents), np.concatenate(parts))
            documents.clear(), parts.clear()
            return pa.RecordBatch.from_pydict({"content": pa.array([content], pa.binary())})

        for batch in (batch.slice(at, SLICE) for batch in batches for at in range(0, len(batch), SLICE)):
            ids, counts = encoder.encode(batch["text"])
            listed = np.zeros(len(batch), DOCUMENT)
            listed["doc_id"] = batch["id"].fill_null(0).to_numpy()
            listed["known"] = batch["id"].is_valid().to_numpy(zero_copy_only=False)
            listed["ids"] = counts + 1
            documents.append(listed)
            parts.append(np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32))
            if sum(map(len, parts)) >= FILE_IDS:
                yield file()
                number += 1
        if documents:
            yield file()

    write_blobs(rows.mapInArrow(pack, "content binary"), path, END[-1])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of all files under ``path`` with their token ids: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before; the checksum is over the ids as little-endian
    unsigned 32-bit integers.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                footer, documents, ids = parse_file(content.as_buffer().to_pybytes())
                starts = starts_of(documents["ids"])
                data = memoryview(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(documents), footer["part"]), "number": np.full(len(documents), footer["number"]),
                    "doc_id": pa.array(documents["doc_id"], mask=documents["known"] == 0), "start": starts[:-1],
                    "n_tokens": documents["ids"],
                    "ids_crc32": np.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts[:-1], starts[1:])], np.int64)})

    rows = cut_lineage(read_blobs(spark, path).mapInArrow(
        parse, "part long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"))
    files = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    firsts = files.select("part", "number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    return rows.join(firsts, ["part", "number"]).select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files and report each document as read back from them."""
    path = scratch_path(spark, "tokens")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        write_token_files(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), path, file.read())
    return read_token_files(spark, path)
