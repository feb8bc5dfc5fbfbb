"""Byte-level BPE encoding and decoding with every distinct word encoded once.

The texts are cut into words, which are shuffled by word. Where a word arrives it is encoded once,
and its ids go back to the block of documents it came from, where they are put at the word's
positions. A block, one batch of documents, sends a word once however often it occurs there, and
its words travel in packets, by a hash of the word: a row per word would cost far more than the
word. Decoding looks the ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ragged import pack_varints, pick, starts_of, unpack_varints

# How the vocabulary's texts are split before merging
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# PATTERN always splits before a space that something else than white space follows
WORD_START = re.compile(r" (?=\S)")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PARTS = 256  # packets that a block's words are dealt to
SLICE = 1 << 19  # integers that are packed, unpacked or looked up in one go
PACKETS = "block long, part int, packet binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def words_of(text: str) -> list[str]:
    """The text cut into words that can be encoded on their own; joined, they are the text."""
    first, *rest = WORD_START.split(text)
    return [first, *[" " + word for word in rest]] if text else []


def varints(values: np.ndarray) -> bytes:
    values = np.asarray(values)
    return b"".join(pack_varints(values[at:at + SLICE].astype(np.int64))[0].tobytes() for at in range(0, len(values), SLICE))


def integers(packed: bytes) -> np.ndarray:
    """What ``varints`` packed. Slices end where an integer does, and keep the scratch arrays small."""
    data, at, found = np.frombuffer(packed, np.uint8), 0, [np.array([], np.int32)]
    while at < len(data):
        piece = data[at:at + SLICE]
        piece = piece[:np.flatnonzero(piece[-9:] < 128)[-1] + max(0, len(piece) - 9) + 1]
        found.append(unpack_varints(piece)[0].astype(np.int32))
        at += len(piece)
    return np.concatenate(found)


def pack(**fields: object) -> bytes:
    """Named values (bytes, or lists of integers) as one compressed binary value."""
    batch, out = pa.RecordBatch.from_pylist([fields]), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpack(packet: bytes) -> dict[str, object]:
    return pa.ipc.open_stream(packet).read_all().to_pylist()[0]


def exploded_words(docs: DataFrame) -> DataFrame:
    """Words of ``(id, text)`` in packets ``(block, part, packet)``.

    Packets 0 to ``PARTS - 1`` hold the distinct words of a block by hash, the more frequent first.
    One more packet lists the block's documents, and for every position the word found there.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            block = TaskContext.get().partitionId() << 32 | number
            positions, counts, numbers = [np.array([], np.int32)], [], {}
            for text in batch["text"]:
                words = words_of(text.as_py())
                positions.append(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int32))
                counts.append(len(words))
            positions, words = np.concatenate(positions), [word.encode() for word in numbers]
            order = np.argsort(-np.bincount(positions, minlength=len(words)), kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))  # small numbers for frequent words
            by_part: list[list[bytes]] = [[] for _ in range(PARTS)]
            parts = bytearray()
            for i in order.tolist():
                parts.append(zlib.crc32(words[i]) % PARTS)
                by_part[parts[-1]].append(words[i])
            rows = {part: pack(words=b"".join(found), sizes=varints([len(word) for word in found]))
                    for part, found in enumerate(by_part) if found}
            rows[PARTS + block % PARTS] = pack(ids=batch["id"].to_pylist(), counts=counts, parts=bytes(parts),
                                               positions=varints(rank[positions]))
            yield pa.RecordBatch.from_pydict({"block": np.full(len(rows), block), "part": pa.array(rows, pa.int32()),
                                              "packet": pa.array(rows.values(), pa.binary())})

    return docs.mapInArrow(explode, PACKETS)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids ``(id, ids)`` of every row of ``docs``, as the tiktoken library encodes its whole text.

    A NULL text counts as empty and has no ids. Rows that repeat an id are encoded one by one.
    """
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        last, known = None, {}
        for batch in batches:
            packets = []
            for part, packet in zip(batch["part"].to_pylist(), batch["packet"].to_pylist()):
                if part != last:  # the packets of a part follow one another
                    last, known = part, {}
                if part < PARTS:
                    found, tokens = unpack(packet), []
                    ends = starts_of(integers(found["sizes"])).tolist()
                    for start, end in zip(ends, ends[1:]):
                        word = found["words"][start:end]
                        if word not in known:
                            known[word] = encoding.encode_ordinary(word.decode())
                        tokens.append(known[word])
                    packet = pack(ids=varints([i for t in tokens for i in t]), counts=varints([len(t) for t in tokens]))
                packets.append(packet)
            yield pa.RecordBatch.from_pydict({"block": batch["block"], "part": batch["part"], "packet": pa.array(packets, pa.binary())})

    def reassemble(block: pa.Table) -> pa.Table:
        packets = {part: unpack(packet) for part, packet in sorted(zip(block["part"].to_pylist(), block["packet"].to_pylist()))}
        documents = packets.pop(max(packets))
        tokens = [np.array([], np.int32), *[integers(found["ids"]) for found in packets.values()]]
        counts = [np.array([], np.int32), *[integers(found["counts"]) for found in packets.values()]]
        # Words come back by part, and within a part by rank
        place = np.empty(len(documents["parts"]), np.int64)
        place[np.argsort(np.frombuffer(documents["parts"], np.uint8), kind="stable")] = np.arange(len(place))
        tokens, starts = np.concatenate(tokens), starts_of(np.concatenate(counts))
        positions = integers(documents["positions"])
        ids = np.concatenate([np.array([], np.int32), *[pick(tokens, starts, place[positions[at:at + SLICE]])[0]
                                                        for at in range(0, len(positions), SLICE)]])
        lengths = np.diff(starts)[place[positions]]
        ends = starts_of(lengths)[starts_of(np.array(documents["counts"], np.int64))]
        return pa.table({"id": pa.array(documents["ids"], pa.int64()),
                         "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # A rebalanced shuffle brings the packets of a part together, but splits parts that grow too large for a task
    shuffled = exploded_words(texts).hint("rebalance", "part").sortWithinPartitions("part")
    encoded = shuffled.mapInArrow(encode_words, PACKETS)
    return encoded.groupBy("block").applyInArrow(reassemble, "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes of each row's token ids; ids without a token fail."""
    size = max(ranks.values()) + 1
    table = [None] * size
    for token, rank in ranks.items():
        table[rank] = token

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = pa.array(table, pa.large_binary())
        for batch in batches:
            ids = batch[ids_col]
            joined = token_bytes.take(ids.flatten())
            offsets = np.frombuffer(joined.buffers()[1], np.int64)
            data, ends = joined.buffers()[2], offsets[starts_of(ids.value_lengths().to_numpy())]
            texts = pa.array([data[a:b].to_pybytes() if b > a else b"" for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())
            yield batch.append_column("decoded", texts)

    return tokens.mapInArrow(join_bytes, ", ".join(f"{n} {t}" for n, t in tokens.dtypes) + ", decoded binary")


def encoded_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    rows = decode(encode(docs, ranks), ranks)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of all documents, and the texts decoded from them, as digests."""
    return encoded_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
