"""WARC archives of web pages in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each holding some WARC records, followed by an
index frame and by the seek table of the Zstandard seekable format. Any Zstandard reader
decompresses the whole file; with the table and the index, one record costs one frame.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path
from .blob_files import read_blobs, write_blobs

FRAME_BYTES = 1 << 20     # records in a frame, before compression
BUNDLE_BYTES = 16 << 20   # a bundle's size, about
SEEK_TABLE_FRAME, SEEK_TABLE_END, INDEX_FRAME = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
ENTRY = np.dtype([("page_id", "<i8"), ("frame", "<u4"), ("offset", "<u4")])
DATE = "1970-01-01T00:00:00Z"  # the pages carry no time of capture
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    block = payload if refers_to is None else b""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Payload-Length": len(payload),
        "Content-Type": "text/html",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def skippable(magic: int, content: bytes) -> bytes:
    return np.array([magic, len(content)], "<u4").tobytes() + content


def bundles(records: Iterator[tuple[int, bytes]], frame_bytes: int, bundle_bytes: int) -> Iterator[bytes]:
    """Pack ``(page_id, record)`` into seekable bundles."""
    frames, sizes, index, buffer = [], [], [], bytearray()

    def end_frame() -> None:
        if buffer:
            frames.append(zstandard.compress(bytes(buffer), 3))
            sizes.append((len(frames[-1]), len(buffer)))
            buffer.clear()

    def bundle() -> bytes:
        end_frame()
        entries = np.array(index, ENTRY)
        frames.append(skippable(INDEX_FRAME, np.sort(entries, order="page_id").tobytes()))
        sizes.append((len(frames[-1]), 0))
        table = np.array(sizes, "<u4").tobytes() + np.array([len(sizes)], "<u4").tobytes() + b"\0"
        content = b"".join([*frames, skippable(SEEK_TABLE_FRAME, table + np.array([SEEK_TABLE_END], "<u4").tobytes())])
        frames.clear(), sizes.clear(), index.clear()
        return content

    for page_id, record in records:
        if page_id is not None:
            index.append((page_id, len(frames), len(buffer)))
        buffer += record
        if len(buffer) >= frame_bytes:
            end_frame()
            if sum(size for size, _ in sizes) >= bundle_bytes:
                yield bundle()
    if frames or buffer:
        yield bundle()


def seek_table(content: bytes) -> np.ndarray:
    """Start of every frame of a bundle and, last, the start of the seek table."""
    count = int(np.frombuffer(content[-9:-5], "<u4")[0])
    sizes = np.frombuffer(content[-9 - 8 * count:-9], "<u4").reshape(-1, 2)[:, 0].astype(np.int64)
    return np.concatenate([[0], np.cumsum(sizes)])


def parse_record(data: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record that starts at ``offset``."""
    head = data.index(b"\r\n\r\n", offset)
    lines = data[offset:head].decode().split("\r\n")[1:]
    headers = dict(line.split(": ", 1) for line in lines)
    end = head + 4 + int(headers["Content-Length"])
    return headers, data[head + 4:end], end + 4


def read_record(content: bytes, page_id: int) -> tuple[dict[str, str], bytes]:
    """One record of a bundle, found by its index and read from its frame alone."""
    starts = seek_table(content)
    index = np.frombuffer(content[starts[-2] + 8:starts[-1]], ENTRY)
    found = index[np.searchsorted(index["page_id"], page_id)]
    if found["page_id"] != page_id:
        raise KeyError(page_id)
    frame = zstandard.decompress(content[starts[found["frame"]]:starts[found["frame"] + 1]])
    return parse_record(frame, int(found["offset"]))[:2]


def write_archives(pages: DataFrame, path: str, least: int = 0, frame_bytes: int = FRAME_BYTES,
                   bundle_bytes: int = BUNDLE_BYTES) -> None:
    """Write one record per row of ``pages`` ``(page_id, url, html)`` into bundles under ``path``.

    Of the pages whose payloads (the html in UTF-8, empty for NULL) are equal and have at least
    ``least`` bytes, the one with the largest id is stored as response; the others become revisits
    of it. Rows that repeat that id are responses too. Records without a ``page_id`` are stored but not indexed.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    addressed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    copied = (addressed.filter(F.octet_length("payload") >= least).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages")).filter("pages > 1").drop("pages"))
    copied = cut_lineage(copied)  # computed first, so that the join can split a payload with very many pages
    marked = addressed.join(copied, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))).drop("original")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                    page_id, url, body, digest, refers_to = row
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    yield page_id, record_bytes(page_id, url, body, digest, refers_to)

        for content in bundles(records(), frame_bytes, bundle_bytes):
            yield pa.RecordBatch.from_pydict({"content": pa.array([content], pa.binary())})

    write_blobs(marked.mapInArrow(pack, "content binary"), path, SEEK_TABLE_END >> 24)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all bundles under ``path``; ``payload`` is NULL for revisits, and left out if not asked for."""
    columns = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
               "record_type": pa.string(), "refers_to": pa.int64(), "file": pa.string(), "frame": pa.int32()}
    columns |= {"payload": pa.binary()} if payloads else {}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(name: str | None) -> int | None:
            found = name and name.strip("<>").rpartition(":")[2]
            return int(found) if found and found != "None" else None

        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                content = content.as_buffer().to_pybytes()
                starts = seek_table(content)
                for frame, (start, end) in enumerate(zip(starts[:-2], starts[1:-1])):
                    data, at, rows = zstandard.decompress(content[start:end]), 0, []
                    while at < len(data):
                        headers, block, at = parse_record(data, at)
                        kind = headers["WARC-Type"]
                        rows.append((number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), int(headers["Payload-Length"]),
                                     headers["WARC-Payload-Digest"].removeprefix("sha1:"), kind, number(headers.get("WARC-Refers-To")),
                                     file, frame, block if kind == "response" else None))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], list(columns))

    kinds = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}
    return read_blobs(spark, path).mapInArrow(parse, ", ".join(f"{name} {kinds[kind]}" for name, kind in columns.items()))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then report each record as read back: payload size and digest, type, and the record it revisits."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
