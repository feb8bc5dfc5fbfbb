"""Shards and WARC bundles: what was written is what is read."""

import base64
import hashlib
import zlib

import zstandard

from wayline.llm import sharding, warc
from wayline.llm.blob_files import read_blobs


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = [(i, f"text {i}" * (i % 7), i) for i in range(500)] + [(None, None, 1), (3, "text 3" * 3, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    schema = sharding.write_shards(docs, f"{tmp_path}/shards", shards=4, bucket_bytes=2000)
    read = sharding.read_shards(spark, f"{tmp_path}/shards", schema).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted([tuple(r.doc) for r in read], key=key) == sorted(rows, key=key)
    for shard in range(4):
        mine = sorted((r.slot, r.doc.doc_id or 0) for r in read if r.shard == shard)
        assert [slot for slot, _ in mine] == list(range(len(mine)))
        assert [i for _, i in mine] != sorted(i for _, i in mine)
    assert len({r.bucket for r in read}) > 1


def test_one_more_shard_only_takes_rows(spark):
    key = spark.range(2000).selectExpr("cast(id as string) key")
    moved = key.select(sharding.shard_of(key.key, 5).alias("five"), sharding.shard_of(key.key, 6).alias("six")).collect()
    assert all(r.six in (r.five, 5) for r in moved) and 200 < sum(r.six == 5 for r in moved) < 470


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x" * 300_000),
             (6, "http://f", "a\r\n\r\nWARC/1.1\r\n")] + [(i, f"http://{i}", f"page {i % 50}") for i in range(10, 400)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_archives(frame, f"{tmp_path}/w", frame_bytes=2000, bundle_bytes=1500)
    read = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    last = {}
    for page_id, _, html in pages:
        last[html or ""] = page_id
    assert len(read) == len(pages)
    for page_id, _, html in pages:
        row, payload, original = read[page_id], (html or "").encode(), last[html or ""]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if original == page_id else ("revisit", original))
        assert row.payload is None if original != page_id else bytes(row.payload) == payload
    files = {r.path: bytes(r.content) for r in read_blobs(spark, f"{tmp_path}/w").collect()}
    assert len(files) > 2
    for page_id in (1, 5, 6, 399):
        headers, block = warc.read_record(files[read[page_id].file], page_id)
        assert headers["WARC-Record-ID"] == f"<urn:page:{page_id}>" and block == bytes(read[page_id].payload or b"")
    with zstandard.ZstdDecompressor().stream_reader(next(iter(files.values())), read_across_frames=True) as whole:
        assert whole.read().startswith(b"WARC/1.1\r\n")


def test_shards_of_all_documents(spark, tmp_path):
    schema = "doc_id long, text string"
    rows = [(i, "é" * (i % 9)) for i in range(300)] + [(None, f"no id {i}") for i in range(60)] + [(400, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/a/documents.parquet")
    found = sharding.shuffled_shards(spark, f"{tmp_path}/a").collect()
    expected = sorted((i or -1, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in found) == expected
    assert all(r.grown_shard in (r.shard, 24) for r in found) and any(r.grown_shard == 24 for r in found)
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert sharding.shuffled_shards(spark, f"{tmp_path}/b").count() == 0


def test_pages_without_an_id(spark, tmp_path):
    rows = [(None, "u", "same"), (None, "v", "own"), (7, "w", "same")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w")
    read = warc.read_archives(spark, f"{tmp_path}/w").collect()
    assert {(r.page_id, r.url, r.record_type, r.refers_to) for r in read} == {
        (None, "u", "revisit", 7), (None, "v", "response", None), (7, "w", "response", None)}
