"""Archives read back as written, whatever the order, size and repetition of rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

from channelmix.llm.warc import read_archive, write_archive

PAGES = [
    (1, "http://a.example/1", "<p>same</p>"), (2, "http://a.example/2", "<p>same</p>"), (3, None, "<p>same</p>"),
    (4, "http://a.example/\r\nx é", "ü" * 300_000), (5, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\n\r\n"), (8, "u", "tiny"), (9, "u", "tiny"),
]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def records(spark, pages, folder, **options):
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, id string").repartition(3)
    manifest = write_archive(table, f"file://{folder}", **options)
    assert sum(r.records for r in manifest.collect()) == len(pages)
    return {r.id: r for r in read_archive(spark, f"file://{folder}").collect()}, manifest


def test_round_trip(spark, tmp_path):
    got, _ = records(spark, PAGES, tmp_path / "a")
    refers = {1: "3", 2: "3", 5: "6", 8: "9"}
    for page_id, _, html in PAGES:
        r = got[str(page_id)]
        assert (r.payload_bytes, r.payload_digest) == (len((html or "").encode()), digest(html))
        assert (r.record_type, r.refers_to) == (("revisit", refers[page_id]) if page_id in refers else ("response", None))


def test_small_payloads_stay_whole_files_roll_and_repeat_exactly(spark, tmp_path):
    got, manifest = records(spark, PAGES, tmp_path / "a", least_bytes=5, roll_bytes=300)
    assert got["8"].record_type == got["5"].record_type == "response" and got["1"].record_type == "revisit"
    names = {r.file: r.bytes for r in manifest.collect()}
    assert len(names) > 2
    records(spark, PAGES, tmp_path / "b", least_bytes=5, roll_bytes=300)
    for name, size in names.items():
        data = Path(tmp_path / "a" / name).read_bytes()
        assert len(data) == size and data == Path(tmp_path / "b" / name).read_bytes()
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")


def test_repeated_and_null_ids_and_no_rows(spark, tmp_path):
    pages = [(1, "u", "a"), (1, "u", "a"), (1, "u", "b"), (None, "u", "a"), (None, None, "c"), (None, None, "c")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archive(table, f"file://{tmp_path}/a")
    got = sorted((str(r.id), r.payload_digest, r.record_type, str(r.refers_to)) for r in read_archive(spark, f"file://{tmp_path}/a").collect())
    want = [("1", "a", "response", "None"), ("1", "a", "revisit", "1"), ("1", "b", "response", "None"), ("None", "a", "revisit", "1"), ("None", "c", "response", "None"), ("None", "c", "revisit", "None")]
    assert got == sorted((i, digest(t), kind, to) for i, t, kind, to in want)
    write_archive(table.limit(0), f"file://{tmp_path}/b")
    assert read_archive(spark, f"file://{tmp_path}/b").collect() == []
