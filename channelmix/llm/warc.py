"""Deterministic WARC archives: range-sorted records in files rolled by compressed size.

Records of one payload are stored once; the others refer to it. Every file is written
under a temporary name and moved to its final one when complete, and only files listed in
the committed manifest count. A task that runs again writes the same bytes again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compressed size at which a new file begins.
ROLL_BYTES = 64 << 20
ID_PREFIX = "urn:x-record:"

_MANIFEST = "file string, records long, bytes long, first string, last string"
_RECORDS = "id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def _record(record_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, original: bool, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the response's headers without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original else 'revisit'}",
        f"WARC-Record-ID: <{ID_PREFIX}{record_id or ''}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if not original:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{ID_PREFIX}{refers_to or ''}>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class _RollingWriter:
    """Writes records to files of a folder and notes each finished file."""

    def __init__(self, folder: str, part: int, roll_bytes: int):
        self.fs, self.folder = fs.FileSystem.from_uri(folder)
        self.part, self.roll_bytes = part, roll_bytes
        self.attempt, self.done, self.out = uuid.uuid4().hex, [], None

    def write(self, record_id: str | None, data: bytes) -> None:
        if self.out is None:
            self.name = f"records-{self.part:06d}-{len(self.done):05d}.warc.gz"
            self.fs.create_dir(f"{self.folder}/_temporary")
            self.temporary = f"{self.folder}/_temporary/{self.name}.{self.attempt}"
            self.out = self.fs.open_output_stream(self.temporary)
            self.records, self.bytes, self.first = 0, 0, record_id
        self.out.write(data)
        self.records, self.bytes, self.last = self.records + 1, self.bytes + len(data), record_id
        if self.bytes >= self.roll_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.fs.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.records, self.bytes, self.first, self.last))
            self.out = None


def write_archive(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_bytes: int = 0, roll_bytes: int = ROLL_BYTES, date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row to a new folder, in the order of ids; returns the manifest.

    Of rows with equal payloads of at least least_bytes, the one with the largest id is
    the response and the others revisit it. A null payload is an empty one. Rows with a
    null id sort first and are the response only where no id has the payload; of rows
    that repeat an id and a payload, one is stored and the others revisit it.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    facts = rows.select("id", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size")).where(F.col("size") >= least_bytes)
    first = facts.groupBy("sha1").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = facts.join(first, "sha1").select("id", "sha1", F.col("refers_to").cast("string")).distinct()
    # The rows and what was decided on them travel together in one sorted shuffle.
    both = rows.withColumns({"sha1": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("string")}).unionByName(revisits, allowMissingColumns=True)
    both = both.repartitionByRange("id").sortWithinPartitions(F.asc_nulls_first("id"), F.desc_nulls_last("sha1"), "payload", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        out = _RollingWriter(folder, TaskContext.get().partitionId(), roll_bytes)
        now, decided, stored = None, {}, set()
        for batch in batches:
            for k in range(batch.num_rows):
                record_id, url, body, sha1, refers_to = (c[k].as_py() for c in batch.columns)
                if record_id != now:
                    now, decided, stored = record_id, {}, set()
                if sha1 is not None:
                    decided[sha1] = refers_to
                    continue
                digest = hashlib.sha1(body)
                hexadecimal = digest.hexdigest()
                target = decided.get(hexadecimal, record_id)
                original = target == record_id and (hexadecimal not in stored or len(body) < least_bytes)
                stored.add(hexadecimal)
                out.write(record_id, _record(record_id, url, body, base64.b32encode(digest.digest()).decode(), target, original, date))
        out.close()
        columns = list(zip(*out.done, strict=True)) or [[]] * 5
        types = pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[c.split()[0] for c in _MANIFEST.split(", ")])

    text = both.select(F.col("id").cast("string").alias("id"), "url", "payload", "sha1", "refers_to")
    text.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _read_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of an uncompressed stream, one in memory at a time; checks each stored payload's digest."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a record: {line[:80]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        http, _, payload = stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {headers['WARC-Record-ID']} does not have its digest")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        refers_to = headers.get("WARC-Refers-To")
        ids = [x and (x.strip("<>").removeprefix(ID_PREFIX) or None) for x in (headers["WARC-Record-ID"], refers_to)]
        yield ids[0], headers.get("WARC-Target-URI"), size, digest, headers["WARC-Type"], ids[1]


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in a folder's manifest; each file is streamed by one task.

    Returns id, url, payload_bytes, payload_digest (base32 SHA-1), record_type (response or
    revisit) and refers_to, the id that a revisit refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in _RECORDS.split(", ")]
        types = pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    found = []
                    for record in _read_records(stream):
                        found.append(record)
                        if len(found) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=names)
                            found = []
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=names)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(read, _RECORDS)
