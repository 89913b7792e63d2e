"""WARC archives of web pages: one gzip member per record, read back as a stream.

A page whose payload was stored before under another record is kept as a revisit: a record
with the HTTP header only, which names the record that holds the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.runtime import broadcast_if_small, materialize

VERSION = b"WARC/1.1"
RECORD_URN = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 31  # window bits that make zlib expect a gzip header
PIECE = 1 << 20  # bytes read or decompressed at once
BATCH_BYTES = 8 << 20

FILES = "file string, n_records long, n_bytes long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary, problem string"
)


def _fields(pairs: list[tuple[str, object]]) -> bytes:
    return b"".join(f"{name}: {value}\r\n".encode() for name, value in pairs if value is not None)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed as a gzip member of its own."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\n" + _fields([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    block = http if revisit else http + payload
    head = _fields([
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", None if page_id is None else f"<{RECORD_URN}{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"),
        ("WARC-Refers-To", f"<{RECORD_URN}{refers_to}>" if revisit else None),
        ("WARC-Profile", SAME_PAYLOAD if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ])
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return b"".join(map(packer.compress, (VERSION, b"\r\n", head, b"\r\n", block, b"\r\n\r\n"))) + packer.flush()


def _digest() -> Column:
    return F.unhex(F.sha1("payload")).alias("digest")


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(page_id, digest, refers_to)`` of the pages whose payload a page with a higher id also has.

    Payloads below ``min_bytes`` are never shared. Only ids and digests are shuffled, and a
    payload that very many pages have is reduced to its highest id before it is.
    """
    digests = materialize(pages.where(F.length("payload") >= min_bytes).select("page_id", _digest()), "payload-digests")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(broadcast_if_small(shared), "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_warc(pages: DataFrame, folder: str, captured: dt.datetime, min_bytes: int = 0, file_bytes: int = 1 << 30) -> DataFrame:
    """Archive ``pages(page_id, url, payload)`` under ``folder``; return the files written.

    A null payload counts as empty, a null url is left out, other columns are ignored. Of pages
    with equal payloads of at least ``min_bytes`` bytes the one with the highest ``page_id`` is
    stored as response and the others as revisits of it; rows that repeat that id are responses
    too, and so are rows without an id. ``folder`` must be visible to all executors. Each task
    writes files of its own, closing them at ``file_bytes``, and renames the finished file, so
    that a repeated task replaces it. An empty table gives no file.
    """
    date = captured.strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part, number, sink = TaskContext.get().partitionId(), 0, None

        def close() -> pa.RecordBatch:
            sink.close()
            name = f"pages-{part:06d}-{number:04d}.warc.gz"
            store.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "n_records": [count], "n_bytes": [size]})

        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, payload, refers_to = (column[row].as_py() for column in batch.columns)
                if sink is None:
                    temporary, count, size = f"{root}/{uuid.uuid4().hex}.part", 0, 0
                    sink = store.open_output_stream(temporary)
                data = record(page_id, url, payload, refers_to, date)
                sink.write(data)
                count, size = count + 1, size + len(data)
                if size >= file_bytes:
                    yield close()
                    sink, number = None, number + 1
        if sink:
            yield close()

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload)
    revisits = broadcast_if_small(materialize(find_revisits(pages, min_bytes), "revisits"))
    records = pages.withColumn("digest", _digest()).join(revisits, ["page_id", "digest"], "left").drop("digest")
    return materialize(records.select("page_id", "url", "payload", "refers_to").mapInArrow(run, FILES), "archives")


class Members:
    """Byte stream over the gzip members of a file, of which only small pieces are held."""

    def __init__(self, source):
        self.source, self.packed = source, b""

    def open_member(self) -> bool:
        """Start with the next member; false at the end of the file."""
        self.packed = self.packed or self.source.read(PIECE)
        self.member, self.plain = zlib.decompressobj(GZIP), bytearray()
        return bool(self.packed)

    def _more(self) -> None:
        """Decompress one more piece, which is empty where only the member's checksum was left."""
        if self.member.eof:
            raise EOFError("the record ends early")
        self.packed = self.packed or self.source.read(PIECE)
        if not self.packed:
            raise EOFError("the file ends inside a record")
        self.plain += self.member.decompress(self.packed, PIECE)
        self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail

    def fields(self) -> dict[str, str]:
        """A first line and the named fields up to an empty line; the first line is under ''."""
        while (end := self.plain.find(b"\r\n\r\n")) < 0:
            self._more()
        lines = bytes(self.plain[:end]).decode("utf-8", "replace").split("\r\n")
        del self.plain[: end + 4]
        return {"": lines[0]} | {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes of the record."""
        while len(self.plain) < size:
            self._more()
        data = bytes(self.plain[:size])
        del self.plain[:size]
        return data

    def finish(self) -> None:
        """Read what is left of the member, so that its own checksum is verified."""
        while not self.member.eof:
            self._more()
            self.plain.clear()


def _page(text: str | None) -> int | None:
    return int(text.strip("<>").removeprefix(RECORD_URN)) if text else None


def records(source) -> Iterator[tuple]:
    """The records of an archive in order, as the columns of RECORDS.

    The HTTP header gives the length of the full payload, revisits included. A payload whose
    digest is another than stated is returned with that problem. A damaged or cut-off file ends
    with a row that says so, after all records before the damage.
    """
    members = Members(source)
    try:
        while members.open_member():
            head = members.fields()
            if not head[""].startswith("WARC/"):
                raise ValueError("not a WARC record")
            http, _, payload = members.take(int(head["content-length"])).partition(b"\r\n\r\n")
            members.finish()
            full = next(int(line[15:]) for line in http.split(b"\r\n") if line[:15].lower() == b"content-length:")
            digest, problem = head["warc-payload-digest"].removeprefix("sha1:"), None
            if head["warc-type"] == "revisit":
                payload = None
            elif len(payload) != full or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                problem = "the payload does not match its digest"
            yield (
                _page(head.get("warc-record-id")), head.get("warc-target-uri"), head["warc-type"],
                _page(head.get("warc-refers-to")), digest, full, payload, problem,
            )
    except (EOFError, ValueError, KeyError, StopIteration, zlib.error) as error:
        yield (*[None] * 7, f"the rest of the file is unreadable: {error}")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the ``.warc.gz`` files that ``write_warc`` left in ``folder``.

    Files are shared out among the tasks and each is read from front to back; a task holds one
    record and one small batch at a time. ``payload`` is null for revisits. ``problem`` is null
    unless a record is damaged (see ``records``).
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for files in batches:
            for path in files.column(0).to_pylist():
                name = path.rsplit("/", 1)[1]
                with store.open_input_stream(f"{root}/{name}", compression=None) as source:
                    for row in records(source):
                        rows.append(row)
                        size += len(row[6] or b"") + 200
                        if size >= BATCH_BYTES:
                            yield batch()
                            rows, size = [], 0
        if rows:
            yield batch()

    # Spark lists the files and packs them into tasks by size; their content is not read here.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")
    return files.mapInArrow(run, RECORDS)
