"""Write web pages as WARC archives, and read archives back even where they are damaged.

The reader checks every record. After a failed check it looks for the next gzip member
or version line at which a valid record starts, goes on there, and reports the
bytes in between as a gap. The same search lets several tasks share one archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.llm.common import small, stored
from dumpworks.llm.records import file_system

SPLIT_BYTES = 64 << 20
"""Bytes of an archive that one task reads."""

BROADCAST_ROWS = 500_000
"""Most repeated pages whose ids are sent to every task."""

_CHUNK = 1 << 16
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")


class Damaged(ValueError):
    """No valid record starts here."""


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str, payload: bytes, date: str, refers_to: str | None = None, level: int = 6) -> bytes:
    """One compressed record: a response, or a revisit without its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{quote(page)}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{quote(refers_to)}>"]
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


@dataclass
class Record:
    start: int
    end: int
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


@dataclass
class Gap:
    start: int
    end: int


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record_at(source: pa.NativeFile, start: int, size: int) -> Record:
    """The record that starts at ``start``; raises ``Damaged`` if it fails a check."""
    at, data = start, b""
    if source.read_at(3, start) == b"\x1f\x8b\x08":
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            chunk = source.read_at(min(_CHUNK, size - at), at)
            if not chunk:
                raise Damaged("the member is cut short")
            try:
                parts.append(member.decompress(chunk))
            except zlib.error as error:
                raise Damaged(str(error)) from None
            if at == start and not parts[0].startswith(b"WARC/1."[: len(parts[0])]):
                raise Damaged("the member is no record")
            at += len(chunk)
        data, end = b"".join(parts), at - len(member.unused_data)
        head, found, rest = data.partition(b"\r\n\r\n")
    else:
        found = b""
        while not found and data[:7] == b"WARC/1."[: len(data)] and at < size and len(data) < 16 * _CHUNK:
            data += source.read_at(min(_CHUNK, size - at), at)
            at = start + len(data)
            head, found, rest = data.partition(b"\r\n\r\n")
        end = None
    if not found or not data.startswith(b"WARC/1."):
        raise Damaged("there is no header")
    headers = _fields(head)
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise Damaged("there is no length")
    if end is None:
        begin = start + len(head) + 4
        end = begin + int(length) + 4
        if end > size:
            raise Damaged("the record is cut short")
        rest = source.read_at(end - begin, begin)
    block = rest[:-4]
    if len(block) != int(length) or rest[-4:] != b"\r\n\r\n" or headers.get("warc-block-digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
        raise Damaged("the block is not as its header says")
    head, _, payload = block.partition(b"\r\n\r\n") if headers.get("content-type", "").startswith("application/http") else (b"", b"", block)
    return Record(start, end, headers, _fields(head), payload)


def _next_record(source: pa.NativeFile, at: int, size: int) -> Record | None:
    """The first valid record that starts at ``at`` or later."""
    while at < size:
        chunk = source.read_at(min(_CHUNK, size - at), at)
        for match in _START.finditer(chunk):
            try:
                return _record_at(source, at + match.start(), size)
            except Damaged:
                continue
        at += max(len(chunk) - 6, 1)
    return None


def salvage(source: pa.NativeFile, size: int, first: int = 0, last: int | None = None) -> Iterator[Record | Gap]:
    """The valid records that start in bytes ``first`` to ``last``, and the gaps after them.

    A gap that begins with the archive belongs to the first range. Ranges that cover an
    archive without overlap give each record and each gap once.
    """
    last = size if last is None else min(last, size)
    at = first
    found = _next_record(source, first, size)
    if first == 0 and size and (found is None or found.start):
        yield Gap(0, found.start if found else size)
    while found and found.start < last:
        yield found
        at = found.end
        found = _next_record(source, at, size)
        if at < size and (found is None or found.start > at):
            yield Gap(at, found.start if found else size)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_bytes: int = 0, date: datetime | None = None
) -> DataFrame:
    """Write every page as a record to archives in ``folder``, one for each task; returns ``file, size``.

    Of equal payloads of ``min_bytes`` or more, the page with the largest id is written in full and the
    others as revisits that refer to it. Null payloads and addresses count as empty. Rows without an id are
    written in full; of rows that repeat an id and a payload, all or none are revisits. A task that runs again writes a new
    archive, and only those of tasks that ended well are returned.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), payload.alias("payload"))
    digests = stored(rows.select("page", F.octet_length("payload").alias("size"), F.sha1(F.col("payload").cast("binary")).alias("sha1")), "payload-digests")
    last = digests.where(F.col("size") >= min_bytes).groupBy("sha1").agg(F.max("page").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(last, "sha1").where("page <> refers_to").select("page", "sha1", "refers_to").distinct()
    joined = rows.withColumn("sha1", F.sha1(F.col("payload").cast("binary"))).join(small(stored(revisits, "revisits"), BROADCAST_ROWS), ["page", "sha1"], "left")
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        store, path = file_system(folder)
        store.create_dir(path, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    data = record(page or "", url, text.encode("utf-8", "surrogatepass"), stamp, refers_to)
                    size += out.write(data) or len(data)
        yield pa.RecordBatch.from_pydict({"file": [name], "size": pa.array([size], pa.int64())})

    plain = joined.select(F.col("page").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    return stored(plain.mapInArrow(run, "file string, size long"), "archives")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read archives (``file, size``) of ``folder``: a row for every valid record and every gap.

    ``file, start, end`` say where it lies. ``record_type`` is null for a gap; records have
    ``page`` (or the record's id), ``url``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` (of the full
    payload, also for revisits) and ``payload`` (null without ``payloads``, and for revisits).
    """
    schema = pa.schema(
        [("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("record_type", pa.string()), ("page", pa.string()), ("url", pa.string()),
         ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def name(value: str | None) -> str | None:
        return value and unquote(value.strip("<>").removeprefix("urn:page:"))

    def row(file: str, found: Record | Gap) -> tuple:
        if isinstance(found, Gap):
            return (file, found.start, found.end, *[None] * 7)
        h, full = found.headers, found.headers.get("warc-type") != "revisit"
        length = len(found.payload) if full else int(found.http.get("content-length", 0))
        own = digest(found.payload) if full else h.get("warc-payload-digest", "").removeprefix("sha1:")
        return (file, found.start, found.end, h.get("warc-type", ""), name(h.get("warc-record-id")), h.get("warc-target-uri"), name(h.get("warc-refers-to")), length, own, found.payload if full and payloads else None)

    def run(batches):
        store, path = file_system(folder)
        for batch in batches:
            for file, size, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held = []
                with store.open_input_file(f"{path}/{file}") as source:
                    for found in salvage(source, size, first, first + SPLIT_BYTES):
                        held.append(row(file, found))
                        if len(held) == 500:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)
                            held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)

    splits = archives.where("size > 0").select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(SPLIT_BYTES).cast("long"))).alias("first"))
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = "file string, start long, end long, record_type string, page string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return splits.repartition(parts, "file", "first").mapInArrow(run, kinds)
