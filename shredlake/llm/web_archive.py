"""Web pages written to WARC archives and read back, also from damaged files.

Every record is a gzip member of its own.  Pages with equal payloads are stored once: the page
with the largest id is the response, the others are revisit records that refer to it.  The
reader checks each record (compression, lengths, closing lines, digest).  Where a check fails it
looks for the next member or version line that gives a valid record, goes on from there, and
reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
#: A header ends with a blank line.  A version line before that begins another record.
_HEAD_END = re.compile(rb"\r\n\r\n|\r\n(?=WARC/1\.[01]\r\n)")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A member's last byte is the top byte of its length, 0 below 16 MB.  An empty member behind a
#: larger one keeps that so, and the writer can then supply the byte between rows.
_LARGE = 1 << 24
_PIECE = 1 << 14  # compressed bytes inflated at a time
_EMPTY_MEMBER = zlib.compress(b"", 9, 31)


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return "<urn:page:none>" if page_id is None else f"<urn:page:{page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
    }
    block = http + payload if refers_to is None else http
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _members(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, url, html, response in zip(*(c.to_pylist() for c in batch.columns)):
                record = _record(page, url, html or b"", None if response == page else response, date)
                member = zlib.compress(record, 5, 31)
                out.append((member + _EMPTY_MEMBER if len(record) >= _LARGE else member)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", smallest_revisit: int = 0, per_file: int = 20_000) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new ``folder``.

    A null html is an empty payload.  Payloads of fewer than ``smallest_revisit`` bytes are
    always stored in full.  Archives hold at most ``per_file`` records.  Other columns are ignored.
    A page without an id gets the record id <urn:page:none> and is never what others refer to.
    Rows that share an id are a record each, and refer by their own payload.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    digests = rows.where(F.octet_length("html") >= smallest_revisit).select("page_id", "digest")
    responses = digests.groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1 and response is not null")
    revisits = digests.join(responses, "digest").where("page_id is null or page_id < response").select(F.col("page_id").alias("id"), F.col("digest").alias("of"), "response").distinct()
    stored = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left").select("page_id", "url", "html", F.coalesce("response", "page_id").alias("response"))
    members = stored.mapInArrow(_members(date), "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", per_file).text(folder)


def _inflated(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """The content and the end of the gzip member at ``at``; of a damaged one, what comes before the fault, and the fault."""
    member, out = zlib.decompressobj(31), []
    while not member.eof:
        piece, before = data[at : at + _PIECE], member.copy()
        if not len(piece):
            return b"".join(out), at, "member is cut short"
        try:
            out.append(member.decompress(piece))
        except zlib.error as error:
            try:
                for k in range(len(piece)):
                    out.append(before.decompress(piece[k : k + 1]))
            except zlib.error:
                pass
            return b"".join(out), at, str(error)
        at += len(piece)
    return b"".join(out), at - len(member.unused_data), None


def _read_until(data: memoryview, at: int, size: int) -> int:
    """Where the first ``size`` bytes of content of the member at ``at`` have been read."""
    member = zlib.decompressobj(31)
    while size > 0:
        before = member.copy()
        try:
            got = len(member.decompress(data[at : at + _PIECE]))
        except zlib.error:
            got = size
        if got >= size:
            while size > 0:
                size -= len(before.decompress(data[at : at + 1]))
                at += 1
            break
        size -= got
        at += _PIECE
    return at


def _records(content: bytes) -> tuple[list[dict], int, str | None]:
    """Records of a member's content with the gaps between them, the last record's end, and what is wrong behind it."""
    rows, at, end, reason = [], 0, 0, None
    while at < len(content):
        try:
            record, after = _parsed(content, at)
        except ValueError as error:
            reason = reason or str(error)
            following = _VERSION.search(content, at + 1)
            at = following.start() if following else len(content)
            continue
        if reason:
            rows.append({"record_type": "gap", "reason": reason})
            reason = None
        rows.append(record)
        at = end = after
    return rows, end, reason


def _parsed(data: bytes | memoryview, at: int) -> tuple[dict, int]:
    """The record at ``at`` and where it ends."""
    head_end = _HEAD_END.search(data, at) if _VERSION.match(data, at) else None
    if not head_end or head_end[0] != b"\r\n\r\n":
        raise ValueError("no record header")
    head = bytes(data[at : head_end.start()]).decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head[1:])}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = head_end.end()
    end = start + int(fields["content-length"])
    if bytes(data[end : end + 4]) != b"\r\n\r\n":
        raise ValueError("record doesn't end where its length says")
    block = bytes(data[start:end])
    payload, length = block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        length = int(stated[1]) if stated else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    kind = fields.get("warc-type")
    if kind != "revisit":
        length = len(payload)
        if digest and digest != payload_digest(payload):
            raise ValueError("payload doesn't match its digest")
    record = {"record_id": fields.get("warc-record-id"), "record_type": kind, "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to")}
    return record | {"payload_bytes": length, "payload_digest": digest, "payload": payload if kind != "revisit" else None}, end + 4


def salvage(data: bytes | memoryview) -> Iterator[dict]:
    """Records and gaps of one archive in order, each with ``offset`` and ``length`` in the file.

    A gap has record_type 'gap' and the ``reason`` of the first failed check in it.  Records and
    gaps inside a gzip member have the member's place.  Of a damaged member the records that pass
    their own checks are kept, with the member's fault as ``reason``.
    """
    data = memoryview(data).cast("B")
    at, gap, reason = 0, None, None
    while at < len(data):
        fault = None
        try:
            if data[at : at + 2] == b"\x1f\x8b":
                inner, end, fault = _inflated(data, at)
                found, sound, rest = _records(inner)
                if (fault or rest) and not sound:
                    raise ValueError(fault or rest)
                if fault:
                    found = [{"reason": fault} | row for row in found]
                    end = _read_until(data, at, sound)
                elif rest:
                    found.append({"record_type": "gap", "reason": rest})
            else:
                record, end = _parsed(data, at)
                found = [record]
        except ValueError as error:
            if gap is None:
                gap, reason = at, str(error)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"record_type": "gap", "offset": gap, "length": at - gap, "reason": reason}
            gap = None
        for record in found:
            yield record | {"offset": at, "length": end - at}
        at = end
        if fault and at < len(data):
            gap, reason = at, fault
            following = _START.search(data, at)
            at = following.start() if following else len(data)
    if gap is not None:
        yield {"record_type": "gap", "offset": gap, "length": len(data) - gap, "reason": reason}


_FIELDS = {
    "offset": pa.int64(), "length": pa.int64(), "record_type": pa.string(), "record_id": pa.string(), "url": pa.string(), "refers_to": pa.string(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "reason": pa.string(), "payload": pa.binary(),
}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record and per gap of the archives in ``folder``, with the file's path.

    Columns: path, offset, length, record_type (a WARC type, or gap), record_id, url, refers_to,
    payload_bytes, payload_digest, reason (of gaps and damaged members) and payload (null for revisits, or always
    without ``payloads``).
    """
    schema = pa.schema({"path": pa.string()} | _FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for row in salvage(content.as_buffer()):
                    row["path"] = path
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = "path string, offset long, length long, record_type string, record_id string, url string, refers_to string, payload_bytes long, payload_digest string, reason string, payload binary"
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, ddl)
