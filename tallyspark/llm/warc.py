"""Web archives (WARC): a writer that stores equal pages once, and a reader that salvages.

Each record is a gzip member of its own, so a damaged archive loses only the records that
the damage touches.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import new_folder, stored

#: Spark's text writer ends each row with a separator.  After a gzip member that can be an
#: empty member, which readers skip.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORDS = ("path string, position long, length long, record_type string, "
           "headers map<string,string>, payload binary")
GAP = "gap"
_MEMBER = b"\x1f\x8b\x08"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_FIELD = re.compile(r"[\x00-\x20\x7f]")


def _header(kind: str, page_id: int, url: str | None, digest: str, size: int, refers_to: int | None,
            block: int) -> bytes:
    target = _FIELD.sub(lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {size}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "Content-Type: application/http; msgtype=response",
                        f"Content-Length: {block}", "", ""]).encode()


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reply = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    for batch in batches:
        for begin in range(0, batch.num_rows, 512):
            part = batch.slice(begin, 512).to_pylist()
            out = []
            for r in part:
                body = reply + (b"" if r["refers_to"] is not None else r["payload"])
                kind = "response" if r["refers_to"] is None else "revisit"
                head = _header(kind, r["page_id"], r["url"], r["digest"], r["size"], r["refers_to"], len(body))
                out.append(gzip.compress(head + body + b"\r\n\r\n", 6, mtime=0))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])


def write_archives(pages: DataFrame, path: str, min_bytes: int = 100, records_per_file: int = 10_000) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to ``path``.

    The payload is the html in UTF-8; null is empty.  Of equal payloads of ``min_bytes`` or
    more, the one with the smallest page_id is stored as response and the others revisit
    it.  Rows that repeat are stored each; a page without an id has ``None`` in its place.
    A file has at most ``records_per_file`` records.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    known = stored(pages.select("page_id", F.sha2("payload", 256).alias("digest"),
                                F.octet_length("payload").alias("size")).filter(F.col("size") >= min_bytes), "digests")
    first = stored(known.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"), "repeated")
    (pages.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
     .join(first, "digest", "left")
     .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first")
     .mapInArrow(_members, "member binary").select(F.col("member").cast("string"))
     .write.option("maxRecordsPerFile", records_per_file).option("encoding", "ISO-8859-1")
     .option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path))


def _member(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start`` and its end; its check sum must hold."""
    inflate, at = zlib.decompressobj(31), start
    content = []
    while not inflate.eof:
        if at >= len(data):
            raise ValueError("cut off")
        content.append(inflate.decompress(data[at:at + (1 << 16)]))
        at += 1 << 16
    return b"".join(content), min(at, len(data)) - len(inflate.unused_data)


def _record(data: bytes | memoryview, start: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the plain record at ``start``."""
    size = 1 << 12
    while (end := bytes(data[start:start + size]).find(b"\r\n\r\n")) < 0:
        if start + size >= len(data) or size > 1 << 20:
            raise ValueError("no end of headers")
        size *= 4
    version, *lines = bytes(data[start:start + end]).decode("utf-8").split("\r\n")
    if not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("no version line")
    headers = dict(line.split(": ", 1) for line in lines)
    begin = start + end + 4
    stop = begin + int(headers["Content-Length"])
    if int(headers["Content-Length"]) < 0 or bytes(data[stop:stop + 4]) != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = bytes(data[begin:stop])
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in headers.get("Content-Type", "") else block
    digest = headers.get("WARC-Payload-Digest", "")
    if headers.get("WARC-Type") != "revisit" and digest.startswith("sha256:"):
        if hashlib.sha256(payload).hexdigest() != digest[7:]:
            raise ValueError("wrong digest")
    return headers, payload, stop + 4


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | None]]:
    """(position, length, headers, payload) of each sound record; gaps have no headers.

    Where a member or record fails its checks, reading goes on at the next position that
    starts a sound one.  What lies between is a gap.
    """
    view, at, gap = memoryview(data), 0, None
    while at < len(view):
        found = None
        try:
            if view[at:at + 3] == _MEMBER:
                content, end = _member(view, at)
                inner, found = 0, []
                while inner < len(content):
                    headers, payload, inner = _record(content, inner)
                    found.append((headers, payload))
            else:
                headers, payload, end = _record(view, at)
                found = [(headers, payload)]
        except (ValueError, KeyError, zlib.error):
            found = None
        if found is None:
            gap = at if gap is None else gap
            later = _START.search(data, at + 1)
            at = later.start() if later else len(view)
            continue
        if gap is not None:
            yield gap, at - gap, None, None
            gap = None
        for headers, payload in found:
            yield at, end - at, headers, payload
        at = end
    if gap is not None:
        yield gap, len(view) - gap, None, None


def read_archives(files: DataFrame) -> DataFrame:
    """All sound records of archives, compressed or plain, and the byte gaps between them.

    Takes ``path`` and ``content``, as Spark's ``binaryFile`` source gives them.  Returns
    ``path``, ``position``, ``length``, ``record_type``, ``headers`` and ``payload``.  Bytes
    that could not be read are one row of type ``gap`` per unbroken run; an empty or null
    file gives no row.
    """
    kind = pa.map_(pa.string(), pa.string())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for position, length, headers, payload in salvage(content.as_py() or b""):
                    rows.append((path, position, length, GAP if headers is None else headers.get("WARC-Type"),
                                 None if headers is None else list(headers.items()), payload))
                    size += len(payload or b"")
                    if size > 1 << 22:
                        yield _batch(rows, kind)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, kind)

    return files.select("path", "content").mapInArrow(task, RECORDS)


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.int64(), pa.string(), kind, pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      ["path", "position", "length", "record_type", "headers", "payload"])


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and read them all back."""
    path = new_folder(pages.sparkSession, "archives")
    write_archives(pages, path)
    files = pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return read_archives(files)
