"""WARC archives: writing pages, and reading archives that may be damaged."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.common import table
from shopcast.session import checkpoint_root

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
GZIP = b"\x1f\x8b\x08"
PAGE = "urn:page:"
#: Bytes of a file that is written, unless one record takes more: files are read whole.
FILE_BYTES = 64 << 20
FOUND = ("archive string, offset long, length long, problem string, record_type string, record_id string, "
         "refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, revisits: bool,
                date: str) -> bytes:
    """One record: the page as an HTTP response, or a revisit of ``first`` without its body."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisits else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisits else 'response'}",
             f"WARC-Record-ID: <{PAGE}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
             f"WARC-Block-Digest: sha1:{digest(block)}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if revisits:
        lines += [f"WARC-Refers-To: <{PAGE}{first}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_pages(pages: DataFrame, folder: str, shortest: int = 0, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a gzipped WARC record for every row of ``pages`` (page_id, url, html) to ``folder``.

    The payload is the html in UTF-8; null is empty. Of equal payloads of at least
    ``shortest`` bytes the page with the smallest id is written whole, and the others
    refer to it. Rows with that same id are all written whole, as are pages without an
    id if no page with the payload has one. Other columns play no part. Files hold at most
    FILE_BYTES, or one record.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html")).withColumn(
        "sum", F.sha1("html"))
    repeated = pages.where(F.length("html") >= shortest).groupBy("sum").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("sum", "first")
    linked = pages.join(repeated, "sum", "left").select(
        "page_id", "url", "html", "first",
        F.coalesce(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")),
                   F.lit(False)).alias("revisits"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                member = gzip.compress(page_record(row["page_id"], row["url"], row["html"], row["first"],
                                                   row["revisits"], date), 3, mtime=0)
                if members and size + len(member) > FILE_BYTES:
                    yield archive(members)
                    members, size = [], 0
                members.append(member)
                size += len(member)
        if members:
            yield archive(members)

    def archive(members: list[bytes]) -> pa.RecordBatch:
        # The last byte of a member is 0 for fewer than 2^24 bytes; an empty member ends others so.
        content = b"".join(members if members[-1][-1] == 0 else [*members, gzip.compress(b"", mtime=0)])
        return pa.RecordBatch.from_arrays([pa.array([memoryview(content)[:-1]], pa.binary())], names=["archive"])

    # The text writer puts each value's bytes and then the separator: here an archive's last byte.
    linked.mapInArrow(records, "archive binary").select(F.col("archive").cast("string")).write.option(
        "lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)


@dataclass
class Found:
    """A record, or a gap of ``length`` bytes that hold none (``problem`` tells why)."""
    offset: int
    length: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def member_at(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """(content, end) of the gzip member at ``at``; None if it is damaged or cut off."""
    stream, parts = zlib.decompressobj(31), []
    try:
        while not stream.eof:
            if at >= len(data):
                return None
            piece = data[at:at + (1 << 14)]
            parts.append(stream.decompress(piece))
            at += len(piece)
    except zlib.error:
        return None
    return b"".join(parts), at - len(stream.unused_data)


def record_at(data: bytes, at: int) -> Found | str:
    """The plain record at ``at``, or what is wrong with it."""
    if not VERSION.match(data, at):
        return "no version line"
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return "headers without end"
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        return "no length"
    start, stop = end + 4, end + 4 + int(headers["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        return "wrong length"
    block = data[start:stop]
    said = headers.get("warc-block-digest", "")
    if said.startswith("sha1:") and said[5:] != digest(block):
        return "wrong digest"
    return Found(at, stop + 4 - at, None, headers, block)


def salvage(data: bytes) -> Iterator[Found]:
    """All records of an archive, plain or gzipped by member, and the gaps between them.

    After a failed check the search goes on at the next place that could start a gzip
    member or a version line, and the bytes up to the next valid record are one gap.
    """
    view, at, gap, problem = memoryview(data), 0, None, ""
    starts = re.compile(re.escape(GZIP) + rb"|WARC/1\.[01]\r\n")
    while at < len(data):
        found: list[Found] = []
        if data.startswith(GZIP, at):
            member = member_at(view, at)
            if member is None:
                wrong, end = "damaged gzip member", at
            else:
                content, end = member
                wrong = ""
                inner = list(salvage(content)) if content else []
                found = [Found(at, end - at, f.problem, f.headers, f.block) for f in inner]
        else:
            record = record_at(data, at)
            wrong, end = (record, at) if isinstance(record, str) else ("", at + record.length)
            found = [] if wrong else [record]
        if wrong:
            if gap is None:
                gap, problem = at, wrong
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield Found(gap, at - gap, problem)
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield Found(gap, len(data) - gap, problem)


def described(archive: str, found: Found, payloads: bool) -> dict:
    """A row of FOUND."""
    row = {"archive": archive, "offset": found.offset, "length": found.length, "problem": found.problem}
    if found.problem:
        return row
    headers, payload = found.headers, found.block
    kind, size = headers.get("warc-type"), None
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = found.block.partition(b"\r\n\r\n")
        size = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    said = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    own = digest(payload) if kind != "revisit" else said
    if said and own != said:
        return row | {"problem": "wrong payload digest"}
    return row | {"record_type": kind, "record_id": headers.get("warc-record-id", "").strip("<>"),
                  "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
                  "target_uri": headers.get("warc-target-uri"), "payload_digest": own,
                  "payload_bytes": int(size[1]) if kind == "revisit" and size else len(payload),
                  "payload": payload if payloads and kind != "revisit" else None}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of all archives in ``folder``, and a row with a ``problem`` for each gap.

    ``offset`` and ``length`` locate the record or the quarantined bytes in the archive.
    A revisit has the size and digest of the payload it refers to. Each file is read
    whole by one task; files that ``write_pages`` made are small enough for that.
    """
    kinds = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                       ("problem", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()),
                       ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for found in salvage(content.as_py()):
                    rows.append(described(path.as_py(), found, payloads))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, FOUND)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared checkpoint folder and read them back."""
    archives = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_pages(table(spark, folder, "pages"), archives)

    def number(column: str) -> Column:
        return F.expr(f"try_cast(replace({column}, '{PAGE}', '') as long)")

    whole = F.when(F.col("problem").isNull(), F.col("record_id")).otherwise(
        F.raise_error(F.concat(F.lit("Unreadable record in "), "archive", F.lit(": "), "problem")))
    return read_archives(spark, archives, payloads=False).withColumn("record_id", whole).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
