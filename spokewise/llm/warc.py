"""Web archives: writing pages as WARC records and reading damaged archives.

Every record is a compressed member of its own, so damage costs only the records
it hits. Archives are written by Spark's text sink, which passes bytes on as they
are, so they can go to any store Spark writes to.

The reader checks every record: its version line, its headers, its length, the
blank line behind it, and the digest of its payload. When a check fails it
searches for the next version line or compressed member that opens a valid
record and goes on there. The bytes in between are reported as a gap, never
dropped in silence.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.text import table
from spokewise.session import scratch_dir

RECORD_END = "\r\n\r\n"
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads under this many bytes are always stored in full.
LEAST_REVISIT_BYTES = 100
#: Members are written in blocks of about this many compressed bytes, and a file
#: has a fixed number of blocks, so its size is bounded in bytes.
BLOCK_BYTES = 1 << 21
BLOCKS_PER_FILE = 16
#: Compressed bytes decoded at once; damage costs the records of one such part.
CHUNK = 1 << 16

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_HTTP_SIZE = re.compile(rb"(?im)^content-length: *([0-9]+)\r?$")
_GZIP = b"\x1f\x8b\x08"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


@dataclass
class Record:
    """A record of an archive, or a gap: ``problem`` says what failed there.

    ``start`` and ``end`` are bytes of the file. Records of one compressed
    member share its range.
    """

    start: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    problem: str | None = None

    def payload(self) -> bytes:
        """What follows the HTTP headers; the whole block without them."""
        if "msgtype=response" not in self.headers.get("content-type", ""):
            return self.block
        return self.block.partition(b"\r\n\r\n")[2]


def _record_at(data: bytes, at: int) -> tuple[list[Record], int, str | None]:
    """The record that starts at ``at``, where it ends, and what is wrong."""
    if not _VERSION.match(data, at):
        return [], at, "no version line"
    stop = data.find(b"\r\n\r\n", at)
    if stop < 0:
        return [], at, "headers do not end"
    lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()) or "warc-type" not in headers:
        return [], at, "headers are incomplete"
    end = stop + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return [], at, "length does not fit"
    record = Record(at, end + 4, headers, data[stop + 4 : end])
    if headers["warc-type"] == "revisit" and (size := _HTTP_SIZE.search(record.block)):
        headers["http-content-length"] = size[1].decode()
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if kind == "sha256" and headers["warc-type"] != "revisit" and hashlib.sha256(record.payload()).hexdigest() != digest:
        return [], at, "digest does not fit"
    return [record], end + 4, None


def _member_at(data: bytes, at: int) -> tuple[list[Record], int, str | None]:
    """The records of the compressed member at ``at``, where it ends, and what
    is wrong with it. A damaged member gives the records before the damage."""
    member, content, end = zlib.decompressobj(31), [], at
    problem = None
    while not member.eof and end < len(data) and not problem:
        try:
            content.append(member.decompress(data[end : end + CHUNK]))
            end = min(end + CHUNK, len(data))
        except zlib.error:
            problem = "member is damaged"
    if not member.eof:
        problem = problem or "member is cut off"
    end -= len(member.unused_data)
    records = [Record(at, end, r.headers, r.block, r.problem) for r in read_archive(b"".join(content))]
    if problem or (records and all(r.problem for r in records)):
        return [r for r in records if not r.problem], end, problem or "member holds no record"
    return records, end, None


def read_archive(data: bytes) -> Iterator[Record]:
    """Records and gaps of one archive, plain or compressed, in order.

    A version line inside the payload of a damaged record may be taken for a
    record if everything else about it is valid.
    """
    at, lost, problem = 0, None, None
    while at < len(data):
        records, end, wrong = (_member_at if data.startswith(_GZIP, at) else _record_at)(data, at)
        if wrong:
            yield from records
            if lost is None:
                lost, problem = at, wrong
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield Record(lost, at, problem=problem)
            lost = None
        at = end
        yield from records
    if lost is not None:
        yield Record(lost, len(data), problem=problem)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(path, start, end, problem, headers, payload)`` of all archives in a folder.

    Gaps have a ``problem`` and neither headers nor payload. A task holds one
    compressed file and the record it is at.
    """
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
    names = ["path", "start", "end", "problem", "headers", "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for r in read_archive(content.as_buffer().to_pybytes()):
                    payload = None if r.problem else r.payload()
                    rows.append((file, r.start, r.end, r.problem, None if r.problem else list(r.headers.items()), payload))
                    held += len(payload or b"")
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "path string, start long, end long, problem string, headers map<string, string>, payload binary"
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def _lines(*parts: Column | str | None) -> Column:
    """Header lines; a null one is left out."""
    return F.concat_ws("\r\n", *(F.lit(p) if isinstance(p, str) else p for p in parts))


def warc_records(pages: DataFrame, id_col: str, url_col: str, html_col: str, date: str) -> DataFrame:
    """One record per page, as text without the blank line behind it."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    chosen = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), html.alias("html"))
    sized = chosen.withColumns({"size": F.octet_length("html"), "digest": F.sha2("html", 256)})
    large = F.col("size") >= LEAST_REVISIT_BYTES
    first = sized.where(large).groupBy("digest").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Small payloads look up a key of their own, so equal ones do not meet.
    key = F.when(large, F.col("digest")).otherwise(F.concat(F.lit("small"), F.xxhash64("page", "url").cast("string")))
    joined = sized.withColumn("key", key).join(first.withColumnRenamed("digest", "key"), "key", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page"))
    http = F.concat(
        _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), F.col("size"))), F.lit(RECORD_END)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    urn = lambda c: F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    headers = _lines(
        "WARC/1.1",
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    return joined.withColumn("block", block).select(F.concat(headers, F.lit(RECORD_END), F.col("block")).alias("record"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records as compressed members, in blocks without their last byte, a zero.

    A member ends with its length, whose highest byte is zero under 16 MB. An
    empty member follows longer ones.
    """

    def block(members: list[bytes]) -> pa.RecordBatch:
        data = b"".join(members)
        if data[-1]:
            data += _EMPTY_MEMBER
        return pa.RecordBatch.from_arrays([pa.array([data[:-1]], pa.binary())], ["block"])

    held, size = [], 0
    for batch in batches:
        for record in batch.column("record"):
            held.append(gzip.compress(record.as_buffer().to_pybytes() + RECORD_END.encode(), 6, mtime=0))
            size += len(held[-1])
            if size >= BLOCK_BYTES:
                yield block(held)
                held, size = [], 0
    if held:
        yield block(held)


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write every page as a record into new archives under ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is stored and the others refer to it; rows that share this id
    are all stored. A null page is an empty payload, a null address is left
    out, and a null id never counts as the smallest while there is another.
    """
    records = warc_records(pages, id_col, url_col, html_col, date)
    blocks = records.mapInArrow(_members, "block binary").select(F.col("block").cast("string"))
    blocks.write.option("lineSep", "\0").option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path)


def archived_pages(archives: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)``.

    For a revisit, size and digest are those of the payload it refers to.
    """
    header = lambda name: F.element_at("headers", name)
    page = lambda name: F.regexp_extract(header(name), f"<{PAGE_URN}(-?[0-9]+)>", 1).try_cast("long")
    revisit = header("warc-type") == "revisit"
    return archives.where("problem is null").select(
        page("warc-record-id").alias("page_id"),
        F.when(revisit, header("http-content-length").cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(header("warc-payload-digest"), ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        header("warc-type").alias("record_type"),
        F.when(revisit, page("warc-refers-to")).alias("refers_to"),
        header("warc-target-uri").alias("url"),
    )


def archived_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    path = scratch_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return archived_pages(read_archives(spark, path))
