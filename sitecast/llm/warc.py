"""Web archives: write pages as WARC records, read archives back and salvage damaged ones."""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sitecast.llm.storage import stored

log = logging.getLogger(__name__)

RECORDS_PER_FILE = 10_000  # an archive is read back by one task
LISTED_GAPS = 20  # damaged stretches that are logged
LEAST_REVISIT_BYTES = 1000
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
CUT = re.compile(rb"\n(?!(?i:warc-target-uri))[^\n]*WARC/1\.[0-9]\r\n")  # a version line inside a header
START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
BATCH_BYTES = 16_000_000  # payload bytes that leave the reader at a time
RECORDS = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("problem", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: str = "1970-01-01T00:00:00Z",
    level: int = 6,
) -> None:
    """Write one record per page to compressed archives in the new folder `path`, one per partition.

    The payload is the page's text in UTF-8, empty for null. Of the pages with equal payloads
    of at least 1000 bytes the one with the largest id is written as `response`; the others
    become `revisit` records that refer to it and hold no payload. Repeated rows with that id are
    all responses. A page without an id or a url has a record without it.

    Each record is a gzip member of its own. Spark's text writer puts the files in place, so a
    task that is run again replaces its file and any file system Spark can write to will do. It
    ends every line with a separator, here a zero byte: the last byte of a gzip member is zero
    unless the record has 16 MB or more, so the writer restores that byte; after larger records
    the extra zero is padding, which gzip readers skip.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    large = F.length("payload") >= LEAST_REVISIT_BYTES
    originals = (
        rows.filter(large)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1 AND original IS NOT NULL")
        .select("digest", "original")
    )
    # Small pages, often all empty, stay out of the join.
    linked = rows.filter(large).join(originals, "digest", "left").select(
        "id", "url", "payload", "digest", F.expr("CASE WHEN NOT id <=> original THEN original END").alias("original")
    )
    linked = linked.unionByName(rows.filter(~large).withColumn("original", F.lit(None).cast("long")))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                packer = zlib.compressobj(level, wbits=31)
                member = packer.compress(_record(captured_at=captured_at, **row)) + packer.flush()
                out.append(member[:-1] if member[-1] == 0 else member)
            yield pa.RecordBatch.from_pydict({"member": pa.array(out, pa.binary())})

    packed = linked.mapInArrow(members, "member binary")
    packed.select(F.col("member").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _record(
    id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, captured_at: str
) -> bytes:
    revisit = original is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if id is None else id}>",
        f"WARC-Date: {captured_at}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{original}>")
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under `path`, compressed by record or plain, and every damaged stretch.

    A record whose compression, header, length or payload digest fails its check is not returned.
    The reader then searches for the next gzip member or version line that begins a valid record,
    goes on from there, and logs the bytes between as a row with `problem` set and no record.
    Rows give the file, byte offset and length. payload_bytes and payload_digest (SHA-1 in hex) are
    those of the full payload, for a revisit as its record states them. `payloads=False` leaves the
    payload column null, for audits. One archive is read per row of work, so archives must fit in a
    task's memory (Spark reads files of up to 2 GB this way).
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch["path"].to_pylist(), batch["content"]):
                rows, held = [], 0
                for row in salvage(data.as_py()):
                    if not payloads:
                        row.pop("payload", None)
                    rows.append({"file": name, **row})
                    held += 200 + len(row.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parsed, from_arrow_schema(RECORDS))


def salvage(data: bytes) -> Iterator[dict]:
    """Records and damaged stretches of one archive, in order."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        if gap is None and data[at] in b"\0\r\n":
            at += 1
            continue
        try:
            end, record = _record_at(data, at)
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            found = START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        yield {"offset": at, "length": end - at, **record}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def _record_at(data: bytes, at: int) -> tuple[int, dict]:
    """End and content of the record that starts at `at`; ValueError or zlib.error if there is no valid one."""
    if data.startswith(MEMBER, at):
        unpacker, parts, end = zlib.decompressobj(wbits=31), [], at
        while not unpacker.eof:
            piece = data[end : end + 65536]
            if not piece:
                raise ValueError("compressed record is cut off")
            parts.append(unpacker.decompress(piece))
            end += len(piece)
        plain = b"".join(parts)
        size, record = _parse(plain, 0)
        if size != len(plain):
            raise ValueError("record is shorter than its gzip member")
        return end - len(unpacker.unused_data), record
    if data.startswith(VERSION, at):
        return _parse(data, at)
    raise ValueError("no record starts here")


def _parse(data: bytes, at: int) -> tuple[int, dict]:
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or head_end < 0:
        raise ValueError("record header is incomplete")
    if CUT.search(data, at + 1, head_end):
        raise ValueError("record header is cut off by the next record")
    fields = _fields(data[at:head_end])
    size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", size):
        raise ValueError("record has no valid length")
    start, end = head_end + 4, head_end + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = data[start:end]
    kind, payload, stated = fields.get("warc-type"), block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _fields(http).get("content-length")
    digest = _hex(fields.get("warc-payload-digest"))
    full = kind != "revisit"
    actual = hashlib.sha1(payload).hexdigest() if full else digest
    if digest and actual != digest:
        raise ValueError("payload does not match its digest")
    return end + 4, {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload": payload if full else None,
        "payload_bytes": len(payload) if full else int(stated) if stated and stated.isdigit() else None,
        "payload_digest": actual,
    }


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, sep, v in (x.partition(":") for x in lines) if sep}


def _hex(digest: str | None) -> str | None:
    """A `sha1:` digest in hex, whether written in base 32 or hex; None for other algorithms."""
    name, _, value = (digest or "").partition(":")
    if name.lower() != "sha1":
        return None
    return base64.b32decode(value).hex() if len(value) == 32 else value.lower()


def archive_round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Archive all pages under `path` and list the records as read back: id, size, digest, type and reference."""
    write_archives(pages, path)
    return archive_index(pages.sparkSession, path, pages.count())


def archive_index(spark: SparkSession, path: str, expected: int | None = None) -> DataFrame:
    """List the records of the archives under `path`. Damaged stretches are logged, and so is a number of
    records other than `expected`."""
    rows = stored(read_archives(spark, path, payloads=False).drop("payload"), "archive-index")
    whole = rows.filter("problem IS NULL")
    for gap in rows.filter("problem IS NOT NULL").orderBy("file", "offset").limit(LISTED_GAPS).collect():
        log.warning("%s: %d bytes from %d on cannot be read (%s)", gap["file"], gap["length"], gap["offset"], gap["problem"])
    found = whole.count()
    if expected not in (None, found):
        log.warning("%d records read back, %d written", found, expected)
    page = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]*)>", 1)
    as_id = lambda c: F.when(page(c) != "", page(c).cast("long"))
    return whole.select(
        as_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        as_id("refers_to").alias("refers_to"),
        "target_uri",
    )
