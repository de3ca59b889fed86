"""Web archives (WARC): writes pages as records and reads archives back, past damaged stretches.

Writing is plain DataFrame work: every record is a string, and files hold about FILE_BYTES at most, so that one
file fits into a task; only a longer page has a larger file, of its own. Of pages with the same content only the one with the largest id is stored
in full, as a `response`; the others are `revisit` records that name it.

The reader checks each record: version line, headers, length, the line ends that follow, and the payload's
digest. If a check fails, it searches for the next compressed member or version line from which a whole
record can be read, and reports the bytes between as a gap. A record is never made up from damaged parts.

Cases: a null page has an empty payload. A null id is written as `none` and read as null.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelreach.session import fresh_dir, materialize
from panelreach.sources.tables import table_path

FILE_BYTES = 128 << 20
#: Pages are written by size; a file holds so many that even the longest of them keep to FILE_BYTES.
PAGES_PER_FILE = (3000, 128, 1)
#: Bytes of a compressed member that are read at once.
PIECE = 1 << 14
LINE = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_ID = re.compile(r"<urn:page:(-?\d+)>")


def base32(hex_digest: Column) -> Column:
    """A hexadecimal SHA-1 in base 32: five digits are four letters."""
    letters = []
    for k in range(0, 40, 5):
        number = F.conv(F.substring(hex_digest, k + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(number, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """pages with payload, sha1 and refers_to: the page that holds the same payload, or null for that one itself.

    Payloads under `least_bytes` are all kept in full. Only ids and digests are shuffled, unless so many pages
    repeat others that Spark can't broadcast their list.
    """
    pages = pages.withColumn("payload", F.coalesce("html", F.lit(""))).withColumn("sha1", F.sha1("payload"))
    keys = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "sha1")
    originals = keys.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    repeats = keys.join(originals, "sha1").where("not page_id <=> refers_to").select(F.col("page_id").alias("id"), F.col("sha1").alias("same"), "refers_to")
    repeats = materialize(repeats.distinct())
    return pages.join(repeats, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("sha1") == F.col("same")), "left").drop("id", "same")


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Writes a record for each page (page_id, url, html) to WARC files below `path`, a new folder."""
    rows = with_originals(pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")), least_bytes)
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    size, revisit = F.octet_length("payload"), F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), size, F.lit(LINE * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    # A line end in an address would start a new header.
    address = F.regexp_replace("url", r"[\x00-\x20]", "")
    headers = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("sha1"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("refers_to"))),
        F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.concat_ws(LINE, *headers), F.lit(LINE * 2), block, F.lit(LINE))
    address_size = F.coalesce(F.octet_length("url"), F.lit(0))
    longest, least = pages.agg(F.max(F.coalesce(F.octet_length("html"), F.lit(0)) + address_size)).first()[0] or 0, 0
    length = F.when(revisit, 0).otherwise(size) + address_size
    for most in PAGES_PER_FILE:
        if least <= longest:
            limit = FILE_BYTES // most if most > 1 else longest + 1
            some = rows.where((length >= least) & (length < limit)) if least or limit <= longest else rows
            some.select(record.alias("value")).write.mode("append").option("lineSep", LINE).option("maxRecordsPerFile", most).text(path)
            least = limit


class Record(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    start: int
    end: int
    reason: str


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split(LINE)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record_at(data: bytes, start: int) -> Record | str:
    """The record that starts here, or which check it fails."""
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        return "headers have no end"
    headers = _headers(data[start:head])
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return "no length"
    end = head + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return "wrong length"
    block, http = data[head + 4 : end], {}
    if headers.get("content-type", "").startswith("application/http"):
        first, _, payload = block.partition(b"\r\n\r\n")
        http, block = _headers(first), payload
    digest = headers.get("warc-payload-digest", "")
    if digest.startswith("sha1:") and headers.get("warc-type") != "revisit" and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest[5:]:
        return "wrong digest"
    return Record(start, end + 4, headers, http, block)


def _member_at(data: bytes, start: int) -> tuple[int, bytes] | str:
    """The end and content of the compressed member that starts here, or which check it fails."""
    reader, parts, at = zlib.decompressobj(31), [], start
    try:
        # In pieces, since the reader copies what it doesn't need.
        while not reader.eof and at < len(data):
            parts.append(reader.decompress(data[at : at + PIECE]))
            at += PIECE
    except zlib.error as error:
        return str(error)
    return (min(at, len(data)) - len(reader.unused_data), b"".join(parts)) if reader.eof else "member has no end"


def salvage(data: bytes) -> Iterator[Record | Gap]:
    """All whole records of an archive, plain or compressed by record, and the damaged stretches between them.

    Together they cover every byte. Places in compressed members are those of the member.
    """
    at, lost, reason = 0, 0, ""
    while at < len(data):
        found: list[Record | Gap] = []
        start = _START.match(data, at)
        if start and start[0][:1] == b"W":
            record = _record_at(data, at)
            if isinstance(record, Record):
                found, end = [record], record.end
        elif start:
            record = _member_at(data, at)
            if not isinstance(record, str):
                end, content = record
                found = [x._replace(start=at, end=end) for x in salvage(content)]
                record = next((x.reason for x in found if isinstance(x, Gap)), "empty member")
                found = found if any(isinstance(x, Record) for x in found) else []
        else:
            record = "no record starts here"
        if found:
            if lost < at:
                yield Gap(lost, at, reason)
            yield from found
            at = lost = end
            continue
        reason = reason if lost < at else str(record)
        after = _START.search(data, at + 1)
        at = after.start() if after else len(data)
    if lost < len(data):
        yield Gap(lost, len(data), reason)


_COLUMNS = "path string, start long, end long, gap string, record_type string, page_id long, refers_to long, url string, payload_digest string, payload_bytes long, payload binary"


def _row(path: str, x: Record | Gap) -> tuple:
    if isinstance(x, Gap):
        return (path, x.start, x.end, x.reason, *[None] * 7)
    page, other = (_ID.fullmatch(x.headers.get(k, "")) for k in ("warc-record-id", "warc-refers-to"))
    size = x.http.get("content-length", "")
    return (
        path, x.start, x.end, None, x.headers.get("warc-type"), int(page[1]) if page else None, int(other[1]) if other else None, x.headers.get("warc-target-uri"),
        x.headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, int(size) if size.isdigit() else len(x.payload), x.payload,
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _COLUMNS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    types = [kinds[c.split()[1]] for c in _COLUMNS.split(", ")]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            rows, held = [], 0
            for x in salvage(content.as_py()):
                rows.append(_row(path.as_py(), x))
                held += len(rows[-1][-1] or b"")
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for every record and gap of the archives below `path`; gap says why a stretch couldn't be read."""
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_read, _COLUMNS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists what the archives hold."""
    path = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), path, "2017-11-05T00:00:00Z")
    # The archives were written just now, so a stretch that can't be read is an error and not a loss to pass over.
    lost = F.raise_error(F.concat_ws(" ", F.lit("unreadable:"), "path", "start", "gap")).cast("boolean")
    records = read_archives(spark, path).where(F.when(F.col("gap").isNotNull(), lost).otherwise(F.lit(True)))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
