"""Write pages as WARC archives and read archives back.

Writing: one record per page, its payload sent in chunked transfer framing
inside an HTTP response.  Pages whose payload another page already has become
revisit records that refer to it.  Blocks longer than a segment continue in
further records, so an archive file of N records never holds more than N
segments' worth of bytes and can be read by one task.

Reading: files are cut into records by their stated lengths, continuation
records are grouped by the identifier of their origin, put in segment order
and checked against the stated total length, and the chunked framing is
decoded.

A null payload is empty.  A record's identifier consists of page id, payload
digest and a hash of the url, so exact copies of a row come back as one record,
and pages that share an id but not payload and url stay apart.  Pages without an id never
stand for others.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import materialize, scratch_path, ship_package
from shelfspark.sources.tables import read_table

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
RECORDS_PER_FILE = 1_000
#: Equal payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 0

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GAP = b"\r\n\r\n"
_RECORD = ("record_id string, type string, target_uri string, payload_digest string, refers_to string, "
           "origin_id string, segment int, total_length long, block binary")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Payload in HTTP/1.1 chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked framing; chunk extensions and trailers are skipped."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response block; a revisit's block has none."""
    head, _, body = block.partition(_GAP)
    return unchunked(body) if body and b"transfer-encoding: chunked" in head.lower() else body


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: int | None, digest: str, url_hash: str | None) -> str:
    return f"<urn:page:{'' if page is None else page}:{digest}:{url_hash or ''}>"


def _head(fields: dict) -> bytes:
    return ("WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items() if v is not None)).encode() + _GAP


def page_records(record_id: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> list[bytes]:
    """The WARC records of one page: a revisit, or a response with its continuations."""
    common = {"WARC-Date": date, "WARC-Target-URI": url}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    first = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id, **common,
             "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}",
             "WARC-Refers-To": refers_to, "WARC-Profile": REVISIT_PROFILE if refers_to else None}
    block = http if refers_to else http + chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) == 1:
        return [_head(first | {"Content-Length": len(block)}) + block]
    out = [_head(first | {"WARC-Segment-Number": 1, "Content-Length": len(parts[0])}) + parts[0]]
    for i, part in enumerate(parts[1:], 2):
        out.append(_head({
            "WARC-Type": "continuation", "WARC-Record-ID": f"{record_id[:-1]}:{i}>", **common,
            "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": i,
            "WARC-Segment-Total-Length": len(block) if i == len(parts) else None, "Content-Length": len(part)}) + part)
    return out


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write pages (page_id, url, html) as gzipped WARC files under a new folder ``path``."""
    ship_package(pages.sparkSession)
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"),
                         F.sha1(F.col("url").cast("binary")).alias("url_hash"))
    equal = materialize(
        pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
        .agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url_hash"))).alias("first"),
             F.count(F.lit(1)).alias("n")).where("n > 1")
        .select("sha1", F.col("first.page_id").alias("first"), F.col("first.url_hash").alias("first_url")),
        "equal-payloads")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, url, html, sha1, url_hash, first, first_url in zip(*(c.to_pylist() for c in batch.columns)):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                uri = f"urn:page:{page}" if url is None else urllib.parse.quote(url, safe="%/:?#[]@!$&'()*+,;=~")
                refers = None if first is None or (first, first_url) == (page, url_hash) else _record_id(first, digest, first_url)
                out += page_records(_record_id(page, digest, url_hash), uri, html.encode(), digest, refers, date)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    records = pages.join(equal, "sha1", "left").select(
        "page_id", "url", "html", "sha1", "url_hash", "first", "first_url").mapInArrow(run, "value binary")
    # A record ends with an empty line after its block, which is what the text writer puts between values.
    (records.select(F.col("value").cast("string")).write.option("lineSep", _GAP.decode())
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def split_records(data: bytes) -> Iterator[tuple[dict, bytes]]:
    """(header fields in lower case, block) of each record of one archive file."""
    at = 0
    while at < len(data):
        end = data.index(_GAP, at)
        lines = data[at:end].decode().split("\r\n")[1:]
        fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, data[start:at]
        at += 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, as it stands in the files."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    names = [c.split()[0] for c in _RECORD.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                rows = []
                for f, block in split_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    total = f.get("warc-segment-total-length")
                    rows.append((f["warc-record-id"], f["warc-type"], f.get("warc-target-uri"),
                                 f.get("warc-payload-digest"), f.get("warc-refers-to"),
                                 f.get("warc-segment-origin-id"), int(f.get("warc-segment-number", 1)),
                                 total and int(total), block))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(kinds), kinds)], names=names)

    return files.mapInArrow(run, _RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """One row per original record: type, identifiers, decoded ``payload`` and whether it is ``complete``.

    A record is incomplete, and its payload null, if a segment is missing, the
    lengths do not add up to the stated total, or a response's payload does not
    have the stated digest.
    """
    origin = F.coalesce("origin_id", "record_id")
    names = ["record_id", "type", "target_uri", "payload_digest", "refers_to"]
    grouped = records.groupBy(origin.alias("record_id")).agg(
        *(F.max(F.when(F.col("origin_id").isNull(), F.col(c))).alias(c) for c in names[1:]),
        F.max("total_length").alias("total_length"), F.max("segment").alias("segments"),
        F.collect_list(F.struct("segment", "block")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, digest, total, last, parts in zip(*(batch.column(i) for i in (1, 3, 5, 6, 7))):
                by_number = {p["segment"]: p["block"] for p in parts.as_py()}
                block = b"".join(by_number[i] for i in sorted(by_number))
                whole = len(by_number) == last.as_py() and total.as_py() in (len(block), None if len(by_number) == 1 else -1)
                payload = http_payload(block) if whole else None
                if payload is not None and kind.as_py() == "response" and digest.is_valid and digest.as_py() != payload_digest(payload):
                    payload = None
                payloads.append(payload)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(payloads, pa.binary()), pa.array([p is not None for p in payloads])],
                names=[*names, "payload", "complete"])

    return grouped.mapInArrow(run, ", ".join(f"{n} string" for n in names) + ", payload binary, complete boolean")


def _page_id(record_id: str) -> Column:
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and tell what they hold for each page."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, root, "pages").select("page_id", "url", "html"), path)
    read = materialize(reassemble(read_records(spark, path)).select(
        "record_id", "type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"),
        F.upper(F.sha1("payload")).alias("sha1"), "payload_digest"), "archived-pages")
    responses = read.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("bytes").alias("referred_bytes"))
    return read.join(responses, "refers_to", "left").select(
        _page_id("record_id").alias("page_id"),
        F.when(F.col("type") == "revisit", F.col("referred_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        F.col("type").alias("record_type"), _page_id("refers_to").alias("refers_to"))
