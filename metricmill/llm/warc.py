"""Web archives: writing pages as WARC records and reading archives back.

Pages become ``response`` records with an HTTP message in chunked transfer
framing.  A page whose payload was already archived becomes a ``revisit`` that
refers to the first one.  Messages beyond ``SEGMENT`` bytes are split into a
first record and continuations, which may lie in different files; the reader
groups them by the origin's identifier, orders them by number and verifies the
total length before it takes the chunk framing off.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT = 65_536  # bytes of an HTTP message in one record
CHUNK = 16_384  # bytes in a chunk of the transfer framing
RECORDS_PER_FILE = 1_000  # so an archive stays under 70 MB before compression
LEAST_REVISIT = 100  # bytes; smaller payloads are archived each time
PAGES_AT_ONCE = 500  # handed to a Python worker together, as pages can be large
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_FIELDS = "record_id string, type string, refers_to string, digest string, number int, total long, message binary"


def _cuts(data: bytes, size: int) -> Iterator[bytes]:
    """``data`` in parts of up to ``size`` bytes, cut between characters."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[start:end]
        start = end


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in _cuts(payload, CHUNK)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; raises ValueError if a chunk is cut short."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = line + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk doesn't end where its size says")
        parts.append(body[line + 2 : at])
        at += 2


def _record(kind: str, record_id: str, block: bytes, fields: dict[str, object]) -> str:
    """A WARC record without the two line ends after its block."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>"} | fields
    lines = [f"{k}: {v}\r\n" for k, v in head.items() if v is not None]
    return f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n{block.decode()}"


def page_records(page_id: int | None, url: str | None, html: str, digest: str, first_id: int | None, date: str) -> Iterator[str]:
    """The records of one page: a revisit, or a response with its continuations."""
    record_id = f"urn:x-page:{page_id}:{digest[:16]}"
    common = {"WARC-Date": date, "WARC-Target-URI": url and re.sub(r"[\s\x00-\x1f]+", "%20", url), "WARC-Payload-Digest": f"sha256:{digest}"}
    if first_id is not None and first_id != page_id:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        refers = {"WARC-Refers-To": f"<urn:x-page:{first_id}:{digest[:16]}>", "WARC-Profile": profile}
        yield _record("revisit", record_id, b"", common | refers)
        return
    message = HTTP_HEAD + chunked(html.encode())
    parts = list(_cuts(message, SEGMENT))
    common["Content-Type"] = "application/http; msgtype=response"
    if len(parts) == 1:
        yield _record("response", record_id, message, common)
        return
    yield _record("response", record_id, parts[0], common | {"WARC-Segment-Number": 1})
    for n, part in enumerate(parts[1:], 2):
        fields = {"WARC-Date": date, "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": n}
        if n == len(parts):
            fields["WARC-Segment-Total-Length"] = len(message)
        yield _record("continuation", f"{record_id}:{n}", part, fields)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files in the new folder ``path``.

    A null html counts as empty.  Of equal payloads the one with the smallest
    page_id is the response.  Rows that repeat page_id and html are archived
    each, under one record id.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    large = rows.where(F.octet_length("html") >= LEAST_REVISIT)
    repeated = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                records = list(page_records(*(c[row].as_py() for c in batch.columns), date))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["value"])

    found = rows.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", "first_id")
    # The writer ends every line with what ends every record.
    out = found.mapInArrow(run, "value string").write.option("lineSep", "\r\n\r\n")
    out = out.option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip")
    conf = pages.sparkSession.conf
    before = conf.get(_BATCH_ROWS)
    conf.set(_BATCH_ROWS, str(min(int(before), PAGES_AT_ONCE)))
    try:
        out.text(path)
    finally:
        conf.set(_BATCH_ROWS, before)


def parse(archive: bytes) -> Iterator[dict[str, object]]:
    """The records of an archive, gzipped or not: header fields in lower case, and ``block``."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        fields: dict[str, object] = {k.lower(): v.strip() for k, v in (x.split(":", 1) for x in lines[1:])}
        stop = end + 4 + int(fields["content-length"])
        if data[stop : stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} doesn't end where its length says")
        fields["block"] = data[end + 4 : stop]
        yield fields
        at = stop + 4


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bare = lambda v: v and str(v).strip("<>")
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for f in parse(content.as_py()):
                rows.append({
                    "record_id": bare(f.get("warc-segment-origin-id") or f["warc-record-id"]), "type": f["warc-type"],
                    "refers_to": bare(f.get("warc-refers-to")), "digest": f.get("warc-payload-digest"),
                    "number": int(f.get("warc-segment-number", 0)),
                    "total": int(f.get("warc-segment-total-length", 0)), "message": f["block"],
                })
                if len(rows) == 100:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)


NO_TOTAL = -1  # of segments without the last one, which tells their total length
_ARROW = pa.schema(
    [("record_id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
     ("number", pa.int32()), ("total", pa.int64()), ("message", pa.binary())]
)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages joined from their parts, without HTTP head and framing."""
    for batch in batches:
        *kept, totals, parts = batch.columns
        out = []
        for total, part in zip(totals.to_pylist(), parts):
            message = b"".join(part.as_py())
            if total == NO_TOTAL:
                raise ValueError(f"the last segment is missing after {len(message)} bytes")
            if total and len(message) != total:
                raise ValueError(f"segments make {len(message)} bytes of {total}")
            head, _, body = message.partition(b"\r\n\r\n")
            out.append(unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
        yield pa.RecordBatch.from_arrays([*kept, pa.array(out, pa.binary())], ["record_id", "type", "refers_to", "digest", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: record_id, type, refers_to, digest, payload.

    Segmented records come back whole; a missing segment raises an error.
    Revisits have an empty payload.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_read_files, _FIELDS)
    whole = records.where("number = 0").withColumn("messages", F.array("message")).drop("number", "message")
    # A group holds the segments of one page; a repeated row has each of them once more.
    segments = records.where("number > 0").groupBy("record_id").agg(
        F.max(F.when(F.col("number") == 1, F.col("type"))).alias("type"), F.max("refers_to").alias("refers_to"),
        F.max("digest").alias("digest"), F.max(F.when(F.col("total") > 0, F.col("total")).otherwise(NO_TOTAL)).alias("total"),
        F.array_sort(F.collect_set(F.struct("number", "message"))).alias("parts"), F.count_if(F.col("number") == 1).alias("copies"),
    )
    joined = segments.withColumn("messages", F.col("parts.message")).withColumn("copy", F.explode(F.expr("sequence(1, copies)")))
    joined = joined.drop("parts", "copy", "copies")
    out = "record_id string, type string, refers_to string, digest string, payload binary"
    return whole.unionByName(joined).mapInArrow(_payloads, out)
