"""Web archives (WARC): write pages as records, read archives, assemble captures.

A capture is stored as three records: the request, the response and metadata.
Request and metadata name the response in ``WARC-Concurrent-To``.  A payload
that several pages share is stored once: the page with the largest id keeps it
as a ``response``, the others are ``revisit`` records that refer to it.

Spark's text writer produces the archive: a record ends with two CRLFs, which is
the writer's line separator.  Any storage that Spark can reach will do, and a
task that is run again replaces its file.  Reading works through Spark's binary
file source, one file at a time, by each record's ``Content-Length``.

Defined results: a null payload is stored as an empty one; a null url stays
null; an empty table gives an archive without records, and no captures; other
columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.session import materialize, ship_package

CRLF = "\r\n"
#: Pages in one archive file.
PAGES_PER_FILE = 20_000
#: Records that a reader task hands to Spark at once.
RECORDS_PER_BATCH = 500

RECORD = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, block_bytes long, payload_bytes long, payload binary"
)


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the two CRLFs after it; headers that are null are left out."""
    lines = [F.lit(f"WARC/1.1{CRLF}WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)


def _id(kind: str, page_id: Column) -> Column:
    """A record id that follows from the page and the kind of record."""
    h = F.md5(F.concat(F.lit(f"{kind}:"), page_id.cast("string")))
    parts = [h.substr(a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _base32(hex_digest: Column) -> Column:
    """A SHA-1 given in hex, in base32: five bits a letter, forty at a time."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    out = []
    for i in range(4):
        part = F.conv(hex_digest.substr(1 + 10 * i, 10), 16, 10).cast("long")
        out += [F.lit(letters).substr((F.shiftright(part, 35 - 5 * k) % 32 + 1).cast("int"), F.lit(1)) for k in range(8)]
    return F.concat(*out)


def write_pages(pages: DataFrame, path: str, fetched_at: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as gzipped WARC files in the new folder ``path``."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.select("page_id", F.sha1("html").alias("sha1"))
    keepers = digests.groupBy("sha1").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(keepers, "sha1").where("page_id < keeper").select("page_id", "keeper")
    copies = materialize(copies.distinct(), "page-copies").hint("shuffle_hash")
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    target, date = ("WARC-Target-URI", uri), ("WARC-Date", F.lit(fetched_at))
    page, keeper, html = F.col("page_id"), F.col("keeper"), F.col("html")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.octet_length(html), F.lit(CRLF * 2))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.sha1(html))))
    http = ("Content-Type", F.lit("application/http; msgtype=response"))
    own = ("WARC-Concurrent-To", _id("response", page))
    records = F.concat_ws(
        CRLF * 2,
        _record("request", _id("request", page), [date, target, own, ("Content-Type", F.lit("application/http; msgtype=request"))], F.lit(f"GET / HTTP/1.1{CRLF * 2}")),
        F.when(keeper.isNull(), _record("response", _id("response", page), [date, target, digest, http], F.concat(head, html))).otherwise(
            _record("revisit", _id("response", page), [date, target, digest, http, ("WARC-Refers-To", _id("response", keeper)), ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))], head)
        ),
        _record("metadata", _id("metadata", page), [date, target, own, ("Content-Type", F.lit("application/warc-fields"))], F.concat(F.lit("page-id: "), page.cast("string"), F.lit(CRLF))),
    )
    out = rows.join(copies, "page_id", "left").select(records.alias("value"))
    out.write.options(lineSep=CRLF * 2, compression="gzip", maxRecordsPerFile=PAGES_PER_FILE).text(path)


def records_of(file: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of one uncompressed archive, in the order of :data:`RECORD`."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers.get("content-length", 0))
        block = file.read(size)
        if len(block) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        payload = block
        if headers.get("content-type", "").startswith("application/http"):
            payload = block.partition(b"\r\n\r\n")[2]
        kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "response":
            digest = b32encode(hashlib.sha1(payload).digest()).decode()
        yield (kind, headers.get("warc-record-id"), headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
               headers.get("warc-target-uri"), digest, size, len(payload), payload)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``; ``payload`` is null when not asked for.

    The payload digest of a response is computed from what the archive holds; a
    revisit has that of its header.
    """
    ship_package(spark)
    names = [c.split()[0] for c in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, content in zip(b["path"], b["content"], strict=True):
                raw = io.BytesIO(content)
                file = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if name.endswith(".gz") else raw
                rows = []
                for r in records_of(file):
                    small = r[0] == "metadata" or payloads
                    rows.append(r if small else (*r[:-1], None))
                    if len(rows) == RECORDS_PER_BATCH:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, ``response``, ``request`` and ``metadata``.

    Requests and metadata meet their response (or revisit) through the id that
    they are concurrent to.  Of several requests for one response the one with the
    smallest record id is taken, likewise for metadata; records without a response
    make no capture.
    """
    kind = F.col("record_type")
    whole = F.struct(*[c for c in records.columns])
    main = kind.isin("response", "revisit")
    rows = records.where(kind.isin("response", "revisit", "request", "metadata")).select(
        F.when(main, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id"), whole.alias("r"), "record_id", "record_type"
    )
    pick = lambda cond: F.min_by(F.when(cond, F.col("r")), F.when(cond, F.col("record_id")))
    captures = rows.where("capture_id is not null").groupBy("capture_id").agg(
        pick(main).alias("response"), pick(kind == "request").alias("request"), pick(kind == "metadata").alias("metadata")
    )
    return captures.where("response is not null")


def page_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read back what :func:`write_pages` wrote: one row per page, payloads summed up.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, which
    for a revisit lies in the response that it refers to.
    """
    page = F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1).cast("long")
    captures = assemble_captures(read_records(spark, path, payloads=False)).select(
        "capture_id", page.alias("page_id"), "response.record_type", "response.payload_digest", "response.payload_bytes",
        F.coalesce("response.refers_to", "capture_id").alias("holder_id"),
    )
    captures = materialize(captures, "captures")
    holders = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("holder_id"), F.col("page_id").alias("holder"), F.col("payload_bytes").alias("full_bytes")
    )
    return captures.join(holders, "holder_id").select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", F.col("holder")).alias("refers_to"),
    )
