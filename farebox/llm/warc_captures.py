"""Web archives: write page captures as WARC files, and assemble captures from such files.

A capture is a transaction of several records: the request, the response (or a revisit,
where an equal payload is archived already) and metadata. Request and metadata name their
response in WARC-Concurrent-To. Archives are read record by record; the records are then
joined through that identifier into one nested row per capture.

Spark's own text writer stores the archives, as a record is text whose end mark is the
line separator; so they can lie in any storage that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"

# Pages written to one archive file at most; readers hold one compressed file in memory.
PAGES_PER_FILE = 5000

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "captured_at string, payload_digest string, payload_bytes long, fields map<string,string>, payload binary"
)

_RECORD_COLUMNS = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "concurrent_to", "refers_to", "target_uri")]
    + [("captured_at", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())]
    + [("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
)

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(text: Column) -> Column:
    """SHA-1 of the text's UTF-8 bytes in upper-case base32, as WARC digests are written."""

    def letters(digest: Column) -> Column:
        found = []
        for part in range(8):  # five hexadecimal digits make four letters
            bits = F.conv(F.substring(digest, 5 * part + 1, 5), 16, 10).cast("int")
            found += [
                F.substring(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                for shift in (15, 10, 5, 0)
            ]
        return F.concat(*found)

    # As an array's element the digest is computed once, not for every letter.
    return F.transform(F.array(F.sha1(text.cast("binary"))), letters)[0]


def _record_id(kind: str, page_id: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{kind} "), page_id.cast("string")).cast("binary"))
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(fields: dict[str, Column | str | None], block: Column) -> Column:
    """One record: version line, header fields (NULL ones left out), blank line and block."""
    lines = [
        F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))
        for name, value in (fields | {"Content-Length": F.octet_length(block).cast("string")}).items()
    ]
    return F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit("\r\n"), block)


def repeated_payloads(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, first_page_id`` of pages whose payload an earlier page has, from ``least_bytes`` on.

    Only digests are shuffled. The smallest page_id of equal payloads is the first.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", base32_sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    digests = digests.where(F.col("bytes") >= least_bytes)
    first = digests.groupBy("digest", "bytes").agg(F.min("page_id").alias("first_page_id"), F.count("*").alias("pages"))
    return (
        digests.join(first.where("pages > 1"), ["digest", "bytes"])
        .where("page_id != first_page_id")
        .select("page_id", "first_page_id")
    )


def write_archives(
    pages: DataFrame, repeated: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write request, response or revisit, and metadata records of every page as gzipped WARC files.

    ``pages`` holds ``page_id`` (unique), ``url`` and ``html``, which is the payload in UTF-8
    (NULL: empty). ``repeated`` is what :func:`repeated_payloads` returns, as a stored
    table, so that Spark knows its size. A revisit has no payload but keeps its HTTP header.
    """
    page, html = F.col("page_id"), F.coalesce("html", F.lit(""))
    url = F.regexp_replace("url", r"[\r\n]", "")
    response_id, again = _record_id("response", page), F.col("first_page_id").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit(RECORD_END),
    )
    common = {"WARC-Target-URI": url, "WARC-Date": captured_at}
    request = _record(
        {
            "WARC-Type": "request",
            "WARC-Record-ID": _record_id("request", page),
            "WARC-Concurrent-To": response_id,
            **common,
            "Content-Type": "application/http; msgtype=request",
        },
        F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(" HTTP/1.1" + RECORD_END)),
    )
    response = _record(
        {
            "WARC-Type": F.when(again, "revisit").otherwise("response"),
            "WARC-Record-ID": response_id,
            "WARC-Refers-To": F.when(again, _record_id("response", F.col("first_page_id"))),
            "WARC-Profile": F.when(again, SAME_PAYLOAD),
            **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(html)),
            "Content-Type": "application/http; msgtype=response",
        },
        F.concat(http, F.when(again, "").otherwise(html)),
    )
    metadata = _record(
        {
            "WARC-Type": "metadata",
            "WARC-Record-ID": _record_id("metadata", page),
            "WARC-Concurrent-To": response_id,
            **common,
            "Content-Type": "application/warc-fields",
        },
        F.concat(F.lit("page-id: "), page.cast("string")),
    )
    (
        pages.select("page_id", "url", "html")
        .join(repeated, "page_id", "left")
        .select(F.concat_ws(RECORD_END, request, response, metadata).alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", PAGES_PER_FILE)
        .text(folder)
    )


def _header(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the blank line, names in lower case."""
    fields: dict[str, str] = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def parse_archive(content: bytes, payloads: bool = True) -> Iterator[dict]:
    """The records of one WARC file, plain or gzipped, as rows of RECORD_SCHEMA.

    The payload is what follows the HTTP header. A revisit's size and digest are those of
    the payload that it repeats. A file that ends inside a record raises ``ValueError``.
    """
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    with io.BufferedReader(stream, 1 << 16) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"Not the start of a WARC record: {line[:40]!r}")
            fields = _header(archive)
            length = int(fields["content-length"])
            block = archive.read(length)
            if len(block) < length:
                raise ValueError(f"Record {fields.get('warc-record-id')} is cut off")
            payload, extra = block, {}
            if fields.get("content-type", "").startswith("application/http"):
                head, _, payload = block.partition(b"\r\n\r\n")
                extra = _header(iter(head.split(b"\r\n")[1:]))
            elif fields.get("content-type") == "application/warc-fields":
                extra = _header(iter(block.splitlines()))
            size, digest = len(payload), None
            if fields["warc-type"] == "revisit":
                size, digest = int(extra.get("content-length", 0)), fields.get("warc-payload-digest", "")[5:]
            elif fields["warc-type"] == "response":
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            yield {
                "record_id": fields["warc-record-id"],
                "record_type": fields["warc-type"],
                "concurrent_to": fields.get("warc-concurrent-to"),
                "refers_to": fields.get("warc-refers-to"),
                "target_uri": fields.get("warc-target-uri"),
                "captured_at": fields.get("warc-date"),
                "payload_digest": digest,
                "payload_bytes": size,
                "fields": list(extra.items()),
                "payload": payload if payloads else None,
            }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files in a folder; without ``payloads``, only their sizes and digests."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in parse_archive(content.as_py(), payloads):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_COLUMNS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_COLUMNS)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id, response, request, metadata``.

    ``response`` is the response or revisit record, ``request`` the request (NULL if the
    archives lack it) and ``metadata`` a list. A record that names no other is a capture of
    its own; if a capture has several responses or requests, the smallest record id counts.
    """
    whole = F.struct(*records.columns)
    kind = F.col("record_type")
    return (
        records.where(kind.isin("request", "response", "revisit", "metadata"))
        .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
        .agg(
            F.min_by(F.when(kind.isin("response", "revisit"), whole), F.when(kind.isin("response", "revisit"), F.col("record_id"))).alias("response"),
            F.min_by(F.when(kind == "request", whole), F.when(kind == "request", F.col("record_id"))).alias("request"),
            F.collect_list(F.when(kind == "metadata", whole)).alias("metadata"),
        )
    )
