"""Web captures as WARC archives: writing, reading, and assembling transactions.

Spark's text writer makes the archives: one row is one record, and the record
separator is the writer's line separator.  Archives therefore go wherever
Spark writes, with its commit protocol.  Every capture is a response or
revisit record, with a request and a metadata record that name it as
concurrent.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
#: Payload characters per archive file; a reader task holds one file.
FILE_CHARACTERS = 16 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
    "payload_digest string, payload_bytes long, headers map<string,string>, payload binary"
)


def base32_sha1(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_captures(
    pages: DataFrame, folder: str, capture_id: str = "page_id", url: str = "url", payload: str = "html"
) -> None:
    """Write one capture for each row of ``pages`` into WARC files under ``folder``.

    Of captures with equal payloads the one with the smallest id is a response
    and the others are revisits of it.  A null payload is empty, a null url is
    written as an empty one; line breaks in a url are percent-encoded.  Rows
    that repeat an id are captures of that id each.  Other columns are ignored.
    """
    rows = pages.select(
        F.col(capture_id).cast("string").alias("id"),
        F.col(capture_id).alias("order"),
        F.replace(F.replace(F.coalesce(url, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("uri"),
        F.coalesce(payload, F.lit("")).alias("payload"),
    )
    digest = F.sha1(F.encode("payload", "utf-8")).alias("digest")
    repeated = (
        rows.select("order", digest).groupBy("digest").agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1")
    )
    size = F.octet_length("payload")
    rows = rows.withColumn("digest", digest).join(repeated.select("digest", "first"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("order").eqNullSafe(F.col("first"))
    base32 = _base32(F.col("digest"))
    name = F.format_string("<urn:capture:%s>", F.coalesce("id", F.lit("")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END))
    first = F.format_string("<urn:capture:%s>", F.col("first").cast("string"))

    def record(kind, record_id, content_type, block, *more):
        head = [
            F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), record_id,
            F.lit("\r\nWARC-Target-URI: "), F.col("uri"), F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z"), *more,
            F.lit(f"\r\nContent-Type: {content_type}\r\nContent-Length: "), F.octet_length(block), F.lit(END), block,
        ]
        return F.concat(*head)

    about = lambda part: F.format_string(f"<urn:capture:%s:{part}>", F.coalesce("id", F.lit("")))
    concurrent = (F.lit("\r\nWARC-Concurrent-To: "), name)
    response = record(
        F.when(revisit, "revisit").otherwise("response"),
        name,
        "application/http;msgtype=response",
        F.when(revisit, http).otherwise(F.concat(http, "payload")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        base32,
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_REVISIT}\r\nWARC-Refers-To: "), first)).otherwise(F.lit("")),
    )
    request = record(F.lit("request"), about("request"), "application/http;msgtype=request", F.lit(f"GET / HTTP/1.1{END}"), *concurrent)
    facts = F.concat(F.lit("payload-bytes: "), size, F.lit("\r\n"))
    metadata = record(F.lit("metadata"), about("metadata"), "application/warc-fields", facts, *concurrent)
    records = rows.select(F.explode(F.array(response, request, metadata)).alias("value"))

    total = pages.agg(F.sum(F.length(payload)), F.count("*")).first()
    mean = 1 + ((total[0] or 0) + 1000 * total[1]) // (3 * max(total[1], 1))
    writer = records.write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", max(3, FILE_CHARACTERS // mean)).text(folder)


def _base32(sha1_hex):
    """Base32 of a 40-digit hexadecimal column, five bits at a time."""
    bits = F.concat(*[F.lpad(F.conv(F.substring(sha1_hex, i, 10), 16, 2), 40, "0") for i in range(1, 41, 10)])
    alphabet = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    digit = lambda five: F.substr(alphabet, F.conv(five, 2, 10).cast("int") + 1, F.lit(1))
    return F.array_join(F.transform(F.regexp_extract_all(bits, F.lit("([01]{5})")), digit), "")


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files under ``folder`` (gzip or plain).

    ``payload_digest`` and ``payload_bytes`` of a response are computed from
    the payload that was read; those of a revisit are what its headers state.
    Without ``payloads`` that column is null and payloads stay in the task.
    """
    import gzip

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [
            *[(n, pa.string()) for n in ("record_id", "type", "concurrent_to", "refers_to", "uri", "date", "payload_digest")],
            ("payload_bytes", pa.int64()),
            ("headers", pa.map_(pa.string(), pa.string())),
            ("payload", pa.binary()),
        ]
        schema = pa.schema(kinds)
        for batch in batches:
            for content in batch.column(0):
                raw = content.as_buffer().to_pybytes()
                rows, held = [], 0
                for row in parse_records(gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw):
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    held += len(row["payload"] or b"") + 1000
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("content").mapInArrow(run, RECORDS)


def parse_records(raw: bytes) -> Iterator[dict]:
    """Records of one archive, found by their stated lengths."""
    at = 0
    while (at := raw.find(b"WARC/", at)) >= 0:
        end = raw.index(b"\r\n\r\n", at)
        headers = _headers(raw[at:end])
        begin = end + 4
        at = begin + int(headers["content-length"])
        if at > len(raw):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield _record(headers, raw[begin:at])


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _record(headers: dict[str, str], block: bytes) -> dict:
    kind, payload = headers.get("warc-type"), block
    digest, size = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(head)
        headers = headers | {f"http:{k}": v for k, v in http.items()}
        size = int(http.get("content-length", 0)) if kind == "revisit" else len(payload)
    if kind == "response":
        found = base32_sha1(payload)
        if digest not in (None, found):
            raise ValueError(f"record {headers.get('warc-record-id')} does not match its payload digest")
        digest = found
    return {
        "record_id": headers.get("warc-record-id"),
        "type": kind,
        "concurrent_to": headers.get("warc-concurrent-to"),
        "refers_to": headers.get("warc-refers-to"),
        "uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_digest": digest,
        "payload_bytes": size,
        "headers": list(headers.items()),
        "payload": None if kind == "revisit" else payload,
    }


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit with nested ``request`` and ``metadata``.

    Request and metadata records are joined through the record that they name
    as concurrent.  A capture without one of them has a null there; of several,
    the one with the smallest record id is taken.
    """
    part = lambda kind: (
        records.where(f"type = '{kind}' and concurrent_to is not null")
        .groupBy(F.col("concurrent_to").alias("record_id"))
        .agg(F.min(F.struct("record_id", "payload_bytes", "date", F.decode("payload", "utf-8").alias("text"))).alias(kind))
    )
    captures = records.where("type in ('response', 'revisit')").drop("concurrent_to")
    return captures.join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left")


def captures(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """The assembled captures of the archives under ``folder``, with ``capture_id``."""
    name = F.regexp_extract("record_id", r"^<urn:capture:(.*)>$", 1)
    first = F.regexp_extract("refers_to", r"^<urn:capture:(.*)>$", 1)
    rows = assemble(read_records(spark, folder, payloads))
    return rows.withColumns({"capture_id": name, "first_capture": first})
