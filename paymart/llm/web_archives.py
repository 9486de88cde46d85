"""Web archives (WARC files) that store each page once.

A crawl fetches the same bytes again and again. WARC files have a record for that: a revisit
repeats the headers of a capture and names the response that holds its payload.

* ``write_archives`` digests every payload, finds equal ones by shuffling digests alone, keeps
  one response of each and writes all others as revisits, every record with fresh headers.
* ``read_archives`` reads records from archives, plain or gzipped, whoever wrote them.
* ``resolve_revisits`` joins revisits to the responses they name.

Records are written by Spark's text writer: its file commit leaves no half-written archive
when a task is lost, and any store that Spark reaches holds them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paymart.llm.tables import join_counted, stored
from paymart.plans.warehouse import new_version, warehouse_root

# Archives are read one file at a time, so files end after about so many bytes of payload.
FILE_BYTES = 32 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema(
    [("record_id", pa.string()), ("record_type", pa.string()), ("key", pa.string()), ("uri", pa.string())]
    + [("date", pa.string()), ("payload", pa.binary()), ("payload_digest", pa.string()), ("refers_to_id", pa.string())]
)


def payload_digest(payload: str | Column) -> Column:
    """SHA-1 in upper-case base32, as archives write it: five bytes make eight digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """One header line; none for a null. Line breaks and controls can't stand in a value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x1F\x7F]+", "%20"), F.lit("\r\n")), F.lit(""))


def captures(pages: DataFrame, key: str, uri: str, payload: str) -> DataFrame:
    """Stored captures with an id of their own: key, uri, payload (null is empty), payload_digest, n_bytes."""
    data = F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary"))
    own = pages.select(F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"), data.alias("payload"))
    digested = own.select("*", payload_digest("payload").alias("payload_digest"), F.octet_length("payload").cast("long").alias("n_bytes"))
    return stored(digested.withColumn("capture", F.monotonically_increasing_id()), "captures")


def write_archives(
    pages: DataFrame, key: str = "page_id", uri: str = "url", payload: str = "html", least_bytes: int = 0, run: str | None = None
) -> str:
    """Write one record for each row of ``pages`` and return the new folder of archives.

    Of rows with equal payloads of at least ``least_bytes``, the one with the largest key is a
    response and the others revisit it; if keys are equal too, one of them is the response.
    Null keys count as the smallest. A null payload is empty, a null uri has no header. ``run``
    names the records of this call, a new name by default. No rows give no archives.
    """
    run = run or new_version()
    found = captures(pages, key, uri, payload)
    latest = F.max(F.struct("key", "capture", "uri")).alias("latest")
    copies = (
        found.where(F.col("n_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.count("*").alias("n"), latest)
        .where("n > 1")
        .select("payload_digest", "n", F.col("latest.capture").alias("first"), F.col("latest.uri").alias("first_uri"))
    )
    copies = stored(copies, "copies")
    joined = join_counted(found, copies, ["payload_digest"], "n", F.col("capture"))
    revisit = F.coalesce((F.col("n_bytes") >= least_bytes) & (F.col("first") != F.col("capture")), F.lit(False))

    def name(capture: str) -> Column:
        return F.concat(F.lit(f"<urn:capture:{run}:"), F.col(capture).cast("string"), F.lit(">"))

    reply = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.col("n_bytes").cast("string")),
        F.lit("\r\n"),
    )
    body = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", name("capture")),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Profile", F.when(revisit, REVISIT)),
        _header("WARC-Refers-To", F.when(revisit, name("first"))),
        _header("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first_uri"))),
        _header("Capture-Key", F.col("key").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", (F.octet_length(reply) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(head.cast("binary"), reply.cast("binary"), body).cast("string")
    mean = found.agg(F.avg(F.col("n_bytes") + 600)).first()[0] or 1
    folder = f"{warehouse_root(pages.sparkSession)}/corpus/archives-{new_version()}"
    writer = joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n")
    writer.option("maxRecordsPerFile", max(1, int(FILE_BYTES / mean))).text(folder)
    return folder


def _plain(data: bytes) -> bytes:
    """The archive without its compression: gzipped ones have a member for each record or for all."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) if out else data


def parse_archive(data: bytes) -> Iterator[dict]:
    """The response, revisit and resource records of one archive.

    Lengths come from the headers. After something that is no record, reading goes on with the
    next line that begins one; a record that is cut short at the end of the file is left out.
    """
    data, at = _plain(data), 0
    start = re.compile(rb"^WARC/1\.\d\r?\n", re.MULTILINE)
    end = re.compile(rb"\r?\n\r?\n")
    while (begin := start.search(data, at)) and (gap := end.search(data, begin.end())):
        lines = data[begin.end() : gap.start()].decode("utf-8", "replace").splitlines()
        own = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = own.get("content-length", "")
        if not length.isdecimal():
            at = begin.end()
            continue
        at = gap.end() + int(length)
        if at > len(data):
            return
        if own.get("warc-type") not in ("response", "revisit", "resource"):
            continue
        block = data[gap.end() : at]
        if own.get("content-type", "").startswith("application/http"):
            reply = end.search(block)
            block = block[reply.end() :] if reply else b""
        revisit = own["warc-type"] == "revisit"
        digest = own.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else b32encode(hashlib.sha1(block).digest()).decode()
        yield {
            "record_id": own.get("warc-record-id"),
            "record_type": own["warc-type"],
            "key": own.get("capture-key"),
            "uri": own.get("warc-target-uri"),
            "date": own.get("warc-date"),
            "payload": None if revisit else block,
            "payload_digest": digest,
            "refers_to_id": own.get("warc-refers-to"),
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of a folder of archives, with the headers and payload that ``RECORDS`` lists.

    The digest of a payload is worked out anew; a revisit has no payload and states its digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in parse_archive(content.as_py()):
                    rows.append(record)
                    held += len(record["payload"] or b"")
                    if held >= 1 << 22 or len(rows) >= 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return files.mapInArrow(read, from_arrow_schema(RECORDS))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Headers of all captures with ``payload_bytes`` and ``refers_to``, the key of a revisit's response.

    Payloads stay behind: only their sizes meet the revisits. A revisit whose response is in
    none of the archives has null in both columns.
    """
    headers = stored(records.withColumn("n_bytes", F.octet_length("payload").cast("long")).drop("payload"), "headers")
    wanted = headers.where("record_type = 'revisit'").groupBy(F.col("refers_to_id").alias("record_id"))
    named = wanted.agg(F.count("*").alias("n")).join(headers.where("record_type != 'revisit'"), "record_id")
    named = named.select(
        F.col("record_id").alias("refers_to_id"), "n", F.col("key").alias("refers_to"), F.col("n_bytes").alias("original_bytes")
    )
    joined = join_counted(headers, stored(named, "originals"), ["refers_to_id"], "n", F.col("record_id"))
    return joined.withColumn("payload_bytes", F.coalesce("n_bytes", "original_bytes")).drop("n", "n_bytes", "original_bytes")
