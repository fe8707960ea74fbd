"""Converting legacy ARC archives to WARC, and reading WARC archives.

An ARC file starts with a version block that names the fields of all header lines after it: five in
version 1, ten in version 2.  Each header line ends with the length of the content that follows.  The
converter reads them by those declared lengths and gives every record what WARC asks for: an
identifier, a timestamp, a type and a payload digest.  Of captures with equal payloads, one stays a
``response`` and the others become ``revisit`` records without a payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farelens.llm.shared import stored

RECORDS_PER_FILE = 2000
BYTES_PER_BATCH = 1 << 23
ARC_FIELDS = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]

ARC_SCHEMA = ("record_id string, target_uri string, ip string, date string, content_type string, http_head binary, "
              "payload binary, payload_bytes long, payload_digest string")
WARC_SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, refers_to_uri string, "
               "http_head binary, payload binary, payload_bytes long, payload_digest string")


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response with its blank line, and the payload; other content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, blank, payload = content.partition(b"\r\n\r\n")
    return head + blank, payload


def _exactly(file: io.BufferedIOBase, length: int) -> bytes:
    content = file.read(length)
    if len(content) < length:
        raise ValueError(f"archive ends {length - len(content)} bytes before its last record does")
    return content


def arc_records(file: io.BufferedIOBase, name: str) -> Iterator[tuple]:
    """The captures of one ARC file, in the columns of ``ARC_SCHEMA``."""
    fields, number = ARC_FIELDS, 0
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc://"):  # always has the five fields of version 1
            values = line.decode().split()
            fields = _exactly(file, int(values[-1])).decode().splitlines()[1].split()
            continue
        header = dict(zip(fields, values, strict=True))
        head, payload = _split_http(_exactly(file, int(header["Archive-length"])))
        number += 1
        date = header["Archive-date"].ljust(14, "0")
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}", header["URL"], header["IP-address"],
               f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
               header["Content-type"], head, payload, len(payload), payload_digest(payload))


def warc_records(file: io.BufferedIOBase, name: str) -> Iterator[tuple]:
    """The records of one WARC file, in the columns of ``WARC_SCHEMA``."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: expected a WARC record, found {line[:40]!r}")
        header = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode().partition(":")
            header[key.lower()] = value.strip()
        head, payload = _split_http(_exactly(file, int(header["content-length"])))
        kind = header["warc-type"]
        size, digest = ((int(header["warc-payload-length"]), header["warc-payload-digest"].removeprefix("sha1:"))
                        if kind == "revisit" else (len(payload), payload_digest(payload)))
        yield (kind, header["warc-record-id"].strip("<>"), header.get("warc-target-uri"), header["warc-date"],
               header.get("warc-refers-to", "").strip("<>") or None, header.get("warc-refers-to-target-uri"),
               head, payload, size, digest)


def _read(spark: SparkSession, path: str, records: Callable, schema: str, payloads: bool) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    body = names.index("payload")
    kinds = [{"long": pa.int64(), "binary": pa.binary()}.get(field.split()[1], pa.string()) for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                file = io.BytesIO(content.as_buffer())
                if content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b":
                    file = gzip.GzipFile(fileobj=file)
                for row in records(file, name.as_py().rpartition("/")[2]):
                    rows.append(row if payloads else (*row[:body], None, *row[body + 1 :]))
                    size += len(row[body]) if payloads else 500
                    if size > BYTES_PER_BATCH:
                        yield pack()
                        rows, size = [], 0
        if rows:
            yield pack()

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The captures in all ARC files below ``path``, plain or gzipped, in the columns of ``ARC_SCHEMA``.

    An archive without captures gives no rows.  A file that ends within a record is an error.
    """
    return _read(spark, path, arc_records, ARC_SCHEMA, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records in all WARC files below ``path``, plain or gzipped, in the columns of ``WARC_SCHEMA``.

    Size and digest are those of the full payload, also for revisits.
    """
    return _read(spark, path, warc_records, WARC_SCHEMA, payloads)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, prefer: Column, revisit_bytes: int = 0) -> None:
    """Write the captures in all ARC files below ``arc_path`` as gzipped WARC files to the new folder ``warc_path``.

    Of captures with equal payloads of at least ``revisit_bytes`` bytes, the one with the highest ``prefer``
    (an expression on the columns of ``ARC_SCHEMA``; then the highest record id) keeps its payload.  The
    others become revisits that refer to it.
    """
    same = (read_arc(spark, arc_path, payloads=False).where(F.col("payload_bytes") >= revisit_bytes)
            .groupBy("payload_digest")
            .agg(F.count("*").alias("copies"), F.max(F.struct(prefer.alias("rank"), "record_id", "target_uri")).alias("first"))
            .where("copies > 1").select("payload_digest", "first.record_id", "first.target_uri"))
    same = stored(same, "equal-payloads").withColumnsRenamed({"record_id": "first_id", "target_uri": "first_uri"})
    records = read_arc(spark, arc_path).join(same, "payload_digest", "left")

    revisit = (F.col("first_id") != F.col("record_id")) & (F.col("payload_bytes") >= revisit_bytes)
    revisit = F.coalesce(revisit, F.lit(False))
    http = F.octet_length("http_head") > 0
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    content = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("target_uri")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<"), "first_id", F.lit(">"))),
            line("WARC-Refers-To-Target-URI", F.col("first_uri")))).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(content).cast("string")), F.lit("\r\n"), content.cast("string"))
    # a record ends with two line breaks, which are what the text writer puts after each row
    (records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(warc_path))
