"""Web archives: read legacy ARC files, convert their records to WARC, write and read WARC files.

An ARC file starts with a version block that names the layout of its header lines: version 1 has
five fields, version 2 ten. Each header line declares the length of the bytes after it. WARC
fields that ARC lacks are synthesised: record ids from the record's place, ISO dates, record types
and payload digests. Records whose payload repeats an earlier one become revisits of it.

A task holds one file's packed bytes and unpacks them record by record; writers here start a new file
after a set number of records. A record cut off by the end of its file keeps what is there and is
marked truncated. Damaged stretches are passed over and leave a row each, to be counted: it has
no url in ARC and no type in WARC. Empty files hold no records.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
_END = b"\r\n\r\n"
_BATCH_BYTES = 16 << 20

ARC_SCHEMA = "archive string, offset long, url string, ip string, date string, mime string, http_headers binary, payload binary, truncated boolean"
WARC_SCHEMA = (
    "archive string, record_id string, record_type string, date string, url string, refers_to string, "
    "digest string, payload_length long, http_headers binary, payload binary"
)


def _split_http(url: str, body: bytes) -> tuple[bytes, bytes]:
    """HTTP header block and payload; a body without a header block is all payload."""
    if url.startswith("http") and body.startswith(b"HTTP/"):
        head, found, payload = body.partition(_END)
        if found:
            return head + found, payload
    return b"", body


def _open(data: bytes | BinaryIO) -> BinaryIO:
    """A file's bytes as a stream, unpacked piece by piece when they are gzip."""
    if not isinstance(data, bytes):
        return data
    return gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def _length(value: bytes | str | None) -> int | None:
    return int(value) if value and value.isascii() and value.isdigit() else None


def _unless_broken(records: Callable[[BinaryIO], Iterator[tuple]], damaged: tuple) -> Callable[[bytes | BinaryIO], Iterator[tuple]]:
    """Also ends with the row ``damaged`` when a file cannot be unpacked any further."""

    def parse(data: bytes | BinaryIO) -> Iterator[tuple]:
        try:
            yield from records(_open(data))
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield damaged

    return parse


def _arc_records(stream: BinaryIO) -> Iterator[tuple]:
    version, skipped = b"1", None
    while True:
        at = stream.tell()
        raw = stream.readline()
        line = raw.rstrip(b"\r\n")
        names = _FIELDS[version]
        head = dict(zip(names, (x.decode("utf-8", "replace") for x in line.rsplit(b" ", len(names) - 1))))
        length = _length(line.rsplit(b" ", 1)[-1])
        known = length is not None and (line.startswith(b"filedesc:") or len(head) == len(names) and head["date"].isdigit())
        if skipped is not None and (known or not raw):
            yield skipped, None, None, None, None, b"", b"", True
            skipped = None
        if not raw:
            return
        if not line:
            continue
        if not known:
            skipped = at if skipped is None else skipped
            continue
        body = stream.read(length)
        if line.startswith(b"filedesc:"):
            named = body.split(b" ", 1)[0].strip()
            version = named if named in _FIELDS else version
            continue
        yield at, head["url"], head["ip"], head["date"], head["mime"], *_split_http(head["url"], body), len(body) < length


#: (offset, url, ip, date, mime, HTTP headers, payload, truncated) of every captured record. A stretch that is no record,
#: such as one without a valid length, gives one row without a url.
parse_arc = _unless_broken(_arc_records, (None, None, None, None, None, b"", b"", True))


def _warc_records(stream: BinaryIO) -> Iterator[tuple]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        length = _length(head.get("content-length"))
        if length is None:
            yield head.get("warc-record-id"), None, None, None, None, None, None, b"", b""
            continue
        url = head.get("warc-target-uri", "")
        http, payload = _split_http(url, stream.read(length))
        size = _length(head.get("warc-payload-length"))
        digest = head.get("warc-payload-digest", "").rpartition(":")[2]
        size = len(payload) if size is None else size
        yield head.get("warc-record-id"), head.get("warc-type"), head.get("warc-date"), url, head.get("warc-refers-to"), digest, size, http, payload


#: (id, type, date, url, refers to, digest, payload length, HTTP headers, payload) of every record. A record without a valid
#: length gives a row without a type; reading goes on at the next record.
parse_warc = _unless_broken(_warc_records, (None, None, None, None, None, None, None, b"", b""))


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                held, size = [], 0
                for record in parse(content.as_py()):
                    held.append((name, *record))
                    size += len(record[-1]) if isinstance(record[-1], bytes) else len(record[-2])
                    if size > _BATCH_BYTES:
                        yield _batch(held, names, types)
                        held, size = [], 0
                yield _batch(held, names, types)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(rows, schema)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files (plain or gzip) under ``path``: see :data:`ARC_SCHEMA`."""
    return _read(spark, path, parse_arc, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files (plain or gzip) under ``path``: see :data:`WARC_SCHEMA`."""
    return _read(spark, path, parse_warc, WARC_SCHEMA)


def convert_to_warc(records: DataFrame, order: str = "offset", min_revisit_bytes: int = 100) -> DataFrame:
    """WARC fields for ARC records, as added columns.

    Of the HTTP records whose payloads are equal and hold at least ``min_revisit_bytes`` bytes, the
    one lowest in ``order`` (then in archive and offset) is the response and the others revisit it.
    Smaller payloads are always responses; records of other protocols are resources. Damaged stretches
    are left out.
    """
    place = F.md5(F.concat_ws(" ", F.col("archive"), F.col("offset").cast("string")))
    uuid = F.regexp_replace(place, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    moment = F.try_to_timestamp(F.substring("date", 1, 14), F.lit("yyyyMMddHHmmss"))
    ready = records.where("url IS NOT NULL").withColumns(
        {
            "record_id": uuid,
            "warc_date": F.coalesce(F.date_format(moment, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z")),
            "digest": F.sha2("payload", 256),
            "payload_length": F.length("payload").cast("long"),
        }
    )
    repeats = F.col("url").startswith("http") & (F.col("payload_length") >= min_revisit_bytes)
    first = (
        ready.where(repeats)
        .groupBy("digest")
        .agg(F.min(F.struct(order, "archive", "offset", "record_id")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", F.col("first.record_id").alias("first_id"))
    )
    revisit = F.col("first_id").isNotNull() & repeats & (F.col("first_id") != F.col("record_id"))
    return (
        ready.join(first, "digest", "left")
        .withColumn("record_type", F.when(revisit, "revisit").when(F.col("url").startswith("http"), "response").otherwise("resource"))
        .withColumn("refers_to", F.when(revisit, F.col("first_id")))
        .drop("first_id")
    )


def write_warc(converted: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write converted records as gzip WARC files; revisits keep their HTTP headers only."""
    sends_payload = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    body = F.concat("http_headers", sends_payload)
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    text = lambda value: F.col(value).cast("string")
    is_http = F.col("record_type") != "resource"
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", text("record_type")),
        line("WARC-Record-ID", text("record_id")),
        line("WARC-Date", text("warc_date")),
        line("WARC-Target-URI", text("url")),
        line("WARC-IP-Address", F.when(F.col("ip").rlike(r"^[0-9a-fA-F.:]+$"), F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Payload-Length", text("payload_length")),
        line("WARC-Refers-To", text("refers_to")),
        line("WARC-Profile", F.when(F.col("refers_to").isNotNull(), "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        line("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        line("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        F.lit("Content-Length: "),
        F.length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    # Every record ends in two line breaks, so a text file with that separator is a WARC file.
    (
        converted.select(F.concat(header.cast("binary"), body).cast("string").alias("value"))
        .write.option("lineSep", _END.decode())
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )
