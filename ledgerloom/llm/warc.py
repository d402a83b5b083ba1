"""Writing and reading WARC 1.0 files, and converting ARC captures to them.

Spark's own text writer makes the files: a record ends with two line ends, of which the
writer sets the last. A lost task is thus repeated without leaving half a file, on any
storage that Spark can write to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.arc import in_parts, unpacked

LINE_END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED_BYTES = 100

SCHEMA = ("type string, record_id string, url string, date string, payload_digest string, payload_bytes long, "
          "refers_to_url string, refers_to_date string, content binary")


class WarcRecord(NamedTuple):
    headers: dict[str, str]
    content: bytes


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header, its empty line included, and payload; content without a header is all payload."""
    if content.startswith(b"HTTP/"):
        for gap in (b"\r\n\r\n", b"\n\n"):
            head, found, payload = content.partition(gap)
            if found:
                return head + gap, payload
    return b"", content


def write_warc_from_arc(captures: DataFrame, path: str, least_shared_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Convert ARC ``captures`` (as ``read_arc`` gives them) to gzipped WARC files in a new folder.

    Each capture becomes a response, with an id that depends only on what was captured where and
    when, its time in WARC's form, and the SHA-256 of its payload. Captures with the payload of an
    earlier one (then, of a smaller URL) become revisits that name it and carry only their HTTP header,
    unless the payload is shorter than ``least_shared_bytes``. Captures that agree in payload, time and
    URL are one event recorded twice: each is a response if it is the first. Null content counts as empty.
    """
    captures = captures.mapInArrow(_digested, "url string, captured timestamp, content binary, digest string, size long")
    first = (captures.where(F.col("size") >= least_shared_bytes).groupBy("digest")
             .agg(F.min(F.struct("captured", "url")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "first"))
    (captures.join(first, "digest", "left")
     .select("url", F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), "content", "digest", "size",
             F.when(F.struct("captured", "url") != F.col("first"), F.struct(
                 F.col("first.url").alias("url"),
                 F.date_format("first.captured", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))).alias("original"))
     .mapInArrow(_records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", LINE_END).option("compression", "gzip").text(path))


def warc_record(url: str, date: str, content: bytes, digest: str, original: dict | None) -> bytes:
    """A response, or a revisit of ``original``, but for the last line end."""
    if original:
        head, payload = split_http(content)
        extra = [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To-Target-URI", original["url"]),
                 ("WARC-Refers-To-Date", original["date"]), ("X-Payload-Length", str(len(payload)))]
        content = head
    else:
        extra = []
    headers = [("WARC-Type", "revisit" if original else "response"),
               ("WARC-Record-ID", f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {url}').urn}>"),
               ("WARC-Target-URI", url), ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"), *extra,
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(content)))]
    lines = ["WARC/1.0", *(f"{k}: {v}" for k, v in headers), "", ""]
    return LINE_END.join(lines).encode() + content + LINE_END.encode()


def warc_records(stream) -> Iterator[WarcRecord]:
    """The records of one WARC file, by their declared lengths. Raises ValueError where one does not hold."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name] = value.strip()
        content = stream.read(int(headers["Content-Length"]))
        if len(content) < int(headers["Content-Length"]):
            raise ValueError(f"{headers.get('WARC-Record-ID')} is cut off")
        yield WarcRecord(headers, content)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder, digests and lengths taken from the payloads themselves
    where the record holds them."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                for part in in_parts(warc_records(unpacked(data))):
                    yield _as_batch([_as_row(r) for r in part])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, SCHEMA)


def _as_row(record: WarcRecord) -> tuple:
    h, payload = record.headers, split_http(record.content)[1]
    revisit = h["WARC-Type"] == "revisit"
    digest = h["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else sha256(payload).hexdigest()
    return (h["WARC-Type"], h["WARC-Record-ID"], h.get("WARC-Target-URI"), h["WARC-Date"], digest,
            int(h["X-Payload-Length"]) if revisit else len(payload), h.get("WARC-Refers-To-Target-URI"),
            h.get("WARC-Refers-To-Date"), record.content)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    kinds = {"payload_bytes": pa.int64(), "content": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(column, kinds.get(name, pa.string()))
                                       for name, column in zip(names, zip(*rows, strict=True), strict=True)], names)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = [c or b"" for c in batch.column("content").to_pylist()]
        payloads = [split_http(c)[1] for c in contents]
        yield pa.RecordBatch.from_arrays(
            [batch.column("url"), batch.column("captured"), pa.array(contents, pa.binary()),
             pa.array([sha256(p).hexdigest() for p in payloads], pa.string()),
             pa.array([len(p) for p in payloads], pa.int64())], ["url", "captured", "content", "digest", "size"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(n).to_pylist() for n in ("url", "date", "content", "digest", "original"))
        yield pa.RecordBatch.from_arrays([pa.array([warc_record(*r) for r in zip(*columns, strict=True)], pa.binary())],
                                         ["record"])
