"""Reading ARC files, the web-archive format that WARC replaced.

An ARC file opens with a record about itself whose second line names the version; the
version decides which fields each later record's one header line has. The last field is
the length of the record's content, which may hold anything, header lines included.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Header fields by version, as version blocks declare them.
FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
          "Filename", "Archive-length"],
}

SCHEMA = "file string, offset long, url string, ip string, captured timestamp, mime string, content binary"


class ArcRecord(NamedTuple):
    offset: int
    url: str
    ip: str
    captured: datetime
    mime: str
    content: bytes


def arc_records(stream: io.BufferedIOBase) -> Iterator[ArcRecord]:
    """The captures of one ARC file, without its record about itself. Offsets count
    uncompressed bytes. Raises ValueError where a header or a length does not hold."""
    fields, at = FIELDS["1"], 0
    while line := stream.readline():
        start, at = at, at + len(line)
        if not line.strip():  # records are set apart by empty lines
            continue
        # Addresses with blanks in them are met in old files; all other fields have none.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        about_file = line.startswith(b"filedesc://")
        if about_file:
            values = line.decode().split()
        if len(values) < 5 or not values[-1].isdigit():
            raise ValueError(f"no ARC header at byte {start}: {line[:80]!r}")
        content = stream.read(int(values[-1]))
        at += len(content)
        if len(content) < int(values[-1]):
            raise ValueError(f"the record at byte {start} is cut off")
        if about_file:
            fields = FIELDS[content.split(maxsplit=1)[0].decode()]
            continue
        named = dict(zip(fields, values, strict=True))
        captured = datetime.strptime(named["Archive-date"].ljust(14, "0"), "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
        yield ArcRecord(start, named["URL"], named["IP-address"], captured, named["Content-type"], content)


def unpacked(data: bytes) -> io.BufferedIOBase:
    """A stream over a file's bytes, which may be gzipped as a whole or record by record."""
    raw = io.BytesIO(data)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if data[:2] == b"\x1f\x8b" else raw


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the ARC files in a folder; one task reads a file at a time."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for part in in_parts(arc_records(unpacked(data))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file] * len(part), pa.string()), pa.array([r.offset for r in part], pa.int64()),
                         *(pa.array([getattr(r, f) for r in part], pa.string()) for f in ("url", "ip")),
                         pa.array([r.captured for r in part], pa.timestamp("us", tz="UTC")),
                         pa.array([r.mime for r in part], pa.string()),
                         pa.array([r.content for r in part], pa.binary())],
                        ["file", "offset", "url", "ip", "captured", "mime", "content"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, SCHEMA)


def in_parts(records: Iterator, most_bytes: int = 4 << 20) -> Iterator[list]:
    """Records in lists of some megabytes of content, so that a large file never stands in memory twice."""
    part, held = [], 0
    for record in records:
        part.append(record)
        held += len(record.content) + 500
        if held >= most_bytes:
            yield part
            part, held = [], 0
    if part:
        yield part
