"""Read gzipped WARC archives in byte ranges, so that a file can be split across tasks without an index.

Each task scans its range for the gzip magic bytes and accepts a candidate if it decompresses, with a valid checksum, to
records with valid headers. A task owns the records that start in its range and reads the last one to completion.

A payload can be a nested archive whose gzip members appear verbatim in a stored deflate block, but such a block is at
most 64 KiB. A task therefore only starts at a member from which valid members continue for longer than that, or to the
end of the file. The preceding task keeps reading until it reaches that same member.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import Any, Literal, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayline.operators.joins import GroupSummary

RECORDS_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, target_uri string, refers_to string, "
    "fields map<string, string>, http_header string, payload binary, error string"
)
MAX_MEMBER_BYTES = 2**30

_MIN_RANGE_BYTES, _MAX_RANGE_BYTES = 2**20, 2**27
_RANGES_PER_CORE = 4
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_STORED_BLOCK_BYTES = 2**16
_FEED_BYTES = 2**14
_WINDOW_BYTES = 2**21
_BATCH_BYTES = 2**22
_BLANK_LINE = b"\r\n\r\n"
_WARC_HEADER = re.compile(rb"WARC/\d+\.\d+\r\n(.*?)\r\n\r\n", re.DOTALL)
_HTTP_HEADER = re.compile(rb"(.*?)(?:\r?\n\r?\n|\Z)", re.DOTALL)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int | None = None,
    on_damage: Literal["raise", "report"] = "raise",
    max_member_bytes: int = MAX_MEMBER_BYTES,
) -> DataFrame:
    """Recursively read the ``.warc.gz`` files at ``path``, returning one ``RECORDS_SCHEMA`` row per record.

    ``offset`` is the start of the record's gzip member. ``fields`` holds all WARC headers by lowercase name, with
    repeated values comma-joined. HTTP messages are split into ``http_header`` and the raw ``payload``; any other content
    block becomes the payload in full. Empty files and directories produce no rows.

    Corrupt data, or a member that decompresses to more than ``max_member_bytes``, fails the job. In ``report`` mode each
    such span produces one ``error`` row instead, and all intact records are still read. By default, ranges are sized to
    keep all cores busy. The range size does not affect the result.
    """
    if on_damage not in ("raise", "report"):
        raise ValueError("on_damage must be 'raise' or 'report'.")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = reader.load(path).select(
        F.col("_metadata.file_path").alias("path"), "length"
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 1
    target_bytes = total_bytes // (
        spark.sparkContext.defaultParallelism * _RANGES_PER_CORE
    )
    task_bytes = min(max(target_bytes, _MIN_RANGE_BYTES), _MAX_RANGE_BYTES)
    range_bytes = range_bytes or task_bytes

    starts = F.sequence(
        F.lit(0).cast("bigint"),
        F.greatest(F.col("length") - 1, F.lit(0)),
        F.lit(range_bytes),
    )
    ranges = files.select("path", F.explode(starts).alias("start"))
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    read_partition = partial(
        _read_ranges,
        to_arrow_schema(schema),
        range_bytes,
        on_damage == "raise",
        max_member_bytes,
    )
    return ranges.repartition(
        math.ceil(total_bytes / max(task_bytes, range_bytes))
    ).mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``: a struct of the given columns from the response that holds each record's payload.

    A response resolves to itself. The value is null for revisits whose response is missing and for other record types.
    ``records`` is scanned twice, so materialize it first, and drop the payloads unless they are needed.
    """
    is_response = F.col("record_type") == "response"
    response_id = F.when(is_response, F.col("record_id")).when(
        F.col("record_type") == "revisit", F.col("refers_to")
    )
    keyed = records.drop("original").select(
        response_id.alias("holder"), F.struct("*").alias("record")
    )
    selected_fields = F.struct(*(F.col("record")[name].alias(name) for name in columns))
    response_fields = F.when(F.col("record.record_type") == "response", selected_fields)
    originals = keyed.groupBy("holder").agg(
        F.any_value(response_fields, True).alias("original"),
        F.count("holder").alias("uses"),
    )
    return (
        GroupSummary(originals, ["holder"], "uses")
        .joined_to(keyed)
        .select("record.*", "original")
    )


class _GzipMember(NamedTuple):
    end: int
    records: list[dict[str, Any]]


class _ArchiveReader:
    """A WARC file reader that buffers one window of bytes at a time."""

    def __init__(self, file: pa.NativeFile, max_member_bytes: int):
        self.file = file
        self.size = file.size()
        self.max_member_bytes = max_member_bytes
        self.window_start, self.window = 0, b""

    def records_of(self, start: int, stop: int) -> Iterator[dict[str, Any]]:
        """Yield the records owned by this byte range, plus an error record for each corrupt span."""
        offset = (
            0
            if start == 0
            else next(
                filter(self._is_boundary, self._candidates(start, stop)), self.size
            )
        )
        while offset < self.size and not (offset >= stop and self._is_boundary(offset)):
            if member := self._member_at(offset):
                yield from ({"offset": offset, **record} for record in member.records)
                offset = member.end
            else:
                resume_offset = next(
                    filter(self._member_at, self._candidates(offset + 1, self.size)),
                    self.size,
                )
                yield {
                    "offset": offset,
                    "error": f"{resume_offset - offset} bytes are no gzip member of WARC records",
                }
                offset = resume_offset

    def _read(self, offset: int) -> bytes:
        read_size = min(_FEED_BYTES, self.size - offset)
        if (
            not self.window_start
            <= offset
            <= self.window_start + len(self.window) - read_size
        ):
            self.window_start, self.window = offset, self.file.read_at(
                min(_WINDOW_BYTES, self.size - offset), offset
            )
        return self.window[
            offset - self.window_start : offset - self.window_start + read_size
        ]

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        """Yield each offset in the range where the gzip magic bytes start."""
        for offset in range(
            start, min(stop, self.size), _FEED_BYTES - len(_GZIP_MAGIC) + 1
        ):
            match_offsets = (
                offset + match.start()
                for match in re.finditer(_GZIP_MAGIC, self._read(offset))
            )
            yield from (candidate for candidate in match_offsets if candidate < stop)

    def _member_at(self, offset: int) -> _GzipMember | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            if offset >= self.size or not b"WARC/".startswith(content[:5]):
                return None
            compressed = self._read(offset)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if len(content) > self.max_member_bytes:
                return None
            offset += len(compressed) - len(decompressor.unused_data)
        records = _parse_records(bytes(content))
        return _GzipMember(offset, records) if records else None

    def _is_boundary(self, offset: int) -> bool:
        """Return whether a top-level gzip member starts at ``offset``, rather than one nested in a payload."""
        end = offset
        while end < min(offset + _STORED_BLOCK_BYTES, self.size):
            if not (member := self._member_at(end)):
                return False
            end = member.end
        return True


def _parse_records(content: bytes) -> list[dict[str, Any]] | None:
    """Parse a decompressed member into WARC records (usually one), or return None if it is malformed."""
    records, position = [], 0
    while position < len(content):
        if not (header := _WARC_HEADER.match(content, position)):
            return None
        fields = _parse_fields(header[1].decode(errors="replace"))
        if (
            not re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
            or "warc-type" not in fields
        ):
            return None
        start = header.end()
        stop = header.end() + int(fields["content-length"])
        if not content.startswith(_BLANK_LINE, stop):
            return None
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        http_match = _HTTP_HEADER.match(content, start, stop) if is_http else None
        records.append(
            {
                "record_type": fields["warc-type"],
                "record_id": fields.get("warc-record-id"),
                "target_uri": fields.get("warc-target-uri"),
                "refers_to": fields.get("warc-refers-to"),
                "fields": fields,
                "http_header": http_match[1].decode("latin-1") if http_match else None,
                "payload": content[http_match.end() if http_match else start : stop],
            }
        )
        position = stop + len(_BLANK_LINE)
    return records


def _parse_fields(header: str) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in _HEADER_CONTINUATION.sub(" ", header).split("\r\n"):
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_ranges(
    schema: pa.Schema,
    range_bytes: int,
    strict: bool,
    max_member_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
        filesystem, file_path = ArrowFileSystem.from_uri(path)
        with filesystem.open_input_file(file_path) as file:
            for record in _ArchiveReader(file, max_member_bytes).records_of(
                start, start + range_bytes
            ):
                if strict and "error" in record:
                    raise ValueError(
                        f"{path} is damaged at offset {record['offset']}: {record['error']}."
                    )
                rows.append({"path": path, **record})
                buffered_bytes += len(record.get("payload", b"")) + 2**10
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
