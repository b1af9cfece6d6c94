"""Write web pages as WARC 1.1 archives, with one gzip member per record and deduplicated payloads."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.errors import StorageError
from quayline.operators.joins import GroupSummary
from quayline.runtime.filesystem import FileSystem
from quayline.runtime.storage import resolve_filesystem
from quayline.runtime.workspace import materialize

MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Punctuation that is valid in a URI and must not be percent-encoded.
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each file's ``path`` and ``records``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among pages that share a payload of at least
    ``min_revisit_bytes``, the one with the lowest id (then URL) is written as a ``response`` and the rest as
    ``revisit`` records. Null ids sort last, and a null URL is written as ``about:blank``. Duplicate rows produce
    duplicate records. Other columns are ignored.

    The folder must be new or empty, on a file system that PyArrow can reach from every executor. Each task writes to a
    temporary file and renames it on completion, so failed or repeated attempts leave no partial or duplicate archive.
    """
    fs = FileSystem(pages.sparkSession, folder)
    if fs.children(folder):
        raise StorageError(f"{folder} is not empty.")

    page_id = F.col("page_id").cast("bigint")
    page = F.struct(
        page_id.isNull().alias("last"),
        page_id.alias("id"),
        F.make_valid_utf8("url").alias("url"),
    )
    payloads = pages.select(
        page.alias("page"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    # Small payloads get a null join key, so they are distributed evenly no matter how many are identical.
    payloads = payloads.withColumn(
        "key", F.when(F.octet_length("payload") >= min_revisit_bytes, F.unhex("digest"))
    )
    payload_groups = payloads.groupBy("key").agg(
        F.min("page").alias("original"), F.count("key").alias("copies")
    )
    originals = GroupSummary(
        payload_groups, ["key"], "copies", needed=F.col("copies") > 1
    )
    records = originals.joined_to(payloads).select(
        "page", "original", "payload", "digest"
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archive, fs.qualified(folder), date, compression_level
    )
    manifest = materialize(
        records.mapInArrow(write_partition, "path string, records bigint")
    )
    fs.write_bytes(f"{folder}/_SUCCESS", b"")
    return manifest


def _write_archive(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    filename = f"part-{TaskContext.get().partitionId():05}.warc.gz"
    temp_path = f"{path}/_{filename}.{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for batch in chain([first_batch], batches):
            for row in batch.to_struct_array():
                archive.write(
                    zlib.compress(
                        _serialize_record(date, **row.as_py()), level, _GZIP_WBITS
                    )
                )
            record_count += len(batch)
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "records": [record_count]})


def _serialize_record(
    date: str,
    page: dict[str, Any],
    original: dict[str, Any] | None,
    payload: bytes,
    digest: str,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original in (None, page):
        fields, block = {"WARC-Type": "response"}, block + payload
    else:
        fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(date, original, digest),
            "WARC-Refers-To-Target-URI": _get_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "WARC-Record-ID": _make_record_id(date, page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _make_record_id(date: str, page: dict[str, Any], digest: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['url'], page['id'], date, digest))).urn}>"


def _get_target_uri(page: dict[str, Any]) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION)
