"""Executor-side file access through PyArrow, for operations that Spark's readers and writers do not support.

Spark's readers cannot read arbitrary byte ranges, and they skip empty files. PyArrow supports local paths, HDFS, S3,
Google Cloud Storage and Azure, and takes its credentials from the executor's environment. This module is pickled by
value and shipped with each task, so it imports nothing from the rest of the library.
"""

from __future__ import annotations

import gzip
import re
import shutil
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "changed_at": pa.timestamp("us", "UTC"),
    }
)
DECOMPRESSED_SCHEMA = pa.schema(
    {"file_path": pa.string(), "stored_path": pa.string(), "stored_bytes": pa.int64()}
)

_QUALIFIED_PATH_PATTERN = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 16 * 2**20

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the file system for ``path`` and the path within it. ``path`` must have a scheme and be unescaped."""
    scheme, authority, uri_path = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups("")
    if (root_uri := f"{scheme}://{authority}/") not in _filesystem_cache:
        _filesystem_cache[root_uri] = FileSystem.from_uri(root_uri)
    fs, prefix = _filesystem_cache[root_uri]
    return fs, prefix.rstrip("/") + uri_path


def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``ENTRIES_SCHEMA`` batches listing each ``file_path``: a directory's children, or the file itself."""

    def build_entry(path: str, info: FileInfo) -> dict:
        return dict(
            zip(
                ENTRIES_SCHEMA.names,
                (path, not info.is_file, info.size, info.mtime),
                strict=True,
            )
        )

    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        fs, fs_path = resolve_filesystem(path)
        if (info := fs.get_file_info(fs_path)).type == FileType.Directory:
            listing = [
                (f"{path}/{child.base_name}", child)
                for child in fs.get_file_info(FileSelector(fs_path))
            ]
        else:
            listing = [(path, info)]
        entries = (
            build_entry(path, info)
            for path, info in listing
            if info.type in (FileType.File, FileType.Directory)
        )
        for chunk in batched(entries, _BATCH_ENTRIES):
            yield pa.RecordBatch.from_pylist(list(chunk), ENTRIES_SCHEMA)


def decompress_files(
    output_dir: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decompress each gzipped ``file_path`` into ``output_dir``, yielding one ``DECOMPRESSED_SCHEMA`` row per file.

    Corrupt files get a null size. Each attempt writes to a unique path, so failed or duplicate task attempts are safe.
    """
    for file_path in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        stored_path = f"{output_dir}/{uuid.uuid4().hex}"
        (src_fs, src_path), (dst_fs, dst_path) = resolve_filesystem(
            file_path
        ), resolve_filesystem(stored_path)
        with src_fs.open_input_stream(src_path, None) as src, dst_fs.open_output_stream(
            dst_path, None
        ) as dst:
            try:
                shutil.copyfileobj(gzip.GzipFile(fileobj=src, mode="rb"), dst)
                size = dst.tell()
            except (gzip.BadGzipFile, EOFError, zlib.error):
                size = None
        yield pa.record_batch([[file_path], [stored_path], [size]], DECOMPRESSED_SCHEMA)


def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a ``content`` column with the bytes of ``stored_path`` in the range ``[start, stop)``."""
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, byte_range in enumerate(
            batch.select(["stored_path", "start", "stop"]).to_pylist(), 1
        ):
            contents.append(read_range(**byte_range))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                yield batch[rows_read - len(contents) : rows_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def read_range(stored_path: str, start: int, stop: int) -> bytes:
    fs, fs_path = resolve_filesystem(stored_path)
    with fs.open_input_file(fs_path) as file:
        content = file.read_at(stop - start, start)
    if len(content) < stop - start:
        raise OSError(f"{stored_path} has shrunk since it was listed.")
    return content
