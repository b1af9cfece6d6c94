"""Compute the quote state transitions of CSV byte ranges inside Spark tasks.

Whether a line starts inside or outside quotes depends on all preceding lines, so each range is evaluated for both
initial states. This module is pickled by value and shipped to the executors with the task.
"""

from __future__ import annotations

import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from quayline.runtime.storage import DECOMPRESSED_SCHEMA, read_range

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE_STATE_TYPE = pa.struct({"first_record": pa.int64(), "ends_inside": pa.bool_()})
QUOTE_STATES_SCHEMA = pa.schema(
    [
        *DECOMPRESSED_SCHEMA,
        ("start", pa.int64()),
        ("outside", _QUOTE_STATE_TYPE),
        ("inside", _QUOTE_STATE_TYPE),
    ]
)

_get_range_fields = itemgetter("stored_path", "stored_bytes", "start", "stop")
_LOOK_AHEAD_BYTES = 2**16

# Patterns for lines that end inside an open quote, using the CSV dialect of ``functions.csv_text``.
_QUOTED_TEXT_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_TEXT_PATTERN = r'(?:[^",][^,]*)?'
_OPENS_QUOTE_PATTERN = rf'(?:(?:"{_QUOTED_TEXT_PATTERN}")?{_UNQUOTED_TEXT_PATTERN},)*"{_QUOTED_TEXT_PATTERN}'
_QUOTE_STAYS_OPEN_PATTERN = (
    rf'{_QUOTED_TEXT_PATTERN}(?:"{_UNQUOTED_TEXT_PATTERN},{_OPENS_QUOTE_PATTERN})?'
)


def range_effects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each ``DECOMPRESSED_SCHEMA`` row with ``start`` and ``stop`` offsets to a ``QUOTE_STATES_SCHEMA`` row.

    The result covers the lines that start in the range. For each initial state, it holds the offset of the first record
    that starts on one of those lines, if any, and whether the last line ends inside quotes.
    """
    for batch in batches:
        quote_states = [
            row | _compute_quote_states(*_read_lines(*_get_range_fields(row)))
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(quote_states, QUOTE_STATES_SCHEMA)


def _read_lines(
    file_path: str, size_bytes: int, start: int, stop: int
) -> tuple[int, pa.Array]:
    """Return the offset of the first line that starts in the range, and all such lines without LF or BOM."""
    content = (
        read_range(file_path, start - 1, stop)
        if start
        else b"\n" + read_range(file_path, 0, stop)
    )
    if not (content := content.partition(b"\n")[2]):
        return stop, pa.array([], pa.large_binary())
    chunks = [content]
    while not chunks[-1].endswith(b"\n") and stop < size_bytes:
        chunk, newline, _ = read_range(
            file_path, stop, min(stop + _LOOK_AHEAD_BYTES, size_bytes)
        ).partition(b"\n")
        chunks.append(chunk + newline)
        stop += len(chunks[-1])
    content = b"".join(chunks).removeprefix(b"" if start else BOM_UTF8)
    text = pa.array([content.removesuffix(b"\n")], pa.large_binary())
    return stop - len(content), pc.split_pattern(text, b"\n").flatten()


def _compute_quote_states(offset: int, lines: pa.Array) -> dict[str, dict]:
    opens_quote, stays_open = (
        pc.match_substring_regex(lines, rf"\A{pattern}\z").to_numpy(
            zero_copy_only=False
        )
        for pattern in (_OPENS_QUOTE_PATTERN, _QUOTE_STAYS_OPEN_PATTERN)
    )
    # A line preserves the state, toggles it, or resets it to a fixed value. Only toggles after the last reset matter.
    reset_indexes = np.flatnonzero(opens_quote == stays_open)
    is_toggled = (
        np.count_nonzero((opens_quote & ~stays_open)[reset_indexes.max(initial=0) :])
        % 2
        == 1
    )
    end_offsets = offset + np.cumsum(pc.binary_length(lines).to_numpy() + 1)

    def build_state(starts_inside: bool, first_record_offset: int | None) -> dict:
        base_state = (
            opens_quote[reset_indexes[-1]] if len(reset_indexes) else starts_inside
        )
        return {
            "first_record": first_record_offset,
            "ends_inside": base_state != is_toggled,
        }

    return {
        "outside": build_state(False, offset if len(lines) else None),
        "inside": build_state(
            True, next(iter(end_offsets[:-1][~stays_open[:-1]]), None)
        ),
    }
