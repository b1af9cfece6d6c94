"""Running NumPy and Arrow code in tasks, on slices of bounded size.

A text is never cut, so a task's memory is proportional to the slice or to the longest text, whichever is larger.
"""

from __future__ import annotations

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from quayline.functions.columns import ColumnOrName, as_column
from quayline.llm.arrays import to_list_array, chunk_by_size

SLICE_BYTES = 2**20

_BLOCK_VALUES = 2**14
_CORES_PER_LANE = 64

Accumulate = Callable[[np.ndarray, Iterator[pa.RecordBatch]], None]


def text_or_empty(text: ColumnOrName) -> Column:
    """A text as the operators see it: null is empty, and bytes that are not UTF-8 are U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def map_text_batches(
    compute: Callable[[pa.Array], pa.Array | Iterator[pa.Array]],
    returns: DataType | str,
    text: ColumnOrName,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column made by a function from many texts, none of them null, to as many values, whole or in parts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in chunk_by_size(pc.binary_length(texts).to_numpy(), slice_bytes):
                values = compute(texts[span])
                yield from values if isinstance(values, Iterator) else [values]
        release_memory()

    return F.arrow_udf(apply, returns)(text_or_empty(text))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size, as measured by their column ``text``."""
    for batch in batches:
        for span in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[span]
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks, and each would keep the most it ever used."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def collect_array_sum(
    df: DataFrame,
    accumulate: Accumulate,
    shape: tuple[int, ...],
    dtype: type[np.number] = np.float64,
) -> np.ndarray:
    """The array of ``summed_blocks``. The application receives one copy of it, however many tasks there are."""
    blocks = sum_array_blocks(df, accumulate, shape, dtype).toArrow()
    total = np.zeros(shape, dtype)
    for start, values in zip(
        blocks["start"].to_pylist(), blocks["values"], strict=True
    ):
        total.ravel()[start : start + _BLOCK_VALUES] = values.values.to_numpy()
    return total


def sum_array_blocks(
    df: DataFrame,
    accumulate: Accumulate,
    shape: tuple[int, ...],
    dtype: type[np.number],
) -> DataFrame:
    """Let every task add what it finds in its rows to an array of zeros, and sum these arrays across the cluster.

    A row has the ``values`` of the flat sum from ``start`` on. Blocks that no task has touched are left out. A large
    cluster first sums within lanes of tasks, which keeps every sum short.
    """
    lanes = math.ceil(df.sparkSession.sparkContext.defaultParallelism / _CORES_PER_LANE)
    schema = f"lane bigint, start bigint, values array<{from_arrow_type(pa.from_numpy_dtype(dtype)).simpleString()}>"

    def block(lane: int, start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "lane": [lane],
                "start": [start],
                "values": to_list_array(values, [len(values)]),
            }
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(shape, dtype)
        accumulate(found, batches)
        for start in range(0, found.size, _BLOCK_VALUES):
            if (values := found.ravel()[start : start + _BLOCK_VALUES]).any():
                yield block(TaskContext.get().partitionId() % lanes, start, values)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, start = 0, 0
        for batch in batches:
            start = batch["start"][0].as_py()
            values += (
                batch["values"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .sum(axis=0, dtype=dtype)
            )
        yield block(0, start, values)

    blocks = df.mapInArrow(cut, schema)
    if lanes > 1:
        blocks = blocks.groupBy("lane", "start").applyInArrow(add, schema)
    return blocks.groupBy("start").applyInArrow(add, schema).drop("lane")
