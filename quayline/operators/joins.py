"""Skew-aware joins that broadcast an input only if its measured size is small, and salt hot keys otherwise."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from quayline.functions.columns import ColumnOrName, all_of, any_of, as_column, quoted
from quayline.runtime.workspace import materialize_with_metrics

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SHARD = 250_000

# A hot key must account for more than 1 / _MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 500_000
# Fixed size of a field in a row, allowing for padding and the null bit.
_FIELD_BYTES = 16
# Upper bound on a nested value's in-memory size per byte of its string representation.
_BYTES_PER_PRINTED_BYTE = 8
_UNHASHABLE = re.compile(r"\b(map<|variant(?![\w:]))")


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for an upper bound on the DataFrame's in-memory size."""
    row_bytes = F.lit(_FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(quoted(field.name)))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            as_string = F.col(quoted(field.name)).cast("string")
            row_bytes += (
                F.zeroifnull(F.octet_length(as_string)).cast("bigint")
                * _BYTES_PER_PRINTED_BYTE
            )
    return F.zeroifnull(F.sum(row_bytes))


def fits_broadcast(size_bytes: int) -> bool:
    return size_bytes <= BROADCAST_BYTES


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, and a sort-merge join hint otherwise."""
    return df.hint("broadcast" if fits_broadcast(size_bytes) else "merge")


def null_safe_join_condition(
    left_alias: str, right_alias: str, columns: Sequence[str]
) -> Column:
    """Build a null-safe equality condition for joining two aliased DataFrames."""
    return all_of(
        F.equal_null(f"{left_alias}.{quoted(name)}", f"{right_alias}.{quoted(name)}")
        for name in columns
    )


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``other`` on the given columns, treating nulls as equal."""
    return df.alias("fresh").join(
        other.alias("known"),
        null_safe_join_condition("fresh", "known", columns),
        "left_anti",
    )


def get_shard_count(rows: ColumnOrName) -> Column:
    """Return the number of shards for a key with the given row count."""
    return F.greatest(F.ceil(as_column(rows) / ROWS_PER_SHARD), F.lit(1))


def explode_shards(shard_count: ColumnOrName) -> Column:
    """Return an explode expression that replicates a row once per shard and yields the shard index."""
    return F.explode(F.sequence(F.lit(0), as_column(shard_count) - 1))


def find_hot_keys(df: DataFrame, key: str, max_keys: int = 1_000) -> list:
    """Return the non-null keys whose row count exceeds both ``ROWS_PER_SHARD`` and ``1 / max_keys`` of all rows."""
    counts, metrics = materialize_with_metrics(
        df.groupBy(key).count(), rows=F.zeroifnull(F.sum("count"))
    )
    hot_keys = counts.filter(
        F.isnotnull(key)
        & (F.col("count") > max(ROWS_PER_SHARD, metrics["rows"] / max_keys))
    )
    return [value for value, _ in hot_keys.collect()]


class GroupSummary:
    """Per-key aggregates, materialized with size metrics so that they can be joined back to groups of any size.

    Replaces an aggregate over ``Window.partitionBy(keys)``, which sends all rows of a key to a single task.
    ``size`` names the column holding the number of rows each key will be joined to. ``metrics`` are additional
    aggregates over the summary, computed in the same pass and stored in ``measured``.

    A hot key is salted only if it is present in the summary. To shrink a summary, pass a ``needed`` predicate
    instead of filtering it beforehand: keys that fail the predicate are dropped unless they are hot.
    """

    def __init__(
        self,
        summary: DataFrame,
        keys: Sequence[str],
        size: str,
        needed: Column | None = None,
        **metrics: Column,
    ):
        self.keys = list(keys)
        self.size = size
        if needed is not None:
            summary = summary.filter(needed | (F.col(size) > ROWS_PER_SHARD))
        self.frame, self.measured = materialize_with_metrics(
            summary,
            size_bytes=estimate_size_bytes(summary),
            all_rows=F.zeroifnull(F.sum(size)),
            **metrics,
        )

    def joined_to(
        self, df: DataFrame, how: Literal["left", "inner"] = "left"
    ) -> DataFrame:
        """Join each row of ``df`` to its group's summary. Null keys never match.

        A small summary is broadcast. Otherwise each hot key is salted into shards of about ``ROWS_PER_SHARD`` rows,
        and its summary row is replicated to each shard.
        """
        if fits_broadcast(self.measured["size_bytes"]):
            return df.join(F.broadcast(self.frame), self.keys, how)

        # The partition ID spreads exact duplicates across shards. Unlike a random salt, it is stable on task retries.
        hashable_columns = (
            quoted(name) for name, dtype in df.dtypes if not _UNHASHABLE.search(dtype)
        )
        salted = df.withColumn(
            "_lot", F.xxhash64(F.spark_partition_id(), *hashable_columns)
        )
        has_null_key = any_of(F.isnull(quoted(key)) for key in self.keys)
        rows = self._with_shard(
            salted,
            F.when(has_null_key, F.col("_lot")).otherwise(F.pmod("_lot", "_shards")),
        )
        summaries = self._with_shard(self.frame, explode_shards("_shards"))
        return (
            rows.drop("_lot")
            .join(summaries.hint("merge"), [*self.keys, "_shard"], how)
            .drop("_shard")
        )

    def _with_shard(self, df: DataFrame, shard: Column) -> DataFrame:
        """Add ``_shard``. The ``shard`` expression may reference ``_shards``, the shard count of the row's key."""
        hot_threshold = max(ROWS_PER_SHARD, self.measured["all_rows"] / _MAX_HOT_KEYS)
        # Hot keys are stored as hashes to keep lookup rows fixed-width. A collision only salts an extra key.
        key_hash = F.xxhash64(*map(quoted, self.keys))
        hot_keys = self.frame.filter(F.col(self.size) > hot_threshold).groupBy(
            key_hash.alias("_key")
        )
        hot_keys = with_join_hint(
            hot_keys.agg(get_shard_count(F.max(self.size)).alias("_shards")),
            2 * _FIELD_BYTES * _MAX_HOT_KEYS,
        )
        with_shard_counts = (
            df.withColumn("_key", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna(1, "_shards")
        )
        return with_shard_counts.withColumn("_shard", shard).drop("_key", "_shards")
