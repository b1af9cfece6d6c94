"""Skew-resistant operators over each key's time-ordered rows. None sends all rows of a key to a single task.

A window partitioned by user or session stalls when one shared account holds a large part of the data. These
operators partition windows by key and time slice instead. Context from other slices comes from a summary with one
row per slice or, for short time ranges, from replicating the rows near the slice boundary.

``order_by`` lists the sort columns, ascending with nulls first. The first must be a timestamp. ``slice_seconds``
overrides ``slice_width`` and does not affect the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayline.functions.columns import ColumnOrName, all_of, quoted
from quayline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    is_within_seconds,
    time_bucket,
)
from quayline.operators.joins import null_safe_join_condition
from quayline.runtime.session import estimate_source_bytes

Side = Literal["before", "after"]

# For each side of an as-of join: the aggregate that selects the nearest row, and its window's sort direction.
_NEAREST_AGGREGATE = {"before": F.max, "after": F.min}
_SORT_DIRECTION = {"before": F.asc, "after": F.desc}

# Tie-break order for equal timestamps: range start, then events, then range end.
_OPENS, _EVENT, _CLOSES = range(3)

_MIN_SLICE_SECONDS = 10
# Kept low because rows of keys and timestamps are many times larger in a sort than on disk.
_SOURCE_BYTES_PER_SORT = 4 * 2**20


def _get_shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _estimate_sort_partitions(left: DataFrame, right: DataFrame) -> int:
    """Estimate how many shuffle partitions are needed to sort two DataFrames. Use all if a size is unknown.

    Without an explicit count, AQE coalesces partitions by compressed size until one task sorts millions of rows.
    """
    num_partitions = -(
        -(estimate_source_bytes(left) + estimate_source_bytes(right))
        // _SOURCE_BYTES_PER_SORT
    )
    return min(
        max(num_partitions, left.sparkSession.sparkContext.defaultParallelism),
        _get_shuffle_partitions(left),
    )


def slice_width(df: DataFrame) -> int:
    """Return the slice width in seconds that spreads a week of one key over all shuffle partitions, up to an hour.

    Spark sessions with few partitions get wide slices, which are cheap to summarize. Larger ones get narrow slices.
    """
    return min(
        max(7 * SECONDS_PER_DAY // _get_shuffle_partitions(df), _MIN_SLICE_SECONDS),
        SECONDS_PER_HOUR,
    )


def _sortable_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Pack all non-key columns into a struct that sorts by the ``order_by`` columns first."""
    other_columns = [
        quoted(name) for name in df.columns if name not in keys and name not in order_by
    ]
    return F.struct(*order_by, *other_columns)


def _slice_window(side: Side, keys: Sequence[str]) -> WindowSpec:
    """Return a window over a key's slices before or after the current one. Expects one row per slice."""
    return (
        Window.partitionBy(*keys)
        .orderBy(_SORT_DIRECTION[side]("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _explode_overlapping_slices(
    time: ColumnOrName, lookback: int, lookahead: int, width: int
) -> Column:
    """Explode into every slice overlapping the range from ``lookback`` seconds before to ``lookahead`` after."""
    seconds = F.unix_seconds(time)
    return F.explode(
        F.sequence(
            F.floor((seconds - lookback) / width),
            F.floor((seconds + lookahead) / width),
        )
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_seconds: int | None = None,
) -> DataFrame:
    """Add ``previous``: the key's preceding row as a struct, null for its first row."""
    slice_id = time_bucket(order_by[0], slice_seconds or slice_width(df))
    rows = df.select(
        *keys, slice_id.alias("_slice"), _sortable_row(df, keys, order_by).alias("_row")
    )
    sliced = rows.repartition(*keys, "_slice")

    within_slice = Window.partitionBy(*keys, "_slice").orderBy("_row")
    inner_rows = sliced.withColumn("previous", F.lag("_row").over(within_slice)).filter(
        "previous IS NOT NULL"
    )

    boundaries = sliced.groupBy(*keys, "_slice").agg(
        F.min("_row").alias("_row"), F.max("_row").alias("_last")
    )
    first_rows = boundaries.withColumn(
        "previous", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))
    )
    return inner_rows.unionByName(first_rows.drop("_last")).select(
        *keys, "_row.*", "previous"
    )


def with_recent_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    within_seconds: int,
    slice_seconds: int | None = None,
) -> DataFrame:
    """Add ``previous``: the preceding row if at most ``within_seconds`` older, else null. Uses a single shuffle."""
    time_column = order_by[0]
    width = max(slice_seconds or slice_width(df), 2 * within_seconds)
    within_slice = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        df.withColumn(
            "_slice", _explode_overlapping_slices(time_column, 0, within_seconds, width)
        )
        .withColumn(
            "previous", F.lag(_sortable_row(df, keys, order_by)).over(within_slice)
        )
        .filter(F.col("_slice") == time_bucket(time_column, width))
        .withColumn(
            "previous",
            F.when(
                is_within_seconds(
                    f"previous.{time_column}", time_column, within_seconds
                ),
                F.col("previous"),
            ),
        )
        .drop("_slice")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    min_rows: int,
) -> DataFrame:
    """Add a 1-based ``position`` and the ``previous`` and ``next`` rows, keeping keys with at least ``min_rows`` rows.

    ``slice_by`` is any expression that is non-decreasing along ``order_by``, so the first sort column can be any type.
    """
    sliced = df.select(
        *keys, slice_by.alias("_slice"), _sortable_row(df, keys, order_by).alias("_row")
    )
    slices = sliced.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"),
        F.min("_row").alias("_first"),
        F.max("_row").alias("_last"),
    )
    across_slices = Window.partitionBy(*keys).orderBy("_slice")
    boundaries = slices.select(
        *keys,
        "_slice",
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("_key_rows"),
        F.sum("_rows").over(_slice_window("before", keys)).alias("_rows_before"),
        F.lag("_last").over(across_slices).alias("_row_before"),
        F.lead("_first").over(across_slices).alias("_row_after"),
    ).filter(F.col("_key_rows") >= min_rows)

    joined = sliced.alias("own").join(
        boundaries.alias("border"),
        null_safe_join_condition("own", "border", [*keys, "_slice"]),
    )
    within_slice = Window.partitionBy(*keys, "_slice").orderBy("_row")
    return joined.select("own.*", "_rows_before", "_row_before", "_row_after").select(
        *keys,
        "_row.*",
        (F.zeroifnull("_rows_before") + F.row_number().over(within_slice)).alias(
            "position"
        ),
        F.coalesce(F.lag("_row").over(within_slice), "_row_before").alias("previous"),
        F.coalesce(F.lead("_row").over(within_slice), "_row_after").alias("next"),
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
    sides: Sequence[Side] = ("before",),
    within_seconds: int | None = None,
    slice_seconds: int | None = None,
) -> DataFrame:
    """Join each left row to the nearest right row with the same key, added as a struct or null if there is no match.

    ``before`` is the last right row at or before the left row, and ``after`` the first at or after it. Ties between
    right rows are broken by their remaining columns. Null keys and timestamps never match. The inputs are unioned
    and sorted, so the cost does not depend on the number of candidate pairs.
    """
    left_time = left_order[0]
    right_time = right_order[0]
    width = slice_seconds or slice_width(left)
    num_partitions = _estimate_sort_partitions(left, right)

    def can_match(time_column: str) -> Column:
        return all_of(map(F.isnotnull, [*keys, time_column]))

    # Salt the rows that cannot match, so that null keys do not all end up in one partition.
    salt = F.xxhash64(*map(quoted, left.columns))
    left_slice = F.when(can_match(left_time), time_bucket(left_time, width)).otherwise(
        salt
    )
    probes = left.withColumns({"_slice": left_slice, "_is_probe": F.lit(True)})

    match = _sortable_row(right, keys, right_order).alias("_match")
    candidates = right.filter(can_match(right_time)).select(*keys, match)
    if within_seconds is not None and within_seconds <= width:
        lookback, lookahead = (
            within_seconds if side in sides else 0 for side in ("after", "before")
        )
        candidates = candidates.withColumn(
            "_slice",
            _explode_overlapping_slices(
                f"_match.{right_time}", lookback, lookahead, width
            ),
        )
    else:
        candidates = candidates.withColumn(
            "_slice", time_bucket(f"_match.{right_time}", width)
        )
        candidates = candidates.unionByName(
            _nearest_outside_slices(probes, candidates, keys, sides, num_partitions)
        )

    # Expose the candidates' sort columns under the left side's names, so that they sort together with the probes.
    sort_columns = {
        left_name: F.col(f"_match.{right_name}")
        for left_name, right_name in zip(left_order, right_order, strict=True)
    }
    rows = probes.unionByName(
        candidates.withColumns(sort_columns), allowMissingColumns=True
    )
    rows = rows.repartition(num_partitions, *keys, "_slice")

    def find_nearest(side: Side) -> Column:
        within_slice = Window.partitionBy(*keys, "_slice").orderBy(
            *map(_SORT_DIRECTION[side], left_order)
        )
        return _NEAREST_AGGREGATE[side]("_match").over(within_slice)

    def apply_tolerance(side: Side) -> Column:
        distance = F.abs(
            F.unix_micros(f"{side}.{right_time}") - F.unix_micros(left_time)
        )
        in_tolerance = (
            distance.isNotNull()
            if within_seconds is None
            else distance <= within_seconds * MICROS_PER_SECOND
        )
        return F.when(in_tolerance, F.col(side)).alias(side)

    joined = rows.withColumns({side: find_nearest(side) for side in sides}).filter(
        "_is_probe"
    )
    return joined.select(*map(quoted, left.columns), *map(apply_tolerance, sides))


def _nearest_outside_slices(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    sides: Sequence[Side],
    num_partitions: int,
) -> DataFrame:
    """For each slice containing a probe row, return the nearest candidate outside it on each requested side."""
    rows = candidates.unionByName(
        probes.select(*keys, "_slice", "_is_probe"), allowMissingColumns=True
    )
    rows = rows.repartition(num_partitions, *keys, "_slice")
    slices = rows.groupBy(*keys, "_slice").agg(
        F.bool_or("_is_probe").alias("_has_probe"),
        *(_NEAREST_AGGREGATE[side]("_match").alias(side) for side in sides),
    )
    slices = slices.repartition(num_partitions, *keys) if keys else slices
    nearest = slices.withColumns(
        {
            side: _NEAREST_AGGREGATE[side](side).over(_slice_window(side, keys))
            for side in sides
        }
    )
    matches = nearest.filter("_has_probe").select(
        *keys, "_slice", F.explode(F.array(*sides)).alias("_match")
    )
    return matches.filter("_match IS NOT NULL")


def count_recent(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    within_seconds: int,
    slice_seconds: int | None = None,
) -> DataFrame:
    """For each left row, count the right rows with the same key in the preceding ``within_seconds``, bounds inclusive.

    Adds ``recent_count``, ``recent_first`` and ``recent_last``. Keys and timestamps must not be null, and left rows
    must be distinct. Taking the difference of a running count at the two range bounds avoids a range join.
    """
    width = slice_seconds or slice_width(left)
    is_start = F.col("_edge") == _OPENS
    is_end = F.col("_edge") == _CLOSES
    lookback_micros = F.when(is_start, within_seconds * MICROS_PER_SECOND).otherwise(0)
    bounds = left.withColumn("_edge", F.explode(F.lit([_OPENS, _CLOSES])))
    bounds = bounds.withColumn(
        "_at", F.timestamp_micros(F.unix_micros(left_time) - lookback_micros)
    )
    events = right.select(
        *keys,
        F.col(right_time).alias("_at"),
        F.lit(_EVENT).alias("_edge"),
        F.lit(1).alias("_rows"),
    )
    if within_seconds <= width:
        replicated = events.withColumn(
            "_slice", _explode_overlapping_slices("_at", 0, within_seconds, width)
        )
        rows = bounds.withColumn("_slice", time_bucket(left_time, width)).unionByName(
            replicated, allowMissingColumns=True
        )
    else:
        rows = bounds.unionByName(events, allowMissingColumns=True).withColumn(
            "_slice", time_bucket("_at", width)
        )
        rows = rows.unionByName(
            _events_outside_slices(rows, keys), allowMissingColumns=True
        )

    running_window = Window.partitionBy(*keys, "_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward = running_window.orderBy("_at", "_edge")
    backward = running_window.orderBy(F.desc("_at"), F.desc("_edge"))
    running_stats = rows.select(
        "*",
        F.zeroifnull(F.sum("_rows").over(forward)).alias("_seen"),
        F.max(_event_time()).over(forward).alias("_latest"),
        F.min(_event_time()).over(backward).alias("_coming"),
    )
    count = F.max("_seen") - F.min("_seen")
    ranges = running_stats.filter(is_start | is_end).groupBy(*map(quoted, left.columns))
    return ranges.agg(
        count.alias("recent_count"),
        F.when(count > 0, F.min("_coming")).alias("recent_first"),
        F.when(count > 0, F.max("_latest")).alias("recent_last"),
    )


def _event_time() -> Column:
    return F.when(F.col("_edge") == _EVENT, F.col("_at"))


def _events_outside_slices(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each slice containing a range bound, return the last event before the slice and the first event after it.

    The preceding event carries the cumulative count of the key's events before the slice.
    """
    slices = rows.groupBy(*keys, "_slice").agg(
        F.bool_or(F.col("_edge") != _EVENT).alias("_has_edge"),
        F.sum("_rows").alias("_rows"),
        F.min(_event_time()).alias("_first"),
        F.max(_event_time()).alias("_last"),
    )
    before = _slice_window("before", keys)
    after = _slice_window("after", keys)
    adjacent_events = F.array(
        F.struct(
            F.max("_last").over(before).alias("_at"),
            F.sum("_rows").over(before).alias("_rows"),
        ),
        F.struct(
            F.min("_first").over(after).alias("_at"),
            F.lit(1).cast("bigint").alias("_rows"),
        ),
    )
    bound_slices = slices.withColumn("_outside", adjacent_events).filter("_has_edge")
    return bound_slices.select(
        *keys, "_slice", F.lit(_EVENT).alias("_edge"), F.inline("_outside")
    ).filter("_at IS NOT NULL")


def assign_visit_ids(
    segments: DataFrame, gap_seconds: int, slice_seconds: int | None = None
) -> DataFrame:
    """Sessionize each user's activity segments into visits. Inactivity longer than ``gap_seconds`` ends a visit.

    A segment has ``user_id``, ``session_id``, ``first_click``, ``last_click`` and ``clicks``. It is a single click or
    a row from an earlier call. Segments are merged per slice and labelled with their visit's ``started_at`` and
    ``ended_at``. Slices are never wider than the gap, so visits can be detected from slices instead of clicks.
    """
    if gap_seconds < 1:
        raise ValueError(f"The gap must be a second or more, not {gap_seconds}")
    width = min(gap_seconds, slice_seconds or slice_width(segments))
    sliced = segments.withColumn("_slice", time_bucket("first_click", width))
    time_bounds = F.min("first_click").alias("first_click"), F.max("last_click").alias(
        "last_click"
    )
    merged = sliced.groupBy("user_id", "session_id", "_slice").agg(
        *time_bounds, F.sum("clicks").alias("clicks")
    )

    across_slices = Window.partitionBy("user_id").orderBy("_slice")
    is_same_visit = is_within_seconds(
        F.max("last_click").over(_slice_window("before", ["user_id"])),
        "first_click",
        gap_seconds,
    )
    visits = (
        sliced.groupBy("user_id", "_slice")
        .agg(*time_bounds)
        .withColumn(
            "_opens_at", F.when(is_same_visit, None).otherwise(F.col("first_click"))
        )
        .withColumn("started_at", F.max("_opens_at").over(across_slices))
        .withColumn(
            "ended_at",
            F.max("last_click").over(Window.partitionBy("user_id", "started_at")),
        )
        .select("user_id", "_slice", "started_at", "ended_at")
    )
    return merged.join(visits, ["user_id", "_slice"]).drop("_slice")
