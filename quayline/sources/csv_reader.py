"""Parallel, in-place reader for CSV files of any size with a header row, including multiline quoted fields.

Files are split into byte ranges. A first pass computes each range's quote state transition. Chaining these small
summaries gives the offset of the first record in every range, after which the ranges can be parsed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quayline.errors import SchemaError
from quayline.functions import csv_text
from quayline.functions.columns import quoted, string_array
from quayline.functions.values import TYPE_WIDENING_ORDER, parse_as, type_rank
from quayline.operators.cleaning import standardize_column_names
from quayline.operators.columns import compute_once
from quayline.operators.profiling import PREVIEW_ROWS
from quayline.runtime.workspace import materialize
from quayline.sources import csv_quotes, landed
from quayline.sources.csv_files import CsvReader
from quayline.sources.folders import MAX_CONTENT_BYTES, Folder

RANGE_BYTES = 2**20
CSV_SUFFIXES = (".csv", ".csv.gz")

_RANGE_COLUMNS = ("file_path", "stored_path", "start", "stop")


class CsvExports(CsvReader):
    """Reads ``Folder.exports``. Each file is fully validated once, on construction, by the rules for landed files."""

    def __init__(
        self, folder: Folder, exports: DataFrame, range_bytes: int = RANGE_BYTES
    ):
        self._folder = folder
        exports = folder.unpacked(exports)
        self._ranges = materialize(
            self._judged(_split_into_record_ranges(folder, exports, range_bytes))
        )
        has_records = F.col("records") > 0
        file_stats = self._ranges.groupBy("file_path").agg(
            F.bool_and("is_sound").alias("is_sound"),
            F.max("widest").alias("widest"),
            F.sum("records").alias("records"),
            F.min(F.when(has_records, F.struct("start", "first_record"))).alias("head"),
        )
        headers = F.transform(csv_text.fields("head.first_record"), csv_text.unquote)
        files = exports.join(file_stats, "file_path", "left").withColumn(
            "headers", headers
        )
        is_malformed = (
            F.isnull("stored_bytes")
            | ~F.col("is_sound")
            | (F.col("widest") > F.array_size("headers"))
        )
        files = landed.with_status(
            files, F.when(is_malformed, "malformed").when(F.isnull("head"), "empty")
        )
        files = files.withColumn(
            "record_count", F.when(landed.is_readable(), F.col("records") - 1)
        )
        self._files = materialize(
            files.select(
                *landed.VALIDATION_COLUMNS, F.col("head.start").alias("header_start")
            )
        )

    def verdicts(self) -> DataFrame:
        return self._files.drop("header_start").withColumn("file_format", F.lit("csv"))

    def preview(self, n: int = PREVIEW_ROWS) -> DataFrame:
        """Return the first ``n`` records of each readable file as text: ``record_no``, ``headers`` and ``cells``."""
        record_offset = F.sum("records").over(
            Window.partitionBy("file_path").orderBy("start")
        ) - F.col("records")
        first_ranges = self._ranges.select(
            *_RANGE_COLUMNS, record_offset.alias("before")
        ).where(F.col("before") <= n)
        blocks = self._read(
            first_ranges.join(self._files.where(landed.is_readable()), "file_path")
        )
        records = blocks.select(
            "*", F.posexplode(csv_text.records("block")).alias("place", "record")
        ).select(
            (F.col("before") + F.col("place")).cast("int").alias("record_no"),
            "headers",
            F.transform(csv_text.fields("record"), csv_text.unquote).alias("cells"),
        )
        return records.where(F.col("record_no").between(1, n)).orderBy("record_no")

    def _blocks(self, files: DataFrame) -> DataFrame:
        ranges = self._ranges.where(F.col("records") > 0).select(*_RANGE_COLUMNS)
        return self._read(ranges.join(files, "file_path")).withColumn(
            "has_headers", F.expr("start = header_start")
        )

    def _read(self, ranges: DataFrame) -> DataFrame:
        """Add a ``block`` column with each range's text, or null if it is not valid UTF-8."""
        text = csv_text.strip_leading_empty_lines(csv_text.decode_lines("content"))
        return compute_once(self._folder.read_ranges(ranges), "block", text).drop(
            "content"
        )

    def _judged(self, ranges: DataFrame) -> DataFrame:
        # Skip rereading files with an unterminated quote and records too large to fit in a single value.
        is_readable = ~F.col("stays_open") & (
            F.col("stop") - F.col("start") <= MAX_CONTENT_BYTES
        )
        stop = F.when(is_readable, F.col("stop")).otherwise(F.col("start"))
        ranges = ranges.withColumns({"is_whole": is_readable, "stop": stop})
        split_df = compute_once(self._read(ranges), "all", csv_text.records("block"))
        return split_df.select(
            *_RANGE_COLUMNS,
            (F.col("is_whole") & F.isnotnull("all")).alias("is_sound"),
            F.array_size("all").alias("records"),
            F.get("all", 0).alias("first_record"),
            F.array_max(
                F.transform("all", lambda record: F.size(csv_text.fields(record)))
            ).alias("widest"),
        )


def _split_into_record_ranges(
    folder: Folder, exports: DataFrame, range_bytes: int
) -> DataFrame:
    """Split files into record-aligned ``start``/``stop`` ranges. ``stays_open`` flags an unterminated quote at EOF."""
    size = F.col("stored_bytes")
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), size - 1, F.lit(range_bytes)))
    ranges = exports.where(size > 0).select(
        "file_path", "stored_path", size, start.alias("start")
    )
    ranges = folder.dealt_out(
        ranges.withColumn("stop", F.least(F.col("start") + range_bytes, size))
    )
    states = ranges.mapInArrow(
        csv_quotes.range_effects, from_arrow_schema(csv_quotes.QUOTE_STATES_SCHEMA)
    )

    # A range's end state is that of the last reset (same result from either initial state), plus any later toggles.
    window = Window.partitionBy("file_path").orderBy("start")
    from_outside = F.col("outside.ends_inside")
    from_inside = F.col("inside.ends_inside")
    states = states.withColumn(
        "flipped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    base_state = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("flipped")), True
    ).over(window)
    states = states.withColumn(
        "ends_inside", F.coalesce(base_state, F.lit(False)) != F.col("flipped")
    )

    resolved_state = F.when(
        F.lag("ends_inside").over(window), F.col("inside")
    ).otherwise(F.col("outside"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_starts = states.select(
        *("file_path", "stored_path", size),
        resolved_state["first_record"].alias("start"),
        F.last("ends_inside").over(unbounded_window).alias("stays_open"),
    )
    stop = F.coalesce(F.lead("start").over(window), size)
    return (
        record_starts.where(F.isnotnull("start"))
        .withColumn("stop", stop)
        .select(*_RANGE_COLUMNS, "stays_open")
    )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | StructType | None = None,
) -> DataFrame:
    """Read plain or gzipped files into one DataFrame, matching columns by standardized name. Null tokens become null.

    A ``schema`` selects and casts columns, which every file must have; unparseable values become null. Without one, all
    columns of all files are read, and each is inferred as ``bigint``, ``double`` or ``string`` to fit all its values.
    Empty files are skipped. A malformed file fails the read, whereas ``CsvExports`` would reject only that file.
    """
    folder = Folder(spark, paths)
    reader = CsvExports(folder, folder.exports(None, ""))
    validation_df = reader.verdicts().where(F.col("status") != "empty")
    if (
        invalid_file := validation_df.where(~landed.has_usable_headers())
        .orderBy("file_path")
        .first()
    ):
        if invalid_file.status != "malformed":
            standardize_column_names(invalid_file.headers)
        raise SchemaError(
            f"{invalid_file.file_path} is not UTF-8, ends inside quotes or has more fields than headers."
        )

    user_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = (
        _collect_column_names(validation_df)
        if user_schema is None
        else user_schema.names
    )
    if validation_df.isEmpty():
        raise SchemaError(f"There are no headers in {paths}.")
    missing_columns = validation_df.select(
        "file_path", F.array_except(string_array(names), "names").alias("names")
    )
    if user_schema is not None and (
        file := missing_columns.where(F.size("names") > 0).orderBy("file_path").first()
    ):
        raise SchemaError(
            f"The headers of {file.file_path} lack the columns {file.names}."
        )

    indexes = {f"field{i}": landed.place_of(name) for i, name in enumerate(names)}
    text_df = (
        reader.columns(landed.has_usable_headers(), indexes)
        .select(*indexes)
        .toDF(*names)
    )
    types = (
        _infer_types(text_df)
        if user_schema is None
        else [field.dataType.simpleString() for field in user_schema]
    )
    return text_df.select(
        [
            parse_as(quoted(name), dtype).alias(name)
            for name, dtype in zip(names, types, strict=True)
        ]
    )


def _collect_column_names(validation_df: DataFrame) -> list[str]:
    """Return the distinct standardized column names in order of first occurrence, by file path and position."""
    headers = validation_df.select(
        "file_path", F.posexplode("names").alias("place", "name")
    )
    first_occurrences = headers.groupBy("name").agg(
        F.min(F.struct("file_path", "place")).alias("first")
    )
    return [row.name for row in first_occurrences.orderBy("first").collect()]


def _infer_types(text_df: DataFrame) -> list[str]:
    """Infer the narrowest type that fits all values of each column. All-null columns remain strings."""
    ranks = text_df.select(
        [F.max(type_rank(quoted(name))) for name in text_df.columns]
    ).first()
    return [TYPE_WIDENING_ORDER[rank] if rank else "string" for rank in ranks]
