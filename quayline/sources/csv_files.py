"""Readers for CSV files whose headers vary from file to file.

Spark's CSV source applies one schema by position to all files and cannot reject an entire file, so these readers
parse the raw bytes with built-in expressions. For files too large to fit in a single value, see ``csv_reader``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.datasets import COMBINED_FIELDS, EVENT_TIME, Dataset
from quayline.functions import csv_text
from quayline.functions.columns import string_array
from quayline.functions.values import (
    TYPE_WIDENING_ORDER,
    null_if_token,
    parse_as,
    type_rank,
)
from quayline.operators.columns import compute_once
from quayline.operators.joins import GroupSummary
from quayline.runtime.workspace import materialize
from quayline.sources import landed
from quayline.sources.landed import FILE_COLUMNS

# Profile labels for the types in ``TYPE_WIDENING_ORDER``.
_PROFILE_TYPES = ("empty", "integer", "float", "text")


class CsvReader(ABC):
    """Parses validated files, split into blocks of complete records, into columns, cells or a profile."""

    _files: DataFrame

    @abstractmethod
    def verdicts(self) -> DataFrame:
        """Return one validation result per file, as described in ``landed.LandedFiles``."""

    @abstractmethod
    def _blocks(self, files: DataFrame) -> DataFrame:
        """Explode rows of ``_files`` into one row per text ``block``, with a ``has_headers`` flag."""

    def warn_of_refused(self, root: str | None = None) -> None:
        landed.report_rejected_files(
            materialize(landed.get_rejected_files(self._files)), root
        )

    def records(self, dataset: Dataset) -> DataFrame:
        typed_columns = (
            parse_as(name, dtype).alias(name) for name, dtype in dataset.fields
        )
        return self.texts(dataset).select("file_path", "landed_on", *typed_columns)

    def texts(self, dataset: Dataset) -> DataFrame:
        """Return the records of the dataset's accepted files, with the source columns as strings."""
        return self.columns(
            landed.is_accepted(dataset),
            {name: landed.place_of(name) for name in dataset.columns},
        )

    def scan(self) -> DataFrame:
        """Return both datasets' records in one DataFrame, with typed numbers and the unparsed time in ``time_text``."""
        indexes = {
            name: landed.combined_field_index(name) for name, _ in COMBINED_FIELDS
        }
        typed_columns = (
            parse_as(name, dtype).alias(name)
            for name, dtype in COMBINED_FIELDS
            if name != EVENT_TIME
        )
        text_df = self.columns(landed.is_accepted(), indexes)
        return text_df.select(
            "file_path", "dataset", *typed_columns, F.col(EVENT_TIME).alias("time_text")
        )

    def columns(self, condition: Column, indexes: Mapping[str, Column]) -> DataFrame:
        """Return one row per record of the files matching ``condition``, with a string column per entry in ``indexes``.

        ``indexes`` maps each output column to a field index, as returned by ``landed.place_of``. Null tokens and
        missing fields become null.
        """
        records = self._split(
            self._files.filter(condition).withColumns(dict(indexes))
        ).filter("NOT is_header")
        text_df = records.withColumns(
            {name: csv_text.unquote(F.get("fields", name)) for name in indexes}
        )
        return text_df.select(
            *FILE_COLUMNS, *(null_if_token(name).alias(name) for name in indexes)
        )

    def aligned(self, condition: Column, layouts: GroupSummary) -> DataFrame:
        """Like ``columns``, but return a single ``values`` array aligned to the ``layout`` of the file's group."""
        files = layouts.joined_to(self._files.filter(condition), "inner")
        files = files.withColumn("places", F.transform("layout", landed.place_of)).drop(
            "layout"
        )
        records = self._split(files).filter("NOT is_header")
        return records.select(
            *FILE_COLUMNS, _get_fields_at(F.col("places")).alias("values")
        )

    def cells(
        self, condition: Column, expected_names: Column | None = None
    ) -> DataFrame:
        """Unpivot the files matching ``condition`` into one row per cell: ``place``, ``column_name``, ``value``.

        Each column also gets one null ``is_header`` cell, so it appears even if its file has no records. Columns in the
        ``expected_names`` array are always included, and those missing from a file are flagged ``is_lacking``.
        """
        column_names = (
            F.col("names")
            if expected_names is None
            else F.array_union("names", expected_names)
        )
        files = self._files.filter(condition).withColumns(
            {"listed": column_names, "width": F.size("names")}
        )
        cells = self._split(files).select(
            "*", F.posexplode("listed").alias("place", "column_name")
        )
        text_df = cells.withColumn(
            "value",
            F.when(~F.col("is_header"), csv_text.unquote(F.get("fields", "place"))),
        )
        return text_df.select(
            *FILE_COLUMNS,
            *("place", "column_name", "is_header"),
            (F.col("place") >= F.col("width")).alias("is_lacking"),
            null_if_token("value").alias("value"),
        )

    def profile(self) -> DataFrame:
        """Profile each column of each readable file: inferred type, null count, and the file's row counts.

        Numeric columns are compared by value, so duplicates are counted in a second pass, after type inference.
        """
        column_stats = self.cells(landed.is_readable()).groupBy("file_path", "place")
        column_stats = column_stats.agg(
            F.max(type_rank("value")).alias("rank"),
            F.count("value").alias("filled"),
            (F.count("*") - 1).alias("rows"),
        )
        file_stats = column_stats.groupBy("file_path").agg(
            F.sort_array(F.collect_list(F.struct("place", "rank", "filled"))).alias(
                "columns"
            ),
            F.max("rows").alias("row_count"),
            F.lit(1).alias("files"),
        )
        file_stats = GroupSummary(file_stats, ["file_path"], "files")

        values = F.zip_with(
            _get_fields_at(F.col("columns.place")), "columns.rank", _normalize_value
        )
        records = self._split(file_stats.joined_to(self._files, "inner")).filter(
            "NOT is_header"
        )
        distinct_counts = (
            records.select("file_path", values.alias("values"))
            .distinct()
            .groupBy("file_path")
            .count()
        )
        files = file_stats.joined_to(
            self._files.select("file_path", "headers"), "inner"
        ).join(distinct_counts, "file_path", "left")
        return files.select("*", F.inline("columns")).select(
            "file_path",
            (F.col("place") + 1).alias("position"),
            F.get("headers", "place").alias("header"),
            F.get(string_array(_PROFILE_TYPES), "rank").alias("data_type"),
            (F.col("row_count") - F.col("filled")).alias("null_count"),
            "row_count",
            (F.col("row_count") - F.zeroifnull("count")).alias("duplicate_count"),
        )

    def _split(self, files: DataFrame) -> DataFrame:
        """Split the files into one row per record, each with a ``fields`` array."""
        records = self._blocks(files).select(
            "*", F.posexplode(csv_text.records("block")).alias("record_no", "record")
        )
        is_header = F.expr("has_headers AND record_no = 0")
        return records.withColumns(
            {"is_header": is_header, "fields": csv_text.fields("record")}
        )


class CsvFiles(CsvReader):
    """Reads a table of landed CSV files. The blocks of a bulk export can be parsed in parallel."""

    def __init__(self, files: DataFrame):
        self._source = files
        self._files = _validate_and_split_files(files)

    def verdicts(self) -> DataFrame:
        full_block_records = (
            F.size("blocks").cast("bigint") - 1
        ) * csv_text.BLOCK_RECORDS
        count_with_header = full_block_records + F.size(
            csv_text.records(F.element_at("blocks", -1))
        )
        metadata = {
            "file_format": F.lit("csv"),
            "record_count": F.when(landed.is_readable(), count_with_header - 1),
        }
        return self._files.withColumns(metadata).drop("blocks")

    def _blocks(self, files: DataFrame) -> DataFrame:
        blocks = files.select(
            "*", F.posexplode("blocks").alias("block_no", "block")
        ).drop("blocks")
        blocks = landed.spread(blocks, self._source, "file_path", "block_no")
        return blocks.withColumn("has_headers", F.col("block_no") == 0)


def _validate_and_split_files(files: DataFrame) -> DataFrame:
    """Validate each file and split it into ``blocks`` of records in a single pass. The first record is the header."""
    split_df = (
        landed.with_size(files)
        .withColumn("text", csv_text.decode("content"))
        .withColumn("header_record", csv_text.first_record("text"))
        .withColumn(
            "headers", F.transform(csv_text.fields("header_record"), csv_text.unquote)
        )
        .withColumn("blocks", csv_text.blocks("text", F.array_size("headers")))
    )
    is_well_formed = F.element_at("blocks", -1) != ""
    error_status = (
        F.when(is_well_formed, None)
        .when(csv_text.is_blank("text"), "empty")
        .otherwise("malformed")
    )
    validated_df = compute_once(
        landed.with_status(split_df, error_status),
        "found",
        F.struct("headers", "names", "status", "blocks"),
    )
    return validated_df.select(*files.drop("content").columns, "size_bytes", "found.*")


def _get_fields_at(indexes: Column) -> Column:
    """Return a record's unquoted ``fields`` at the given indexes, with null for null tokens and missing fields."""
    values = F.transform(
        indexes, lambda index: csv_text.unquote(F.get("fields", index))
    )
    return F.transform(values, null_if_token)


def _normalize_value(value: Column, rank: Column) -> Column:
    """Return a value's canonical string for its column's type rank. Adding zero normalizes -0.0 to 0.0."""
    return (
        F.when(
            rank == TYPE_WIDENING_ORDER.index("bigint"),
            value.try_cast("bigint").cast("string"),
        )
        .when(
            rank == TYPE_WIDENING_ORDER.index("double"),
            (value.try_cast("double") + 0.0).cast("string"),
        )
        .otherwise(value)
    )
