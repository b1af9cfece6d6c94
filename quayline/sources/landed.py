"""Shared listing, validation and reporting logic for CSV files and workbooks.

Landed files are rows of ``file_path``, ``dataset``, ``landed_on`` and ``content``. Each is accepted or rejected as
a whole, and an invalid file never fails the job. A reader adds the file's ``headers``, their standardized ``names``
and its ``status``, which the predicates in this module depend on.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.datasets import DATASETS, EVENT_TIME, Dataset
from quayline.functions.columns import choose, string_array
from quayline.functions.names import standard_name
from quayline.runtime.alerts import report_findings
from quayline.runtime.session import estimate_size_bytes

FILE_COLUMNS = ("file_path", "dataset", "landed_on")
VALIDATION_COLUMNS = (
    *FILE_COLUMNS,
    "size_bytes",
    "status",
    "record_count",
    "headers",
    "names",
)

# At or above this many stored bytes per core, each core reads more than a bulk export is likely to contain.
_BYTES_PER_CORE = 128 * 2**20


class LandedFiles(Protocol):
    """A reader for one file format."""

    def verdicts(self) -> DataFrame:
        """Return one row per file: ``file_format``, the ``VALIDATION_COLUMNS``, and any extra input columns."""

    def records(self, dataset: Dataset) -> DataFrame:
        """Return ``file_path``, ``landed_on`` and the typed source columns for each record of the accepted files."""


def with_size(files: DataFrame) -> DataFrame:
    return files.withColumn("size_bytes", F.octet_length("content").cast("bigint"))


def with_status(files: DataFrame, error_status: Column) -> DataFrame:
    """Add the standardized ``names`` of each file's ``headers`` and the resulting validation ``status``.

    ``error_status`` is ``empty`` or ``malformed`` for an unreadable file, and null otherwise.
    """
    status = (
        F.when(~is_known_dataset(), "unknown_dataset")
        .when(~_has_unique_names(), "name_clash")
        .when(F.size(F.array_except(source_columns(), "names")) > 0, "missing_columns")
        .otherwise("accepted")
    )
    standardized_df = files.withColumn("names", F.transform("headers", standard_name))
    return standardized_df.withColumn("status", F.coalesce(error_status, status))


def source_columns() -> Column:
    """Return the expected column names for the file's dataset."""
    return choose(
        "dataset", {dataset.name: string_array(dataset.columns) for dataset in DATASETS}
    )


def is_known_dataset() -> Column:
    return F.col("dataset").isin([dataset.name for dataset in DATASETS])


def is_readable() -> Column:
    return ~F.col("status").isin("empty", "malformed")


def _has_unique_names() -> Column:
    return F.size(F.array_distinct("names")) == F.size("names")


def has_usable_headers() -> Column:
    """Whether the file is readable and has unique column names, even if they are not the expected ones."""
    return is_readable() & _has_unique_names()


def is_accepted(dataset: Dataset | None = None) -> Column:
    """Whether the file is accepted, optionally restricted to the given dataset."""
    accepted = F.col("status") == "accepted"
    return (
        accepted if dataset is None else accepted & (F.col("dataset") == dataset.name)
    )


def place_of(name: str | Column) -> Column:
    """Return the zero-based index of a standardized name in the file's headers, or -1 if it is missing."""
    return F.array_position("names", name).cast("int") - 1


def combined_field_index(name: str) -> Column:
    """Return the header index of one of the ``COMBINED_FIELDS``, or null if only the other dataset has that column."""
    source_names = {
        dataset: dataset.time_column if name == EVENT_TIME else name
        for dataset in DATASETS
    }
    indexes = {
        dataset.name: place_of(column)
        for dataset, column in source_names.items()
        if column in dataset.columns
    }
    return choose("dataset", indexes)


def spread(df: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if ``source`` is so small that skew from a few bulk exports could leave most idle.

    Large inputs are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys)
        if estimate_size_bytes(source) < _BYTES_PER_CORE * cores
        else df
    )


def get_rejected_files(validation_df: DataFrame) -> DataFrame:
    return validation_df.filter(~is_accepted()).select("file_path", "status")


def report_rejected_files(validation_df: DataFrame, root: str | None = None) -> None:
    report_findings(
        get_rejected_files(validation_df),
        "File {file_path} is not accepted: {status}",
        root,
        "refused_files",
    )
