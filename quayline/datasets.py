"""Definitions and documented schemas of the two datasets in the daily load."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dataset:
    """A dataset definition: name, source columns with their types, and event-time column."""

    name: str
    fields: tuple[tuple[str, str], ...]
    time_column: str

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def has_amounts(self) -> bool:
        """Whether the dataset has monetary amounts, which need exchange rates before publishing."""
        return {"amount", "currency"} <= set(self.columns)

    @property
    def published_columns(self) -> list[str]:
        return [*self.columns, "amount_in_usd"] if self.has_amounts else self.columns

    @property
    def schema(self) -> str:
        """DDL schema of the cleaned data."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.fields)

    @property
    def source_schema(self) -> str:
        """DDL schema of the source data, with the event time as an unparsed string."""
        return ", ".join(
            f"{name} {'string' if name == self.time_column else dtype}"
            for name, dtype in self.fields
        )

    @property
    def raw_schema(self) -> str:
        """The source schema plus the landing date."""
        return f"{self.source_schema}, landed_on date"

    @property
    def published_schema(self) -> str:
        """DDL schema of the published files. The ingest date is stored in the partition path."""
        return (
            f"{self.schema}, amount_in_usd double" if self.has_amounts else self.schema
        )


TRANSACTIONS = Dataset(
    name="transactions",
    fields=(
        ("txn_id", "string"),
        ("user_id", "bigint"),
        ("amount", "double"),
        ("currency", "string"),
        ("txn_time", "timestamp"),
    ),
    time_column="txn_time",
)

CLICKSTREAM = Dataset(
    name="clickstream",
    fields=(
        ("user_id", "bigint"),
        ("session_id", "string"),
        ("page_url", "string"),
        ("click_time", "timestamp"),
        ("device", "string"),
        ("location", "string"),
    ),
    time_column="click_time",
)

DATASETS = (TRANSACTIONS, CLICKSTREAM)

# Merged schema for tables that hold both datasets. Their time columns map to a single event-time column.
EVENT_TIME = "event_time"
COMBINED_FIELDS = (
    *dict.fromkeys(
        field
        for dataset in DATASETS
        for field in dataset.fields
        if field[0] != dataset.time_column
    ),
    (EVENT_TIME, "timestamp"),
)
