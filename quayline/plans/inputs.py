"""Access to the input tables in a data directory and the cleaned views shared across jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import DATASETS, TRANSACTIONS, Dataset
from quayline.errors import RatesError
from quayline.operators.cleaning import first_landings, typed, union_batches
from quayline.operators.currency import RateTimeline, convert_currency
from quayline.runtime.session import run_concurrently
from quayline.sources.rates import RateSnapshot, get_current_rates, get_valid_responses
from quayline.sources.tables import read_table


class InputTables:
    """Reader for the tables in ``data_dir``, as defined in ``sources.tables``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def raw(self, dataset: Dataset) -> DataFrame:
        """Return the raw rows, including ``landed_on``."""
        return self.table(f"raw_{dataset.name}")

    def source(self, dataset: Dataset) -> DataFrame:
        """Return the raw rows with only their source columns."""
        return self.raw(dataset).drop("landed_on")

    def typed(self, dataset: Dataset) -> DataFrame:
        """Return the raw rows with UTC timestamps (null if unparseable) and no NaN values. Duplicates are retained."""
        return typed(self.raw(dataset))

    def cleaned(self, dataset: Dataset) -> DataFrame:
        """Return the typed rows, deduplicated across the whole table."""
        return typed(self.source(dataset)).distinct()

    def first_landings(self, dataset: Dataset) -> DataFrame:
        """Return the cleaned rows, each with the earliest ``landed_on`` among its duplicates."""
        return first_landings(self.typed(dataset))

    def transactions_in_usd(self) -> DataFrame:
        """Return the cleaned transactions with ``amount_in_usd`` at the current exchange rates."""
        return convert_currency(self.cleaned(TRANSACTIONS), self.rates)

    def report_on_sources(
        self, report_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``report_fn`` to each raw table's source columns and union the results, labelled by dataset."""
        return union_per_dataset(lambda dataset: report_fn(self.source(dataset)))

    @cached_property
    def rates(self) -> RateSnapshot:
        """The current exchange rates, cached on first access. Raises ``RatesError`` if no response is valid."""
        return get_current_rates(self.table("rate_responses"))

    def rates_if_any(self) -> RateSnapshot | None:
        try:
            return self.rates
        except RatesError:
            return None

    def rate_timeline(self) -> RateTimeline:
        return RateTimeline(get_valid_responses(self.table("rate_responses")))


def get_landing_dates(df: DataFrame) -> list[date]:
    """Return the distinct landing dates in ascending order."""
    return df.select(F.sort_array(F.collect_set("landed_on"))).first()[0]


def split_by_landing_date(df: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split a backlog into at most ``max_batches`` ranges of whole landing dates, oldest first, covering all rows."""
    days = get_landing_dates(df)
    date_batches = (
        days[len(days) * i // max_batches : len(days) * (i + 1) // max_batches]
        for i in range(max_batches)
    )
    return [
        df.filter(F.col("landed_on").between(batch[0], batch[-1]))
        for batch in date_batches
        if batch
    ]


def labelled(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Prepend a ``dataset`` column containing the dataset name."""
    return df.select(F.lit(dataset.name).alias("dataset"), "*")


def union_per_dataset(build_df: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Call ``build_df`` for each dataset and union the results, labelled by dataset."""
    return union_batches(labelled(build_df(dataset), dataset) for dataset in DATASETS)


def run_per_dataset(
    spark: SparkSession, step: Callable[[Dataset], DataFrame]
) -> DataFrame:
    """Like ``union_per_dataset``, but process the datasets concurrently. Use for steps that trigger Spark jobs."""
    results = run_concurrently(spark, *(partial(step, dataset) for dataset in DATASETS))
    return union_batches(map(labelled, results, DATASETS))
