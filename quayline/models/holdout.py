"""Time-based holdout split, so that models are evaluated on data newer than their training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.times import start_of_day


def holdout_start(raw_df: DataFrame, days: int) -> Column:
    """Return midnight at the start of the last ``days`` ingestion days as a constant, or null if there is no data."""
    start_date = raw_df.select(F.date_sub(F.max("landed_on"), days - 1)).first()[0]
    return start_of_day(F.lit(start_date))
