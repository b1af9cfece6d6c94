"""Exchange rate lookups and conversion of amounts to US dollars."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.columns import ColumnOrName, as_column, quoted
from quayline.operators.joins import fits_broadcast, with_join_hint, estimate_size_bytes
from quayline.operators.sequences import as_of_join
from quayline.runtime.workspace import materialize_with_metrics
from quayline.sources.rates import RESPONSE_ORDER, RateSnapshot

OnUnknown = Literal["identity", "null", "error"]

# Currencies shown in reports in addition to the US dollar.
QUOTED_CURRENCIES = ("INR", "EUR", "GBP", "JPY")

_MIN_TIME_CELLS = 1024


def _fallback_rate(on_unknown: OnUnknown, code: Column) -> Column:
    if on_unknown == "identity":
        return F.lit(1.0)
    if on_unknown == "null":
        return F.lit(None)
    if on_unknown == "error":
        return F.raise_error(F.format_string("No exchange rate for currency %s", code))
    raise ValueError(
        f"on_unknown must be 'identity', 'null' or 'error', not {on_unknown!r}"
    )


def with_exchange_rate(
    df: DataFrame,
    rates: RateSnapshot,
    on_unknown: OnUnknown = "identity",
    name: str = "rate",
    code: ColumnOrName = "currency",
) -> DataFrame:
    """Append each row's exchange rate by exact match on currency code, preserving the row count.

    A null or unknown code gets a rate of 1 (``identity``), gets a null rate (``null``) or fails the job (``error``).
    """
    code = as_column(code)
    rate_lookup = with_join_hint(
        rates.to_frame(df.sparkSession).toDF("_code", "_rate"), rates.size_bytes
    )
    joined = df.join(rate_lookup, code == F.col("_code"), "left")
    return joined.withColumn(
        name, F.coalesce("_rate", _fallback_rate(on_unknown, code))
    ).drop("_code", "_rate")


def convert_currency(
    df: DataFrame, rates: RateSnapshot, on_unknown: OnUnknown = "identity"
) -> DataFrame:
    """Append an unrounded ``amount_in_usd``. Return ``df`` unchanged if it lacks ``amount`` or ``currency``."""
    if not {"amount", "currency"} <= set(df.columns):
        return df
    with_rates = with_exchange_rate(df, rates, on_unknown, name="_per_usd")
    return with_rates.withColumn("amount_in_usd", F.expr("amount / _per_usd")).drop(
        "_per_usd"
    )


def convert_from_usd(
    df: DataFrame, rates: RateSnapshot, codes: Sequence[str] = QUOTED_CURRENCIES
) -> DataFrame:
    """Append ``amount_in_<code>`` for each code, converted from ``amount_in_usd``. Codes without a rate yield null."""
    usd = F.col("amount_in_usd")
    return df.withColumns(
        {
            f"amount_in_{code.lower()}": usd * F.lit(rates.rates.get(code))
            for code in codes
        }
    )


class RateTimeline:
    """A log of exchange rate responses that supports point-in-time lookups.

    The log is materialized and its size estimated up front. If it is small, as it normally is, lookups use broadcast
    joins and do not shuffle the input. Otherwise they use an as-of join and a sort-merge join.
    """

    def __init__(self, responses: DataFrame):
        self.responses, self._measured = materialize_with_metrics(
            responses,
            count=F.count("*"),
            size_bytes=estimate_size_bytes(responses),
            first_micros=F.zeroifnull(F.unix_micros(F.min("fetched_at"))),
            last_micros=F.zeroifnull(F.unix_micros(F.max("fetched_at"))),
        )

    def with_response(self, df: DataFrame, as_of: ColumnOrName) -> DataFrame:
        """Append the ``response_id`` of the latest response fetched at or before ``as_of``, if any."""
        events = df.withColumn("_instant", as_column(as_of))
        fetches = self.responses.select(*RESPONSE_ORDER)
        if fits_broadcast(self._measured["size_bytes"]):
            matched = self._join_periods(events, fetches)
        else:
            matched = as_of_join(
                events, fetches, [], ["_instant"], ["fetched_at"]
            ).select("*", "before.response_id")
        return matched.select(*map(quoted, df.columns), "response_id")

    def with_rate(self, df: DataFrame, as_of: ColumnOrName) -> DataFrame:
        """Append ``response_id`` and that response's ``rate`` for the row's currency, or null if it has none."""
        quotes = self.responses.select(
            "response_id", F.explode("rates").alias("currency", "rate")
        )
        quotes = with_join_hint(quotes, self._measured["size_bytes"])
        with_rates = self.with_response(df, as_of).join(
            quotes, ["response_id", "currency"], "left"
        )
        return with_rates.select(*map(quoted, df.columns), "response_id", "rate")

    def convert(self, df: DataFrame, as_of: ColumnOrName) -> DataFrame:
        """Append ``response_id``, ``rate`` and ``amount_in_usd``.

        A currency missing from the response defaults to a rate of 1. All three columns are null for rows that predate
        the first response.
        """
        rate = F.when(F.isnotnull("response_id"), F.coalesce("rate", F.lit(1.0)))
        return (
            self.with_rate(df, as_of)
            .withColumn("rate", rate)
            .withColumn("amount_in_usd", F.expr("amount / rate"))
        )

    def _join_periods(self, events: DataFrame, fetches: DataFrame) -> DataFrame:
        """Match each row to its validity period using an equi-join on time bins, with about one response per bin."""
        first_micros = self._measured["first_micros"]
        last_micros = self._measured["last_micros"]
        bin_micros = (last_micros - first_micros) // max(
            self._measured["count"], _MIN_TIME_CELLS
        ) + 1

        def to_bin(time_column: str) -> Column:
            """Return the bin index, clamping times after the last response and the open period end to the last bin."""
            return F.floor(
                (F.least(F.unix_micros(time_column), F.lit(last_micros)) - first_micros)
                / bin_micros
            )

        until = F.lead("fetched_at").over(Window.orderBy(*RESPONSE_ORDER))
        periods = fetches.coalesce(1).select(
            "response_id", F.col("fetched_at").alias("_from"), until.alias("_until")
        )
        binned_periods = periods.withColumn(
            "_cell", F.explode(F.sequence(to_bin("_from"), to_bin("_until")))
        )
        is_in_period = F.expr(
            "_from <= _instant AND (_until IS NULL OR _instant < _until)"
        )
        return events.join(
            F.broadcast(binned_periods),
            (F.col("_cell") == to_bin("_instant")) & is_in_period,
            "left",
        )
