"""Parse exchange rates from landed rate service responses.

A response is a row of ``response_id``, ``fetched_at``, ``http_status`` and ``body``. Rates are units of a
currency per US dollar, and a set of rates always comes from a single response.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.errors import RatesError
from quayline.functions.times import utc_date
from quayline.functions.values import is_positive_finite
from quayline.operators.columns import compute_once
from quayline.runtime.alerts import report_findings
from quayline.runtime.session import create_small_df

VALID_RESPONSES_SCHEMA = (
    "response_id bigint, fetched_at timestamp, rates map<string,double>"
)

# Sort key from oldest to newest. When fetch times tie, the response with the higher id is newer.
RESPONSE_ORDER = ("fetched_at", "response_id")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class RateSnapshot:
    """A validated set of rates, held in memory so that an entire run uses the same rates."""

    rates: Mapping[str, float]
    response_id: int | None = None
    fetched_micros: int | None = None

    def __post_init__(self) -> None:
        if not self.rates:
            raise RatesError("The rate table is empty.")
        invalid = {
            code: rate
            for code, rate in self.rates.items()
            if code is None or not 0 < (rate or 0) < math.inf
        }
        if invalid:
            raise RatesError(
                f"Every rate needs a code and a positive finite value: {invalid}"
            )

    @classmethod
    def from_pairs(cls, pairs: Iterable[tuple[str, float]]) -> RateSnapshot:
        """Build a snapshot from (code, rate) pairs. Duplicate codes are rejected because they would fan out a join."""
        pairs = list(pairs)
        if duplicate_codes := [
            code
            for code, count in Counter(code for code, _ in pairs).items()
            if count > 1
        ]:
            raise RatesError(f"These codes have more than one rate: {duplicate_codes}")
        return cls(dict(pairs))

    @property
    def size_bytes(self) -> int:
        return sum(32 + len(code.encode()) for code in self.rates)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark, self.rates.items(), "currency string, rate double"
        )


def _with_is_object(responses: DataFrame) -> DataFrame:
    """Add ``is_object``: whether the body is a single, complete JSON object.

    ``from_json`` ignores anything after the first value, so the body is wrapped in an array ending with a sentinel it
    cannot contain: its own hash. Any trailing content then either invalidates the array or shifts the sentinel.
    """
    sentinel = F.md5("body")
    wrapped = F.concat(
        F.lit("["), "body", F.lit(',{"marker":"'), sentinel, F.lit('"}]')
    )
    parsed_df = responses.withColumn(
        "values",
        F.from_json(wrapped, "array<struct<marker string>>", _STRICT_JSON_OPTIONS),
    )
    return parsed_df.withColumn(
        "is_object",
        F.isnotnull(F.get("values", 0)) & (F.get("values", 1)["marker"] == sentinel),
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each response's validation ``status``, along with its ``rates`` if the status is ``ok``.

    ``malformed``: the body is not one complete JSON object. ``api_error``: the HTTP status is not 200 or the
    result is not ``success``. ``no_rates``: the rates are missing, empty or not an object. ``bad_rates``: a code is
    duplicated or a value is not a positive finite number.
    """
    # Parsing as strings exposes the codes regardless of the values. Parsing as doubles gives null unless all are numeric.
    as_text = F.from_json(
        "body",
        "result string, conversion_rates map<string,string>",
        _STRICT_JSON_OPTIONS,
    )
    as_numbers = F.from_json(
        "body", "conversion_rates map<string,double>", _STRICT_JSON_OPTIONS
    )
    parsed_df = _with_is_object(responses).withColumns(
        {"document": as_text, "rates": as_numbers["conversion_rates"]}
    )
    codes = F.map_keys("document.conversion_rates")
    has_unique_codes = F.size(F.array_distinct(codes)) == F.size("rates")
    checks = {
        "malformed": F.col("is_object"),
        "api_error": F.expr("http_status = 200 AND document.result = 'success'"),
        "no_rates": F.size(codes) > 0,
        "bad_rates": has_unique_codes
        & F.forall(F.map_values("rates"), is_positive_finite),
    }
    failures = (
        F.when(is_valid, None).otherwise(error_status)
        for error_status, is_valid in checks.items()
    )
    validated_df = compute_once(parsed_df, "status", F.coalesce(*failures, F.lit("ok")))
    return validated_df.selectExpr(
        "response_id", "fetched_at", "status", "if(status = 'ok', rates, NULL) AS rates"
    )


def get_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the valid responses, with schema ``VALID_RESPONSES_SCHEMA``."""
    return validate_responses(responses).filter("status = 'ok'").drop("status")


def latest_valid_response() -> Column:
    """Return an aggregate that selects the latest response with rates, as a ``VALID_RESPONSES_SCHEMA`` struct."""
    sort_key = F.when(F.isnotnull("rates"), F.struct(*RESPONSE_ORDER))
    return F.max_by(F.struct("response_id", "fetched_at", "rates"), sort_key)


def get_latest_response_per_day(valid_df: DataFrame) -> DataFrame:
    """Return the latest valid response for each UTC day."""
    return (
        valid_df.groupBy(utc_date("fetched_at"))
        .agg(latest_valid_response().alias("newest"))
        .select("newest.*")
    )


def get_current_rates(responses: DataFrame) -> RateSnapshot:
    """Return the rates from the latest valid response. Raises ``RatesError`` if there is none."""
    sorted_df = get_valid_responses(responses).orderBy(*RESPONSE_ORDER, ascending=False)
    latest_row = sorted_df.select(
        "rates", "response_id", F.unix_micros("fetched_at")
    ).first()
    if latest_row is None:
        raise RatesError(
            "No response of the exchange-rate service is ok, so amounts cannot be converted."
        )
    return RateSnapshot(*latest_row)


def report_failed_responses(validated_df: DataFrame, root: str | None = None) -> None:
    """Warn about the responses that failed ``validate_responses``."""
    failed_df = validated_df.filter("status <> 'ok'").select(
        utc_date("fetched_at").alias("day"), "response_id", "status"
    )
    report_findings(
        failed_df,
        "Rate response {response_id} of {day} failed: {status}",
        root,
        "failed_responses",
    )
