"""Fetch current rates from the exchange-rate service. This is the library's only network call."""

from __future__ import annotations

from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

from quayline.runtime.alerts import log


def request_rates(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """Send one request and return the status and body, even for HTTP errors. Both are None if there is no response.

    The URL may contain an API key, so it is neither logged nor stored.
    """
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as http_error:
        return http_error.code, http_error.read().decode(errors="replace")
    except (OSError, HTTPException) as error:
        log.warning(
            "The exchange-rate service did not answer: %s", type(error).__name__
        )
        return None, None
