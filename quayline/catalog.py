"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from quayline.models import anomalies, currencies, purchases, segments
from quayline.plans import (
    cleaning,
    consistency,
    deliveries,
    erasure,
    estimates,
    exploring,
    exports,
    files,
    landing,
    merging,
    payments,
    publishing,
    quality,
    quarantine,
    rates,
    sessions,
    upkeep,
    users,
)
from quayline.streaming import runner

_LOAD_MODULES = (
    publishing,
    exports,
    landing,
    deliveries,
    merging,
    quarantine,
    runner,
    upkeep,
    erasure,
    cleaning,
)
_CHECK_MODULES = (files, exploring, estimates, quality, consistency, rates)
_REPORT_MODULES = (payments, sessions, users)
_MODEL_MODULES = (currencies, purchases, segments, anomalies)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    return discover_jobs(
        *_LOAD_MODULES, *_CHECK_MODULES, *_REPORT_MODULES, *_MODEL_MODULES
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions that take ``spark`` followed by a path and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    valid_prefixes = (
        ["spark", path_param] for path_param in ("data_dir", "root", "path")
    )
    return (
        signature.return_annotation == "DataFrame"
        and list(signature.parameters)[:2] in valid_prefixes
    )
