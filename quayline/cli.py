"""Command-line interface with one subcommand per job. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from quayline.catalog import get_jobs
from quayline.datasets import DATASETS, Dataset
from quayline.errors import QuaylineError
from quayline.runtime.alerts import log
from quayline.runtime.session import build_session
from quayline.sinks.parquet import write_parquet


def _parse_dataset(name: str) -> Dataset:
    for dataset in DATASETS:
        if dataset.name == name:
            return dataset
    raise argparse.ArgumentTypeError(
        f"choose from {', '.join(dataset.name for dataset in DATASETS)}"
    )


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    if get_origin(annotation) is UnionType:
        return _get_argument_options(
            next(member for member in get_args(annotation) if member is not NoneType)
        )
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argument_options(get_args(annotation)[0])}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {date: date.fromisoformat, Dataset: _parse_dataset}.get(
            annotation, annotation
        )
    }


def _add_parameters(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    annotations = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        # Always require root: without it the job is a trial run whose output is discarded when the process exits.
        default = parameter.default
        is_required = parameter.default is parameter.empty or parameter.name == "root"
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=None if is_required else default,
            help=(
                None
                if is_required or default is None
                else f"default: {getattr(default, 'name', default)}"
            ),
            **_get_argument_options(annotations[parameter.name]),
        )


def build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayline", description="Run a job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_parameters(command, job)
        command.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing its head",
        )
        command.set_defaults(job=job)
    return parser


class _ErrorTracker(logging.Handler):
    """Tracks whether a job logged an error, including non-fatal ones such as the failure of a single dataset."""

    def __init__(self) -> None:
        super().__init__(logging.ERROR)
        self.is_set = False

    def emit(self, record: logging.LogRecord) -> None:
        self.is_set = True


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> int:
    """Run one job. Return exit code 1 on full or partial failure so that a scheduler can detect it."""
    options = vars(build_parser(offered or get_jobs()).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    error_tracker = _ErrorTracker()
    log.addHandler(error_tracker)
    try:
        result_df = job(SparkSession.getActiveSession() or build_session(), **options)
        if result_path:
            write_parquet(result_df, result_path)
        else:
            result_df.show(truncate=60)
    except (QuaylineError, PySparkException) as error:
        log.error("%s", error)
    finally:
        log.removeHandler(error_tracker)
    return int(error_tracker.is_set)
