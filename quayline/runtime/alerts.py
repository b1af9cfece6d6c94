"""Data quality warnings via the standard ``logging`` module, and persistent log tables under the output root."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quayline.runtime.workspace import new_folder_path, new_run_id
from quayline.sinks.parquet import rebalance, write_parquet

log = logging.getLogger("quayline")


def append_log(df: DataFrame, root: str, table_name: str) -> DataFrame:
    """Append a run's entries to the log table ``<root>/_logs/<table_name>`` and return the stored rows."""
    path = f"{root.rstrip('/')}/_logs/{table_name}/run_id={new_run_id()}"
    write_parquet(rebalance(df), path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def log_row_warnings(findings: DataFrame, template: str) -> int:
    """Log a warning per row of ``findings``, filling the template's ``{column}`` placeholders, and return the count.

    Rows are fetched one partition at a time, so they need not all fit in driver memory.
    """
    count = 0
    for finding in (
        rebalance(findings).sortWithinPartitions(*findings.columns).toLocalIterator()
    ):
        log.warning("%s", template.format(**finding.asDict()))
        count += 1
    return count


def report_findings(
    findings: DataFrame, template: str, root: str | None, table_name: str
) -> None:
    """Log a warning per finding and, if ``root`` is given, append the findings to a log table from the executors.

    This evaluates ``findings`` twice, so materialize it first if it is expensive to compute.
    """
    if log_row_warnings(findings, template) and root is not None:
        append_log(findings, root, table_name)


def resolve_output_root(spark: SparkSession, root: str | None) -> str:
    """Return the job's output root, defaulting to a trial-run path in the shared working directory."""
    if root is None:
        root = new_folder_path(spark, "trial")
        log.warning(
            "No root was given, so this is a trial run. Its output in %s is not meant to last.",
            root,
        )
    return root
