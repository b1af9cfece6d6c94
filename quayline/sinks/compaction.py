"""Small-file compaction for date-partitioned datasets."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.errors import ReconciliationError
from quayline.functions.columns import quoted
from quayline.operators.joins import with_join_hint
from quayline.runtime.alerts import log
from quayline.runtime.session import create_small_df, run_concurrently
from quayline.sinks.day_store import DatePartitionedStore
from quayline.sinks.parquet import write_parquet

TARGET_FILE_BYTES = 128 * 1024 * 1024


class Compaction:
    """Compacts partitions that have more files than the target file size requires.

    These partitions are rewritten to staging in a single job, using the merged schema of their files. They are
    swapped in only if every partition's row count and checksum match the original.
    """

    def __init__(
        self, store: DatePartitionedStore, target_bytes: int = TARGET_FILE_BYTES
    ):
        self.store = store
        self.target_bytes = target_bytes

    def run(self) -> dict[date, int]:
        """Compact the store and return each partition's file count before compaction."""
        self.store.repair()
        sizes = {
            row[self.store.day_column]: row for row in self.store.file_sizes().collect()
        }
        target_counts = {
            day: math.ceil(size.size_bytes / self.target_bytes)
            for day, size in sizes.items()
        }
        if to_compact := {
            day: count
            for day, count in target_counts.items()
            if sizes[day].file_count > count
        }:
            self._rewrite(to_compact)
        return {day: size.file_count for day, size in sizes.items()}

    def _rewrite(self, target_counts: Mapping[date, int]) -> None:
        rows = self.store.stored(target_counts)
        staged = self.store.new_staging("compaction")
        archive = self.store.new_archive("compaction")
        source_checksums, _ = run_concurrently(
            self.store.spark,
            lambda: self._checksums(rows),
            lambda: write_parquet(
                self._in_files(rows, target_counts),
                staged.path,
                partition_by=[staged.day_column],
            ),
        )
        compacted_df = self.store.spark.read.parquet(staged.path)
        if (
            compacted_df.dtypes != rows.dtypes
            or self._checksums(compacted_df) != source_checksums
        ):
            raise ReconciliationError(
                f"The rows in {staged.path} differ from the old ones, which stay in place."
            )
        self.store.exchange(staged, archive)
        log.info(
            "%s: compacted %d days, whose old files are in %s",
            self.store.name,
            len(target_counts),
            archive.path,
        )

    def _checksums(self, rows: DataFrame) -> set[tuple]:
        """Return each partition's date, row count and sum of row hashes. Maps must be cast to strings to be hashed."""
        columns = (
            F.col(quoted(name)).cast("string") if "map<" in dtype else quoted(name)
            for name, dtype in rows.dtypes
        )
        totals = rows.groupBy(self.store.day_column).agg(
            F.count("*"), F.sum(F.hash(*columns).cast("decimal(10)"))
        )
        return set(map(tuple, totals.collect()))

    def _in_files(
        self, rows: DataFrame, target_counts: Mapping[date, int]
    ) -> DataFrame:
        """Repartition to one task per output file, hashing source file and row index so duplicates spread evenly."""
        day_column = self.store.day_column
        layout_rows = zip(
            target_counts,
            target_counts.values(),
            accumulate(target_counts.values(), initial=0),
            strict=False,
        )
        layout_df = create_small_df(
            self.store.spark,
            layout_rows,
            f"{day_column} date, _files int, _first_task int",
        )
        rows = rows.withColumn(
            "_lot", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        joined_df = rows.join(
            with_join_hint(layout_df, 32 * len(target_counts)), day_column
        )
        partition_id = F.expr("CAST(_first_task + pmod(_lot, _files) AS INT)")
        return joined_df.repartitionById(
            sum(target_counts.values()), partition_id
        ).drop("_lot", "_files", "_first_task")
