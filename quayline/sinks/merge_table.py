"""A Parquet table that can be rewritten from its own rows while remaining readable."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayline.operators.joins import null_safe_anti_join
from quayline.runtime.filesystem import StateFile
from quayline.runtime.session import create_empty_df
from quayline.runtime.workspace import observe_metrics
from quayline.sinks.parquet import rebalance, write_parquet

_DEFAULT_PARTITION = "all"


class MergeTable:
    """A table with two slots (directories) per partition. Writes go to the inactive slot and commit via a state file.

    An interrupted write therefore leaves the previous version active, and storage never exceeds twice the table
    size. ``partition_by`` is a low-cardinality expression, such as a week or a month; a write rewrites only the
    affected partitions. Only one writer may run at a time, and a DataFrame from ``read`` stays valid until the
    second subsequent write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._is_partitioned = partition_by is not None
        self._partition = (
            partition_by.cast("string")
            if self._is_partitioned
            else F.lit(_DEFAULT_PARTITION)
        )
        self._state = StateFile(spark, f"{path}/_state")

    @property
    def note(self) -> dict[str, Any]:
        """The metadata recorded with the last commit."""
        return self._state.load().get("note", {})

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        if not self._is_partitioned:
            return {_DEFAULT_PARTITION}
        return set(df.select(F.collect_set(self._partition)).first()[0])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        slots = self._slots()
        selected = sorted(
            slots if partitions is None else slots.keys() & set(partitions)
        )
        if not selected:
            return create_empty_df(self.spark, self.schema)
        paths = [
            f"{self.path}/part={partition}/slot={slots[partition]}"
            for partition in selected
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions (all by default) with ``df``, plus any others that ``df`` has rows for."""
        slots = self._slots()
        inactive_slot = self._partition.isin(
            [name for name, slot in slots.items() if slot == 0]
        ).cast("int")
        columns = StructType.fromDDL(self.schema).names
        output_df = df.select(
            *columns, self._partition.alias("part"), inactive_slot.alias("slot")
        )
        if self._is_partitioned:
            output_df = rebalance(output_df, "part")
        output_df, observation = observe_metrics(
            output_df, partitions=F.collect_set("part")
        )
        write_parquet(output_df, self.path, "overwrite", ["part", "slot"])

        replaced = set(slots if partitions is None else partitions)
        retained_slots = {
            name: slot for name, slot in slots.items() if name not in replaced
        }
        written_slots = {
            name: 1 - slots.get(name, 1) for name in observation.get["partitions"]
        }
        self._state.save(
            {"slots": {**retained_slots, **written_slots}, "note": dict(note or {})}
        )

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Insert new rows and replace existing rows with matching keys. The keys must determine the partition."""
        affected = self.partitions_of(updates)
        self.replace(
            null_safe_anti_join(self.read(affected), updates, keys).unionByName(
                updates
            ),
            affected,
        )

    def _slots(self) -> dict[str, int]:
        """Return the active slot, 0 or 1, for each partition."""
        return self._state.load().get("slots", {})
