"""Read the corpus tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has ``quality`` and ``toxic``
labels for a subset of ``doc_id`` values. ``benchmark`` has ``item_id`` and ``text``. ``pages`` has ``page_id``, ``url``
and ``html``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.runtime.session import estimate_size_bytes
from quayline.sources.tables import table_path

# Tables under _MIN_SPREAD_BYTES are not worth a shuffle. Files over _ROW_GROUP_BYTES have multiple row groups.
_MIN_SPREAD_BYTES = 4 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a table, repartitioning across all cores if it may have too few row groups."""
    df = spark.read.parquet(table_path(data_dir, table))
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        _MIN_SPREAD_BYTES < estimate_size_bytes(df) < _ROW_GROUP_BYTES * num_cores / 2
    )
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores / 2
        else df
    )
