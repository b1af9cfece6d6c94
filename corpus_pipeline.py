"""Corpus preprocessing pipeline: toxicity filtering, line and near deduplication, decontamination and tokenization.

Each stage is checkpointed as Parquet on shared storage and read back by the next, so losing an executor recomputes at
most part of one stage. All stages except the last preserve the schema of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.batches import text_or_empty
from quayline.llm.decontamination import drop_contaminated
from quayline.llm.jobs import load_codec, train_toxicity_model
from quayline.llm.line_dedup import drop_repeated_lines
from quayline.llm.near_dedup import drop_near_duplicates
from quayline.llm.tables import read_corpus_table
from quayline.llm.toxicity import drop_toxic
from quayline.runtime.workspace import new_folder_path
from quayline.sinks.parquet import write_parquet


def without_toxic_texts(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data. Keeps all if there are no toxic labels."""
    return drop_toxic(docs, train_toxicity_model(spark, data_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their lines are dropped. Documents that were already null or empty are kept.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def without_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle overlap) and all with no words."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty documents are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``token_ids``, ``n_tokens`` and a round-trip check for each document. Null text is treated as empty."""
    return docs.select(
        "doc_id", "text", load_codec().round_trip("text").alias("trip")
    ).select(
        "doc_id",
        F.col("trip.ids").alias("token_ids"),
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        (F.col("trip.decoded") == text_or_empty("text").cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("toxicity", without_toxic_texts),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("bpe", as_tokens),
]


def run(spark: SparkSession, data_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table. Pass a new directory as ``stages_dir`` to retain each stage's output."""
    stages_dir = stages_dir or new_folder_path(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        write_parquet(stage(spark, docs, data_dir), f"{stages_dir}/{name}.parquet")
        docs = read_corpus_table(spark, stages_dir, name)
    return docs
