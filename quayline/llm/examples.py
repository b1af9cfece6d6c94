"""Fold assignment and sampling of training examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.llm.batches import text_or_empty

MAX_EXAMPLES = 50_000

_SAMPLING_BUCKETS = 2**40


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``. A null id is in no fold."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds, F.lit(fold)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash and return their distinct ``text`` and ``label`` (0 or 1).

    The limit lets the labels be broadcast, which avoids shuffling the corpus. Labels that are null or neither
    0 nor 1 are ignored, as are null ids and ids with conflicting labels. Examples are deduplicated so that a
    heavily repeated text cannot dominate training.
    """
    labels_df = labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
    valid_df = labels_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    # Downsample to about twice the limit first, so the final sort stays small for any number of labels.
    sample_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_BUCKETS))
    candidates_df = consistent_df.filter(
        sample_bucket
        < _SAMPLING_BUCKETS * 2.0 * max_examples / max(valid_df.count(), 1)
    )
    sampled_df = candidates_df.orderBy(sample_bucket, "doc_id").limit(max_examples)
    texts_df = docs.select("doc_id", text_or_empty("text").alias("text"))
    return (
        texts_df.join(F.broadcast(sampled_df), "doc_id")
        .select("text", F.col("label").cast("int"))
        .distinct()
    )


def select_binary_examples(examples: DataFrame) -> DataFrame:
    """Select ``text`` and ``label`` from the rows labelled 0 or 1, replacing null text with an empty string."""
    labelled_df = examples.select(
        text_or_empty("text").alias("text"), F.col("label").cast("int").alias("label")
    )
    return labelled_df.filter(F.col("label").isin(0, 1))
