"""Document fingerprints as bottom-k sketches (Broder 1997; Beyer et al., SIGMOD 2007), using only Spark built-ins.

A sketch is the sorted array of the k smallest hashes of a text's shingles. The k smallest hashes of two sketches form
the sketch of the union, a uniform sample from which all estimates are derived. Estimates are exact for fewer than k
shingles. Otherwise the standard error is at most 1 / (2 sqrt k) for Jaccard similarity, and the relative standard
error is about 1 / sqrt k for the distinct count.

All sketches passed to a function must have been built with the ``size`` given to that call.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.columns import ColumnOrName, as_column, quoted

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_SHINGLES_PER_CHUNK = 4096
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def sketch(
    text: ColumnOrName, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build the sketch of all ``shingle_words``-word shingles in a text, lowercased and split on whitespace.

    A text with fewer words forms a single shingle. A null, empty or blank text gives an empty sketch. Long texts
    are sketched in chunks and merged incrementally, so only about one chunk of hashes is sorted at a time.
    """

    def sketch_word_hashes(word_hashes: Column) -> Column:
        num_shingles = F.greatest(F.size(word_hashes) - shingle_words + 1, F.lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start,
                F.least(chunk_start + _SHINGLES_PER_CHUNK - 1, num_shingles),
            )
            return merge(
                acc,
                F.transform(
                    starts,
                    lambda start: F.xxhash64(
                        F.slice(word_hashes, start, shingle_words)
                    ),
                ),
                size,
            )

        chunk_starts = F.sequence(F.lit(1), num_shingles, F.lit(_SHINGLES_PER_CHUNK))
        return F.when(
            F.size(word_hashes) > 0,
            F.aggregate(chunk_starts, _empty_sketch(), merge_chunk),
        ).otherwise(_empty_sketch())

    words = F.array_remove(
        F.split(F.lower(as_column(text).cast("string")), _WHITE_SPACE), ""
    )
    return _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), sketch_word_hashes
    )


def merge(left: ColumnOrName, right: ColumnOrName, size: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union. Nulls propagate, as in all column functions on sketches."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def merge_sketches_by_key(
    df: DataFrame,
    keys: Sequence[str],
    sketch_col: str = "sketch",
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """Merge sketches into one row per key, for example to combine the chapters of a book or the pages of a site.

    Each task emits at most ``size`` hashes per key, so a key may have any number of rows. Null keys form their own
    group, and null sketches are ignored.
    """
    hashes_df = df.select(
        F.struct(*map(quoted, keys)).alias("key"),
        F.explode_outer(quoted(sketch_col)).alias("hash"),
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = (
        hashes_df.distinct()
        .withColumn("place", hash_rank)
        .filter(F.col("place") <= size)
    )
    merged_df = bottom_k_df.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return merged_df.select("key.*", F.col("hashes").alias(sketch_col))


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. The result is 1 if both are empty."""
    intersection = F.array_intersect(left, right)
    return _evaluate_once(
        merge(left, right, size),
        lambda union: _overlap_fraction(union, intersection, if_empty=F.lit(1.0)),
    )


def estimate_containment(
    query: ColumnOrName, reference: ColumnOrName, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles that also occur in ``reference``. An empty query gives 1.

    A full sketch can only test membership for hashes up to its maximum. If ``reference`` is so much larger that no
    query hash falls in that range, the result is null.
    """
    query, reference = as_column(query), as_column(reference)

    def estimate_up_to(max_hash: Column) -> Column:
        comparable_hashes = F.filter(
            query, lambda value: max_hash.isNull() | (value <= max_hash)
        )
        return _evaluate_once(
            comparable_hashes,
            lambda sample: _overlap_fraction(
                sample, reference, if_empty=F.when(F.size(query) == 0, 1.0)
            ),
        )

    return _evaluate_once(F.get(reference, size - 1), estimate_up_to)


def estimate_distinct_count(hashes: ColumnOrName, size: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""

    def estimate_from_sketch(values: Column) -> Column:
        normalized_kth_hash = F.get(values, size - 1) / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(size - 1), normalized_kth_hash),
            F.array_size(values).cast("double"),
        )

    return _evaluate_once(as_column(hashes), estimate_from_sketch)


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _overlap_fraction(sample: Column, reference: Column, if_empty: Column) -> Column:
    overlap_count = F.array_size(F.array_intersect(sample, reference))
    return F.when(F.size(sample) == 0, if_empty).otherwise(
        overlap_count / F.size(sample)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and apply ``func``. Spark would recompute it wherever a lambda references it."""
    return F.transform(F.array(value), func)[0]


def _empty_sketch() -> Column:
    return F.array().cast("array<bigint>")
