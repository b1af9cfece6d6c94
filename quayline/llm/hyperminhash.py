"""HyperMinHash sketches (Yu and Weber, TKDE 2022) of sets of 64-bit hashes.

The high bits of a hash select a bucket. The bucket's register stores its minimum hash as a small floating-point
number: the count of leading zeros, and the bits after the first set bit. This takes 16 bits where MinHash takes 64.

Sketches are densified so that LSH banding works for short texts: an empty bucket copies the register of another,
probed in a fixed random order (Shrivastava, ICML 2017). Densified registers are flagged, and estimates treat them as
empty.
"""

from __future__ import annotations

import numpy as np

from quayline.llm.arrays import parent_indices, mix64

BUCKET_BITS, ZERO_BITS, MANTISSA_BITS = 8, 5, 10
NUM_BUCKETS = 2**BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

_DENSIFIED_FLAG = 1 << (ZERO_BITS + MANTISSA_BITS)
_MAX_ZEROS = 2**ZERO_BITS - 1
_VALUE_BITS = 52


def build_sketches(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one row of registers per set of ``counts`` consecutive hashes. Empty sets have only densified registers."""
    min_hashes = np.full(len(counts) * NUM_BUCKETS, 2**_VALUE_BITS, np.uint64)
    register_indices = parent_indices(counts) * NUM_BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)
    np.minimum.at(min_hashes, register_indices, hashes & (2**_VALUE_BITS - 1))
    mantissa, exponent = np.frexp(
        np.maximum(min_hashes / 2.0**_VALUE_BITS, 2.0 ** -(_MAX_ZEROS + 1))
    )
    registers = (-exponent << MANTISSA_BITS) | (
        (2 * mantissa - 1) * 2**MANTISSA_BITS
    ).astype(np.int32)
    is_occupied = min_hashes < 2**_VALUE_BITS
    registers = np.where(is_occupied, registers, _DENSIFIED_FLAG).astype(REGISTER_DTYPE)

    empty_indices = np.flatnonzero(~is_occupied & np.repeat(counts > 0, NUM_BUCKETS))
    for probe_buckets in np.argsort(
        mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64)).reshape(
            NUM_BUCKETS, NUM_BUCKETS
        ),
        axis=0,
    ):
        probe_indices = (
            empty_indices
            - empty_indices % NUM_BUCKETS
            + probe_buckets[empty_indices % NUM_BUCKETS]
        )
        is_hit = is_occupied[probe_indices]
        registers[empty_indices[is_hit]] = (
            registers[probe_indices[is_hit]] | _DENSIFIED_FLAG
        )
        empty_indices = empty_indices[~is_hit]
        if not len(empty_indices):
            break
    return registers.reshape(len(counts), NUM_BUCKETS)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of registers that match by chance between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. For each leading-zero count, this multiplies
    the width of one mantissa step by the overlap of the two densities.
    """
    left_rate, right_rate = (
        np.asarray(sizes, np.float64)[..., None] / NUM_BUCKETS
        for sizes in (left_sizes, right_sizes)
    )
    lower_bounds = 2.0 ** -np.arange(1, _MAX_ZEROS + 2)
    total_rate = np.maximum(left_rate + right_rate, 1e-9)
    overlap = (
        left_rate
        * right_rate
        / total_rate
        * (np.exp(-total_rate * lower_bounds) - np.exp(-total_rate * 2 * lower_bounds))
    )
    return NUM_BUCKETS * (overlap * lower_bounds / 2**MANTISSA_BITS).sum(axis=-1)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate for each pair of rows, and the number of buckets it uses."""
    num_matches = ((left == right) & (left < _DENSIFIED_FLAG)).sum(axis=-1)
    num_occupied = np.maximum(((left & right) < _DENSIFIED_FLAG).sum(axis=-1), 1)
    return (
        np.maximum(num_matches - expected_collisions(left_sizes, right_sizes), 0)
        / num_occupied,
        num_occupied,
    )


def may_reach_threshold(
    estimates: np.ndarray,
    num_occupied: np.ndarray,
    threshold: float,
    false_negative_rate: float,
) -> np.ndarray:
    """Return whether each true similarity may reach ``threshold``, by a Chernoff bound at ``false_negative_rate``."""
    observed = np.clip(estimates, 1e-9, 1 - 1e-9)
    # Cap the threshold below 1, since the collision correction slightly lowers the estimate even for identical sets.
    target = min(threshold, 0.99)
    kl_divergence = observed * np.log(observed / target) + (1 - observed) * np.log(
        (1 - observed) / (1 - target)
    )
    return (observed >= target) | (
        num_occupied * kl_divergence <= -np.log(false_negative_rate)
    )


def band_width(threshold: float, false_negative_rate: float) -> int:
    """Return the largest LSH band width that meets ``false_negative_rate`` at similarity ``threshold``, or 1."""
    valid_widths = (
        width
        for width in range(1, NUM_BUCKETS + 1)
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= false_negative_rate
    )
    return max(valid_widths, default=1)


def band_hashes(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers in each row."""
    bands = registers[:, : NUM_BUCKETS // width * width].reshape(
        len(registers), -1, width
    )
    return bands @ mix64(np.arange(1, width + 1, dtype=np.uint64))
