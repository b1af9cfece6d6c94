"""When two texts count as near copies, and the steps of finding that out which run inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from quayline.llm import hyperminhash
from quayline.llm.arrays import (
    to_list_array,
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    lookup_indices,
    concat_ranges,
)
from quayline.llm.words import shingle_hashes, split_words

SKETCH_SCHEMA = "n_shingles bigint, digest binary, registers binary"
LINKS_SCHEMA = "source bigint, target bigint"


@dataclass(frozen=True)
class SimilarityCriterion:
    """When two texts are linked: their sets of shingles have a Jaccard similarity of at least ``similarity``.

    Words are parted by ASCII white space, with A to Z in lower case. A text with fewer than ``shingle_words`` words has
    them all as its one shingle. Shingles are compared by 64-bit hashes. ``risk`` is the chance that the bands, and
    again the estimate, overlook a pair that just reaches the similarity. It falls steeply above that.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    risk: float = 5e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 0 < self.risk < 1
        ):
            raise ValueError(
                "shingle_words must be at least 1, similarity in (0, 1] and risk in (0, 1)."
            )

    @cached_property
    def band_width(self) -> int:
        return hyperminhash.band_width(self.similarity, self.risk)

    def is_reached[T: (np.ndarray, Column)](self, shared: T, union: T) -> T:
        """The test in whole numbers, so that a pair exactly at the similarity is linked."""
        numerator, denominator = (
            Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()
        )
        return shared * denominator >= union * numerator

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        return to_list_array(*self._sorted_sets(texts))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Rows of ``SKETCH_SCHEMA``. The digest is that of the whole set. An empty set has only its size."""
        hashes, counts = self._sorted_sets(texts)
        registers = hyperminhash.build_sketches(hashes.view(np.uint64), counts)
        digests = [
            xxhash.xxh3_128_digest(members)
            for members in np.split(hashes, lengths_to_offsets(counts)[1:-1])
        ]
        fields = [
            pa.array(counts, pa.int64()),
            pa.array(digests, pa.binary(), mask=counts == 0),
            pa.array(
                [row.tobytes() for row in registers], pa.binary(), mask=counts == 0
            ),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "registers"])

    def are_plausible(
        self,
        left: pa.Array,
        right: pa.Array,
        left_sizes: pa.Array,
        right_sizes: pa.Array,
    ) -> pa.Array:
        """Whether the registers and sizes of each pair leave room for a link."""
        return pa.array(
            self._plausible(
                _to_register_matrix(left),
                _to_register_matrix(right),
                left_sizes.to_numpy(),
                right_sizes.to_numpy(),
            )
        )

    def are_linked(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Whether each pair of ``shingle_sets`` is a link."""
        pairs = (
            (one.values.to_numpy(), other.values.to_numpy())
            for one, other in zip(left, right, strict=True)
        )
        shared = np.array(
            [np.count_nonzero(lookup_indices(one, other) >= 0) for one, other in pairs],
            np.int64,
        )
        sizes = (
            pc.list_value_length(left).to_numpy().astype(np.int64)
            + pc.list_value_length(right).to_numpy()
        )
        return pa.array(self.is_reached(shared, sizes - shared), pa.bool_())

    def links_in_tile(self, tile: pa.Table) -> pa.Table:
        """Enough links to join all groups that a member who ``asks`` links with a member who ``answers``."""
        nodes, groups, sizes = (
            tile[name].to_numpy().copy() for name in ("node", "group", "n_shingles")
        )
        registers = _to_register_matrix(tile["registers"].combine_chunks())
        answers = tile["answers"].to_numpy()
        shingles = tile["shingles"].combine_chunks().flatten().to_numpy()
        offsets = lengths_to_offsets(sizes)
        bands = hyperminhash.band_hashes(registers, self.band_width)
        sources, targets = [], []
        for one in np.flatnonzero(tile["asks"].to_numpy()):
            others = np.flatnonzero(answers & (groups != groups[one]))
            # A pair is left to the star of the first band that it shares.
            agree = bands[others] == bands[one]
            others = others[
                agree.any(axis=1)
                & np.isin(agree.argmax(axis=1), tile["bands"][one].values)
            ]
            if not len(others):
                continue
            others = others[
                self._plausible(
                    registers[one], registers[others], sizes[one], sizes[others]
                )
            ]
            theirs = shingles[concat_ranges(offsets[others], sizes[others])]
            found = lookup_indices(shingles[offsets[one] : offsets[one + 1]], theirs)
            shared = np.bincount(
                parent_indices(sizes[others])[found >= 0], minlength=len(others)
            )
            linked = others[
                self.is_reached(shared, sizes[one] + sizes[others] - shared)
            ]
            joined, firsts = np.unique(groups[linked], return_index=True)
            sources += [nodes[one]] * len(joined)
            targets += nodes[linked[firsts]].tolist()
            groups[np.isin(groups, joined)] = groups[one]
        return pa.table(
            {
                "source": pa.array(sources, pa.int64()),
                "target": pa.array(targets, pa.int64()),
            }
        )

    def _plausible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        estimates, used = hyperminhash.estimate_jaccard(
            left, right, left_sizes, right_sizes
        )
        sizes_allow = self.is_reached(
            np.minimum(left_sizes, right_sizes), np.maximum(left_sizes, right_sizes)
        )
        return sizes_allow & hyperminhash.may_reach_threshold(
            estimates, used, self.similarity, self.risk
        )

    def _sorted_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The different shingle hashes of each text, ascending as signed numbers, and their number by text."""
        hashes, counts = shingle_hashes(
            split_words(pc.ascii_lower(texts)), self.shingle_words
        )
        hashes = hashes.view(np.int64)
        owners = parent_indices(counts)
        for members in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            members.sort()
        is_new = run_start_mask(hashes) | run_start_mask(owners)
        return hashes[is_new], np.bincount(owners[is_new], minlength=len(texts))


def _to_register_matrix(registers: pa.Array) -> np.ndarray:
    joined = b"".join(registers.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined, hyperminhash.REGISTER_DTYPE).reshape(
        len(registers), hyperminhash.NUM_BUCKETS
    )
