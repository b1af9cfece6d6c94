"""Numerics for a hashed maximum-entropy model with a class-factored softmax (Goodman 2001; Mikolov et al. 2011).

An event is predicted in two steps: first its class, then its slot within the class. Each step is a softmax over a log
prior plus a few weight rows, selected by hashing the context features. Both scoring and training access only the rows
that a batch selects.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from quayline.llm.arrays import GOLDEN_GAMMA, run_start_mask, concat_ranges, mix64

# Lookback offsets of the words in each feature: bigram, trigram and skip-bigram.
CONTEXT_TEMPLATES = ((1,), (1, 2), (2,))

_BATCH_TOKENS = 1024
# Adjacent batches use adjacent tokens, so gathering several at once reads each memory region only once.
_BATCHES_PER_CHUNK = 16


def context_features(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each token's context for every template. Positions before the start of a text act as a padding token."""
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    features = np.zeros((len(CONTEXT_TEMPLATES), len(words)), np.uint64)
    for feature, template in zip(features, CONTEXT_TEMPLATES, strict=True):
        for lag in template:
            feature[:] = (
                feature
                + np.where(positions >= lag, np.roll(words, lag), np.uint64(lag))
            ) * GOLDEN_GAMMA
    return features


@dataclass(frozen=True)
class FactoredSoftmax:
    """A two-level softmax over ``width`` classes of ``width`` events each.

    ``priors`` holds one row of slot log probabilities per class, followed by a row of class log probabilities.
    ``weights`` has the same number of rows for each template. ``squares`` holds each row's sum of squared gradients.
    """

    priors: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls, masses: np.ndarray, width: int, row_bits: int
    ) -> FactoredSoftmax:
        """Initialize a model whose event probabilities are proportional to ``masses`` in every context."""
        slot_masses = np.pad(
            masses.astype(np.float64), (0, width * width - len(masses))
        ).reshape(width, width)
        mass_table = np.maximum(
            np.vstack([slot_masses, slot_masses.sum(axis=1)]), 1e-18
        )
        priors = np.log(mass_table / mass_table.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        num_rows = len(CONTEXT_TEMPLATES) << row_bits
        return cls(
            priors,
            np.zeros((num_rows, width), np.float32),
            np.zeros(num_rows, np.float32),
        )

    def log_probabilities(self, features: np.ndarray, events: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each event given its context.

        Tokens are sorted by context and class, so that those with the same softmax share one computation.
        """
        width = self.priors.shape[1]
        order = np.argsort(features.sum(axis=0) + (events // width).astype(np.uint64))
        features, (classes, slots) = features.take(order, axis=1), np.divmod(
            events[order], width
        )
        is_new_context = np.any(
            [run_start_mask(feature) for feature in features], axis=0
        )
        class_log_probs = self._log_chances(
            features, np.broadcast_to(width, len(events)), classes, is_new_context
        )
        log_probs = np.empty(len(events))
        log_probs[order] = class_log_probs + self._log_chances(
            features, classes, slots, is_new_context | run_start_mask(classes)
        )
        return log_probs

    def learn(
        self, features: np.ndarray, events: np.ndarray, rate: float, damping: float
    ) -> None:
        """Apply AdaGrad updates in place, using mini-batches strided evenly across all tokens."""
        for batch in _round_robin_batches(features, events):
            rows, prior_rows, targets = self._steps(*batch)
            active_weights = self.weights.take(rows, axis=0)
            gradients, normalizers = self._odds(active_weights, prior_rows)
            gradients *= (1 / normalizers)[:, None]
            gradients[np.arange(len(targets)), targets] -= 1
            self._descend(rows, active_weights, gradients, rate, damping)

    def _steps(
        self, features: np.ndarray, events: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weight row indices, prior row indices and targets for the class steps, then the slot steps."""
        width = self.priors.shape[1]
        classes, slots = np.divmod(events, width)
        prior_rows = np.concatenate([np.full(len(events), width), classes])
        return (
            self._rows(np.hstack([features, features]), prior_rows),
            prior_rows,
            np.concatenate([classes, slots]),
        )

    def _rows(self, features: np.ndarray, prior_rows: np.ndarray) -> np.ndarray:
        rows_per_template = len(self.weights) // len(CONTEXT_TEMPLATES)
        rows = (
            mix64(features + prior_rows.view(np.uint64)) & (rows_per_template - 1)
        ).view(np.int64)
        return rows + np.arange(len(CONTEXT_TEMPLATES))[:, None] * rows_per_template

    def _odds(
        self, active_weights: Iterable[np.ndarray], prior_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self.priors.take(prior_rows, axis=0)
        for template_weights in active_weights:
            logits += template_weights
        # Clip the logits so that the exponentials and their ratios stay within float32 range.
        exp_logits = np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
        return exp_logits, np.einsum("ij->i", exp_logits)

    def _log_chances(
        self,
        features: np.ndarray,
        prior_rows: np.ndarray,
        targets: np.ndarray,
        is_run_start: np.ndarray,
    ) -> np.ndarray:
        """Return each target's log probability, reusing the previous softmax where ``is_run_start`` is false."""
        run_starts = np.flatnonzero(is_run_start)
        probs = np.empty(len(targets), np.float32)
        bounds = np.append(run_starts, len(targets))
        for start in range(0, len(run_starts), _BATCH_TOKENS):
            batch = run_starts[start : start + _BATCH_TOKENS]
            rows = self._rows(features.take(batch, axis=1), prior_rows[batch])
            exp_logits, normalizers = self._odds(
                (self.weights.take(template_rows, axis=0) for template_rows in rows),
                prior_rows[batch],
            )
            steps = slice(bounds[start], bounds[start + len(batch)])
            run_indices = np.cumsum(is_run_start[steps]) - 1
            probs[steps] = (
                exp_logits[run_indices, targets[steps]] / normalizers[run_indices]
            )
        return np.log(probs)

    def _descend(
        self,
        rows: np.ndarray,
        active_weights: np.ndarray,
        gradients: np.ndarray,
        rate: float,
        damping: float,
    ) -> None:
        """Update each row, whose current values are in ``active_weights``, using the sum of its gradients.

        Most rows have a single gradient, so all are updated on that assumption and shared rows are then overwritten.
        """
        shared_rows, gradient_sums = _sum_shared_row_gradients(rows, gradients)
        shared_weights = self.weights.take(shared_rows, axis=0)
        shared_squares = self.squares.take(shared_rows)

        def apply_update(
            rows: np.ndarray,
            weights: np.ndarray,
            squares: np.ndarray,
            gradients: np.ndarray,
        ) -> None:
            weights += gradients * (-rate / np.sqrt(damping + squares))[:, None]
            _as_records(self.weights).put(rows, _as_records(weights))
            self.squares[rows] = squares

        squares = self.squares.take(rows) + np.einsum("ij,ij->i", gradients, gradients)
        for template_args in zip(rows, active_weights, squares, strict=True):
            apply_update(*template_args, gradients)
        apply_update(
            shared_rows,
            shared_weights,
            shared_squares + np.einsum("ij,ij->i", gradient_sums, gradient_sums),
            gradient_sums,
        )


def _round_robin_batches(
    features: np.ndarray, events: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Assign tokens to mini-batches round-robin and yield each batch's features and events."""
    stride = -(-len(events) // _BATCH_TOKENS)
    for chunk_start in range(0, stride, _BATCHES_PER_CHUNK):
        starts = np.arange(chunk_start, min(chunk_start + _BATCHES_PER_CHUNK, stride))
        indices = np.arange(0, len(events), stride)[:, None] + starts
        chunk_features = features.take(indices, axis=1, mode="clip")
        chunk_events = events.take(indices, mode="clip")
        for batch_index, size in enumerate(-(-(len(events) - starts) // stride)):
            yield chunk_features[:, :size, batch_index], chunk_events[
                :size, batch_index
            ]


def _as_records(matrix: np.ndarray) -> np.ndarray:
    """View each row as a single element, so that it is copied as one contiguous block."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")


def _sum_shared_row_gradients(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows used by multiple steps, most frequent first, and the sum of each row's gradients.

    This is several times faster than ``add.at``. Each pass adds four times as many gradients as the previous one to
    the rows that have some remaining, which always form a prefix of the result.
    """
    index_bits = len(gradients).bit_length()
    packed = (rows << index_bits | np.arange(len(gradients))).ravel()
    packed = np.sort(packed.astype(np.min_scalar_type(packed.max())))
    rows = packed >> index_bits
    order = packed & (2**index_bits - 1)
    bounds = np.flatnonzero(np.append(run_start_mask(rows), True))
    counts = bounds[1:] - bounds[:-1]
    shared_runs = np.flatnonzero(counts > 1)
    runs_by_count = shared_runs[
        np.argsort(-counts[shared_runs].astype(np.int16), kind="stable")
    ]
    run_starts = bounds[runs_by_count]
    counts = counts[runs_by_count]
    gradient_sums = gradients.take(order[run_starts], axis=0)
    num_summed = 1
    while num_pending := np.count_nonzero(counts > num_summed):
        offsets = np.arange(num_summed, min(4 * num_summed, counts[0]))
        valid_mask = offsets < counts[:num_pending, None]
        gradient_block = gradients.take(
            order.take((run_starts[:num_pending, None] + offsets) * valid_mask), axis=0
        )
        gradient_sums[:num_pending] += np.einsum(
            "rk,rkw->rw", valid_mask.astype(np.float32), gradient_block
        )
        num_summed *= 4
    return rows[run_starts], gradient_sums
