"""Cumulative-link regression: P(grade >= g) = sigmoid(weights . features - threshold of g).

All grades share the weights and differ only in their ordered thresholds (McCullagh, "Regression
models for ordinal data", 1980). An L1 penalty keeps the weights sparse, so the thousands of
uninformative words in a long text add no noise to the few predictive ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from logwake.llm.batches import lengths_to_offsets

# Features enter the active set in order of gradient magnitude. The number added doubles each pass,
# until no inactive feature would reduce the penalised loss.
INITIAL_FEATURES = 32
MAX_PASSES = 12
STEPS_PER_PASS = 200
MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in COO format: ``rows``, ``columns`` and non-negative ``values``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def select(self, column_mask: np.ndarray) -> "SparseRows":
        """Select columns by boolean mask."""
        entry_mask = column_mask[self.columns]
        columns = (np.cumsum(column_mask) - 1)[self.columns[entry_mask]]
        shape = (self.shape[0], int(column_mask.sum()))
        return SparseRows(
            self.rows[entry_mask], columns, self.values[entry_mask], shape
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, thresholds between them, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the probability of each grade for each row."""
        cumulative = _sigmoid(
            features.dot(self.weights)[:, None] - _pad_thresholds(self.thresholds)
        )
        return cumulative[:, :-1] - cumulative[:, 1:]


def fit_ordinal(
    blocks: Sequence[SparseRows], grades: np.ndarray, penalty: float
) -> OrdinalModel:
    """Minimise the negative log-likelihood plus ``penalty`` times the L1 norm of the weights.

    Training examples are passed as row blocks, which are never concatenated in full.
    """
    classes, levels, counts = np.unique(grades, return_inverse=True, return_counts=True)
    cum_counts = np.cumsum(counts)[:-1]
    thresholds = np.log(cum_counts / (len(grades) - cum_counts))
    weights = np.zeros(blocks[0].shape[1])
    offsets = lengths_to_offsets([block.shape[0] for block in blocks])
    scores = np.zeros(len(grades))
    for pass_index in range(MAX_PASSES):
        score_grads, _ = _compute_gradients(scores, thresholds, levels)
        gradient = sum(
            block.transposed_dot(score_grads[offset:])
            for block, offset in zip(blocks, offsets)
        )
        gains = np.where(weights == 0, np.abs(gradient) - penalty, 0)
        candidates = np.flatnonzero(gains > 0)
        if not len(candidates):
            break
        active = weights != 0
        active[
            candidates[np.argsort(-gains[candidates])[: INITIAL_FEATURES << pass_index]]
        ] = True
        parts = [block.select(active) for block in blocks]
        features = SparseRows(
            np.concatenate(
                [part.rows + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.columns for part in parts]),
            np.concatenate([part.values for part in parts]),
            (len(grades), parts[0].shape[1]),
        )
        fitted, thresholds = _run_proximal_gradient(
            features, levels, weights[active], thresholds, penalty
        )
        weights[active], scores = fitted, features.dot(fitted)
    return OrdinalModel(classes, thresholds, weights)


def _run_proximal_gradient(
    features: SparseRows,
    levels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run accelerated proximal gradient descent, sizing steps by per-parameter curvature bounds."""
    row_sums = features.dot(np.ones(len(weights))) + 1
    weight_curvature = features.transposed_dot(row_sums) / 2
    level_sums = np.bincount(levels, row_sums)
    counts = np.bincount(levels)
    params = prev_params = np.concatenate([weights, thresholds])
    for step in range(STEPS_PER_PASS):
        lookahead = params + step / (step + 3) * (params - prev_params)
        weights, thresholds = lookahead[: len(weights)], _enforce_threshold_order(
            lookahead[len(weights) :]
        )
        score_grads, threshold_grads = _compute_gradients(
            features.dot(weights), thresholds, levels
        )
        weights = weights - features.transposed_dot(score_grads) / weight_curvature
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - penalty / weight_curvature, 0
        )
        curvature = (
            level_sums / 4 + 2 * counts / np.diff(_pad_thresholds(thresholds)) ** 2
        )
        thresholds = _enforce_threshold_order(
            thresholds - threshold_grads / (curvature[:-1] + curvature[1:])
        )
        params, prev_params = np.concatenate([weights, thresholds]), params
    return weights, thresholds


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss gradients with respect to each row's score and each threshold.

    For a row with score s whose grade lies between thresholds a and b, the loss is
    softplus(a - s) + softplus(s - b) - log(1 - e^(a-b)).
    """
    bounds = _pad_thresholds(thresholds)
    p_below = _sigmoid(bounds[levels] - scores)
    p_above = _sigmoid(scores - bounds[levels + 1])
    gaps = np.diff(bounds)
    gap_terms = np.bincount(levels) * np.exp(-gaps) / -np.expm1(-gaps)
    lower_terms = np.bincount(levels, p_below)
    upper_terms = np.bincount(levels, p_above)
    return (
        p_above - p_below,
        (lower_terms + gap_terms)[1:] - (upper_terms + gap_terms)[:-1],
    )


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _enforce_threshold_order(thresholds: np.ndarray) -> np.ndarray:
    spacing = MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - spacing) + spacing


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
