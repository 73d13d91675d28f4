"""A generalised additive classifier with pairwise interactions (Lou et al., KDD 2013).

The log-odds are summed from lookup tables: one per binned feature and one per selected feature
pair. Each table is a sum of shallow trees, trained by cyclic boosting with a low learning rate so
that no feature absorbs the effect of correlated ones. Tables can be inspected and plotted directly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

_TREE_DEPTH = 2
# Shrinks the values of leaves with few samples towards zero.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted model with bin ``edges`` per feature and a log-odds table per main effect or pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, with shape (n_features, n_samples)."""
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Return each sample's log-odds: the intercept plus the contribution of every term."""
        total = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(bins[feature] for feature in term)]
        return total

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``features``."""
        return sigmoid(self.log_odds(self.bins(features)))


def fit_additive(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    max_bins: int = 64,
    pairs: int = 8,
    num_rounds: int = 60,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Boost all main effects, then the ``pairs`` interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = AdditiveModel(
        [_compute_bin_edges(column, max_bins) for column in features.T], intercept, {}
    )
    binned = model.bins(features)

    def flatten_bins(term: Term) -> tuple[np.ndarray, Term]:
        shape = tuple(len(model.edges[feature]) + 1 for feature in term)
        return np.ravel_multi_index(binned[list(term)], shape), shape

    def fit_tree(
        bin_ids: np.ndarray, shape: Term, probs: np.ndarray
    ) -> tuple[np.ndarray, float]:
        residual, hessian = (
            np.bincount(bin_ids, values, np.prod(shape)).reshape(shape)
            for values in (labels - probs, probs * (1 - probs))
        )
        tree = _fit_histogram_tree(residual, hessian, _TREE_DEPTH)
        return tree, (tree * residual).sum()

    def boost(terms: Sequence[Term]) -> None:
        log_odds = model.log_odds(binned)
        bins_by_term = {term: flatten_bins(term) for term in terms}
        for _ in range(num_rounds):
            for term, (bin_ids, shape) in bins_by_term.items():
                update = learning_rate * fit_tree(bin_ids, shape, sigmoid(log_odds))[0]
                model.tables[term] = model.tables.get(term, 0) + update
                log_odds += update.ravel()[bin_ids]

    boost([(feature,) for feature in range(len(binned))])
    probs = sigmoid(model.log_odds(binned))
    gains = {
        pair: fit_tree(*flatten_bins(pair), probs)[1]
        for pair in combinations(range(len(binned)), 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Combine quantile and equal-width bin edges so that sparse tails get their own bins."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, max_bins // 2 + 1)[1:-1]
    equal_width_edges = values.min() + fractions * np.ptp(values)
    return np.unique(
        np.concatenate([np.quantile(values, fractions), equal_width_edges])
    )


def _fit_histogram_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a regression tree on N-dimensional histograms and return the Newton step for each bin."""
    axes = [axis for axis, size in enumerate(residual.shape) if size > 1]
    if not depth or not axes:
        return np.full(residual.shape, residual.sum() / (hessian.sum() + _L2_PENALTY))
    _, split_index, axis = max(
        (*_find_best_split(residual, hessian, axis), axis) for axis in axes
    )
    children = zip(
        np.split(residual, [split_index], axis), np.split(hessian, [split_index], axis)
    )
    return np.concatenate(
        [_fit_histogram_tree(*child, depth - 1) for child in children], axis
    )


def _find_best_split(
    residual: np.ndarray, hessian: np.ndarray, axis: int
) -> tuple[float, int]:
    """Return the best split's gain and index. Ties from empty bins resolve to the middle split."""
    other_axes = tuple(other for other in range(residual.ndim) if other != axis)
    cum_resid = residual.sum(other_axes).cumsum()
    cum_hess = hessian.sum(other_axes).cumsum()
    gains = cum_resid**2 / (cum_hess + _L2_PENALTY) + (
        cum_resid[-1] - cum_resid
    ) ** 2 / (cum_hess[-1] - cum_hess + _L2_PENALTY)
    best_indices = np.flatnonzero(gains[:-1] == gains[:-1].max())
    return gains[best_indices[0]], best_indices[len(best_indices) // 2] + 1
