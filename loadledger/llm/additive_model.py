"""A generalized additive model with pairwise interactions (GA2M).

Follows Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions"
(2013). Cyclic boosting fits a shallow tree to one feature at a time, so each feature's trees sum to
a single lookup table over its bins. The feature pairs that best explain the residuals are then
fitted the same way, producing two-dimensional tables.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. ``ridge`` is an L2 penalty that shrinks low-support leaves."""

    bins: int = 48
    cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 20
    depth: int = 2
    rate: float = 0.1
    ridge: float = 3.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class AdditiveModel:
    """Models log-odds as an intercept plus one lookup table entry per feature or feature pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of every row, for each feature."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``features``."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def _split_sums(histogram: np.ndarray) -> list[np.ndarray]:
    """Return the sums over both halves (1D) or all four quadrants (2D) of each candidate split."""
    region_sums = [histogram]
    for axis in range(histogram.ndim):
        prefix_sums = [sums.cumsum(axis) for sums in region_sums]
        region_sums = prefix_sums + [
            sums.take([-1], axis) - sums for sums in prefix_sums
        ]
    return region_sums


def _fit_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit a tree to the histograms and return its per-bin Newton steps and gain (loss reduction).

    A feature pair's two splits are chosen jointly, as neither alone may reveal the interaction.
    """
    if depth <= 0 or not residuals.size:
        step = residuals.sum() / (hessians.sum() + ridge)
        return np.full(residuals.shape, step), step * residuals.sum()
    gains = sum(
        r**2 / (h + ridge)
        for r, h in zip(_split_sums(residuals), _split_sums(hessians))
    )
    splits = np.unravel_index(gains.argmax(), gains.shape)
    steps, gain = np.empty(residuals.shape), 0.0
    for child in product(
        *((slice(split + 1), slice(split + 1, None)) for split in splits)
    ):
        steps[child], child_gain = _fit_tree(
            residuals[child], hessians[child], depth - residuals.ndim, ridge
        )
        gain += child_gain
    return steps, gain


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    if not len(values):
        return np.empty(0)
    return np.unique(np.quantile(values, np.arange(1, num_bins) / num_bins))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, boosting: Boosting = Boosting()
) -> AdditiveModel:
    """Fit a model to 0/1 labels with logistic loss. With no training rows, it predicts 0.5."""
    edges = [_bin_edges(values, boosting.bins) for values in features.T]
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = AdditiveModel(edges, intercept, {})
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def fit_next_tree(term: Term) -> tuple[np.ndarray, float]:
        shape = tuple(len(edges[feature]) + 1 for feature in term)
        flat_bins = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = _sigmoid(log_odds)
        residuals, hessians = (
            np.bincount(flat_bins, weights, np.prod(shape)).reshape(shape)
            for weights in (labels - probs, probs * (1 - probs))
        )
        return _fit_tree(residuals, hessians, boosting.depth, boosting.ridge)

    def boost(terms: list[Term], cycles: int) -> None:
        for term in terms * cycles:
            step = boosting.rate * fit_next_tree(term)[0]
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step[tuple(bins[feature] for feature in term)]

    boost([(feature,) for feature in range(len(edges))], boosting.cycles)
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda pair: -fit_next_tree(pair)[1]
    )
    boost(ranked_pairs[: boosting.pairs], boosting.pair_cycles)
    return model
