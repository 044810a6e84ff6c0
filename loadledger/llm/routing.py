"""Learn a partitioning of a vector space from a bounded sample.

Follows Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor search"
(2020): split the sample's nearest-neighbour graph into balanced partitions, then train a classifier
to extend them to the whole space. As in the paper, large partitions are split once more using the
same method.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from loadledger.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

_SAMPLE_ROWS_PER_PART = 32
_GRAPH_DEGREE = 10
_GRAPH_BATCH_SIZE = 512
_SMOOTHING_STEPS = 40
_REFINING_STEPS = 20
_MAX_IMBALANCE = 1.1
_DESCENT_STEPS = 120


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def undivided(cls, dimensions: int) -> "Router":
        """Create a router that assigns every vector to a single partition."""
        return cls(np.zeros((dimensions, 1)), np.zeros(1))

    def log_chances(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of each partition for each unit vector."""
        logits = unit_vectors @ self.weights + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


class RouterTree:
    """A two-level router: ``root`` selects a region, and ``children`` subdivide some regions.

    Partitions are numbered consecutively across all regions, in region order.
    """

    def __init__(self, root: Router, children: Mapping[int, Router]):
        self.dimensions, n_regions = root.weights.shape
        default = Router.undivided(self.dimensions)
        self._top = root
        self._below = [children.get(region, default) for region in range(n_regions)]
        self._firsts = lengths_to_offsets(
            np.array([len(router.bias) for router in self._below])
        )
        self.partitions = int(self._firsts[-1])

    def home_partitions(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition within its most probable region."""
        unit_vectors = _l2_normalize(vectors)
        regions = self._top.log_chances(unit_vectors).argmax(axis=1)
        partition_ids = self._firsts[regions]
        for region in np.unique(regions):
            mask = regions == region
            partition_ids[mask] += (
                self._below[region].log_chances(unit_vectors[mask]).argmax(axis=1)
            )
        return partition_ids

    def ranked_partitions(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        unit_vectors = _l2_normalize(vectors)
        root_log_probs = np.repeat(
            self._top.log_chances(unit_vectors), np.diff(self._firsts), axis=1
        )
        child_log_probs = np.hstack(
            [router.log_chances(unit_vectors) for router in self._below]
        )
        return np.argsort(-(root_log_probs + child_log_probs), axis=1, kind="stable")


def neighbour_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges, in both directions, of the cosine k-nearest-neighbour graph."""
    unit_vectors = _l2_normalize(vectors)
    degree = min(_GRAPH_DEGREE + 1, len(vectors))
    neighbours = [
        np.argpartition(batch @ unit_vectors.T, -degree)[:, -degree:].copy()
        for batch in np.array_split(
            unit_vectors, len(unit_vectors) // _GRAPH_BATCH_SIZE + 1
        )
    ]
    src = np.repeat(np.arange(len(unit_vectors)), degree)
    dst = np.concatenate(neighbours).ravel()
    return np.append(src, dst), np.append(dst, src)


def _rank_within_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group, by ascending value."""
    order = np.lexsort((values, groups))
    ranks = np.empty(len(groups), np.int64)
    ranks[order] = concat_ranges(0, find_runs(groups[order])[1])
    return ranks


def _bisect(
    src: np.ndarray, dst: np.ndarray, labels: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Smooth ``values`` along each partition's internal edges, then bisect it at their median."""
    src, dst = src[labels[src] == labels[dst]], dst[labels[src] == labels[dst]]
    sizes = np.bincount(labels)
    degrees = np.bincount(src, minlength=len(labels))
    for _ in range(_SMOOTHING_STEPS):
        values = (values + np.bincount(src, values[dst], len(labels))) / (degrees + 1)
        values -= (np.bincount(labels, values) / sizes)[labels]
    return 2 * labels + (2 * _rank_within_groups(labels, values) >= sizes[labels])


def _count_neighbour_votes(
    src: np.ndarray, dst: np.ndarray, labels: np.ndarray, n_partitions: int
) -> np.ndarray:
    return np.bincount(
        src * n_partitions + labels[dst], minlength=len(labels) * n_partitions
    ).reshape(-1, n_partitions)


def partition_graph(
    src: np.ndarray, dst: np.ndarray, n_nodes: int, levels: int
) -> np.ndarray:
    """Assign nodes to ``2 ** levels`` partitions, each at most 10% larger than the mean.

    Recursive bisection produces equally sized partitions. Nodes are then moved to the partition
    with the most of their neighbours, subject to its remaining capacity.
    """
    rng = np.random.default_rng(0)
    labels = np.zeros(n_nodes, np.int64)
    n_partitions = 1 << levels
    for _ in range(levels):
        labels = _bisect(src, dst, labels, rng.normal(size=n_nodes))
    for _ in range(_REFINING_STEPS):
        votes = _count_neighbour_votes(src, dst, labels, n_partitions)
        gain = votes.max(axis=1) - votes[np.arange(n_nodes), labels]
        candidates = np.flatnonzero((gain > 0) & (rng.random(n_nodes) < 0.5))
        targets = votes[candidates].argmax(axis=1)
        capacity = int(_MAX_IMBALANCE * n_nodes / n_partitions) - np.bincount(
            labels, minlength=n_partitions
        )
        accepted = _rank_within_groups(targets, -gain[candidates]) < capacity[targets]
        labels[candidates[accepted]] = targets[accepted]
    return labels


def learn_router(sample: np.ndarray, n_partitions: int) -> Router:
    """Partition the sample's graph and train a router to predict neighbours' partitions.

    ``n_partitions`` is rounded down to a power of two with at least 32 sample rows per partition.
    """
    levels = min(n_partitions, len(sample) // _SAMPLE_ROWS_PER_PART).bit_length() - 1
    if levels < 1:
        return Router.undivided(sample.shape[1])
    src, dst = neighbour_graph(sample)
    votes = _count_neighbour_votes(
        src, dst, partition_graph(src, dst, len(sample), levels), 1 << levels
    )
    target_probs = (votes / votes.sum(axis=1, keepdims=True)).astype(np.float32)
    unit_vectors = _l2_normalize(sample)
    mean = unit_vectors.mean(axis=0)
    scale = max(
        np.linalg.norm(unit_vectors - mean, 2) / np.sqrt(len(unit_vectors)), 1e-6
    )
    inputs = np.column_stack(
        [(unit_vectors - mean) / scale, np.ones(len(unit_vectors))]
    ).astype(np.float32)
    weights, velocity = np.zeros((2, inputs.shape[1], 1 << levels), np.float32)
    for _ in range(_DESCENT_STEPS):
        logits = inputs @ weights
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        velocity = 0.9 * velocity + inputs.T @ (target_probs - probs) / len(inputs)
        weights += 2 * velocity
    coefficients = weights[:-1].astype(np.float64) / scale
    return Router(coefficients, weights[-1] - mean @ coefficients)
