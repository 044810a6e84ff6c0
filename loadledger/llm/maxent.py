"""A hashed maximum-entropy model of symbol sequences, with a class-factored softmax.

It follows Goodman, "Classes for fast maximum entropy training" (2001), with the hashed features of
Mikolov et al., "Strategies for training large scale neural network language models" (2011).
The depth of the class tree grows with the vocabulary, with frequent symbols near the root. Each
class has its own softmax over its children, so a prediction reads only a few short weight rows per
feature. A "choice" is one such softmax decision on the path from the root to a symbol.
"""

from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np

from loadledger.llm.arrays import mix, lengths_to_offsets, concat_ranges

_BATCH_TOKENS = 2048
_SCORING_TOKENS = 4096
# Number of choices whose weight rows fit in the CPU cache.
_CACHED_CHOICES = 768
_ALIGNMENT = 128
_BUFFERED_VALUES = 256
# For indices known to be in range: in a non-raising mode, ``take`` fills ``out`` without a copy.
_IN_RANGE = "wrap"
_RIVALS = 3
_FULL_STEPS_PER_BATCH = 4
_HASH_FACTOR = 1_000_003
_BEFORE_THE_TEXT = -1


def aligned_like(table: np.ndarray) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array with the shape and dtype of ``table``."""
    raw = np.empty(table.nbytes + _ALIGNMENT, np.uint8)
    start = -raw.ctypes.data % _ALIGNMENT
    return raw[start : start + table.nbytes].view(table.dtype.type).reshape(table.shape)


def _cache_sized_slices(choices: int) -> list[slice]:
    return [
        slice(start, start + _CACHED_CHOICES)
        for start in range(0, choices, _CACHED_CHOICES)
    ]


def _count_uses(
    weight_rows: np.ndarray, use_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a batch to ``use_counts`` in place.

    Return the learning-rate divisors and the flat indices of entries that share a weight row.
    """
    before, after = np.empty((2, *weight_rows.shape), np.float32)
    for template, template_rows in enumerate(weight_rows):
        use_counts.take(template_rows, out=before[template], mode=_IN_RANGE)
        np.add.at(use_counts, template_rows, np.float32(1))
        use_counts.take(template_rows, out=after[template], mode=_IN_RANGE)
    batch_counts = np.subtract(after, before, out=before).ravel()
    (shared,) = (batch_counts != 1).nonzero()
    damping = np.sqrt(after, out=after).ravel()
    damping[shared] = np.maximum(
        damping[shared], batch_counts[shared] / _FULL_STEPS_PER_BATCH
    )
    return damping.reshape(weight_rows.shape), shared


class ClassTree:
    """A hierarchical softmax tree in which each class has ``width`` child symbols or classes.

    As in Huffman coding, nodes with the lowest ``mass`` are merged first. Nodes of similar mass are
    grouped by ``sort_key``. A node's slot is ``class_index * width + child_index``.
    """

    def __init__(self, mass: np.ndarray, sort_key: np.ndarray, width: int):
        n_pad = -(len(mass) - 1) % (width - 1)
        mass = np.pad(mass, (0, n_pad)).astype(np.float64)
        sort_key = np.pad(sort_key, (0, n_pad))
        n_leaves = n_nodes = len(mass)
        pending = np.arange(n_leaves)
        children = []
        priors = []
        while len(pending) > 1:
            order = np.argsort(mass, kind="stable")
            n_merged = (
                np.count_nonzero(mass <= mass[order[:width]].sum()) // width * width
            )
            merged, rest = np.split(order, [n_merged])
            merged = merged[np.argsort(sort_key[merged], kind="stable")].reshape(
                -1, width
            )
            children.append(pending[merged].ravel())
            priors.append(mass[merged])
            pending = np.append(pending[rest], n_nodes + np.arange(len(merged)))
            mass = np.append(mass[rest], priors[-1].sum(axis=1))
            sort_key = np.append(sort_key[rest], sort_key[merged[:, 0]])
            n_nodes += len(merged)
        slots = np.full(n_nodes, -1, np.int32)
        slots[np.concatenate(children)] = np.arange(n_nodes - 1)
        self._symbol_seats, self._class_seats = np.split(slots, [n_leaves])
        self.priors = np.concatenate(priors, dtype=np.float32)

    def choices(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input position, class and child index of each choice on each symbol's path."""
        width = self.priors.shape[1]
        positions = [np.arange(len(symbols))]
        slots = [self._symbol_seats.take(symbols)]
        while len(positions[-1]):
            parent_slots = self._class_seats.take(slots[-1] // width)
            (non_root,) = (parent_slots >= 0).nonzero()
            positions.append(positions[-1].take(non_root))
            slots.append(parent_slots.take(non_root))
        slots = np.concatenate(slots)
        classes = slots // width
        return np.concatenate(positions), classes, slots - classes * width


@dataclass
class MaxEnt:
    """A maximum-entropy model on top of a unigram ``prior``, which holds each symbol's mass.

    Each entry of ``contexts`` is a feature template, given as the distances back to its words:
    ``(1, 2)`` is a trigram and ``(3,)`` skips two words. Each template hashes into its own rows of
    ``weights``. By default, ``classes`` is built from the prior alone.
    """

    contexts: tuple[tuple[int, ...], ...]
    prior: np.ndarray
    weights: np.ndarray
    classes: ClassTree | None = None

    def __post_init__(self):
        mass = self.prior.ravel()
        self.classes = self.classes or ClassTree(mass, mass, self.weights.shape[1])

    def features(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the base weight row per template and position. Classes are offsets from it."""
        starts = lengths_to_offsets(lengths)[:-1]
        n_buckets = len(self.weights) // len(self.contexts)

        def lag(values: np.ndarray, distance: int, fill_value: int) -> np.ndarray:
            shifted = np.roll(values, distance)
            shifted[concat_ranges(starts, np.minimum(lengths, distance))] = fill_value
            return shifted

        def to_bucket(contexts: np.ndarray) -> np.ndarray:
            hashed = mix(contexts)
            # NumPy divides by a constant much faster than it computes a remainder.
            hashed -= hashed // n_buckets * n_buckets
            return hashed.astype(np.int32)

        word_buckets, (padding_bucket,) = to_bucket(words), to_bucket(
            np.array([_BEFORE_THE_TEXT])
        )
        rows = np.empty((len(self.contexts), len(words)), np.int32)
        for template, distances in enumerate(self.contexts):
            if len(distances) == 1:
                rows[template] = lag(word_buckets, distances[0], padding_bucket)
            else:
                lagged = (
                    lag(words, distance, _BEFORE_THE_TEXT) for distance in distances
                )
                rows[template] = to_bucket(
                    reduce(lambda acc, x: acc * _HASH_FACTOR + x, lagged)
                )
        return rows

    def all_levels(
        self, rows: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the weight rows, symbol position, class and target child of every choice."""
        positions, classes, targets = self.classes.choices(symbols)
        n_buckets = len(self.weights) // len(self.contexts)
        weight_rows = rows.take(positions, axis=1)
        weight_rows += classes
        wrap_offsets = weight_rows // n_buckets
        wrap_offsets -= np.arange(len(rows), dtype=np.int32)[:, None]
        wrap_offsets *= n_buckets
        weight_rows -= wrap_offsets
        return (
            weight_rows.astype(np.intp),
            positions,
            classes.astype(np.intp),
            targets.astype(np.intp),
        )

    def log10_probabilities(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the exactly normalised log10 probability of each symbol, given its features."""
        return Scorer(self).log10_probabilities(rows, symbols)

    def learn(
        self, rows: np.ndarray, symbols: np.ndarray, use_counts: np.ndarray, rate: float
    ) -> None:
        """Run one shuffled epoch of mini-batch gradient descent.

        Uses sampled softmax over the target and a few negatives drawn uniformly from its class
        (Bengio and Senecal, 2003). A row's learning rate decays with the square root of its entry
        in ``use_counts``. Its total update per batch is capped at a few full steps.
        """
        rng = np.random.default_rng(len(symbols))
        order = rng.permutation(len(symbols))
        width = self.weights.shape[1]
        rows = rows.take(order, axis=1)
        symbols = symbols.take(order)
        with np.errstate():
            # Keep the buffer small: NumPy copies a slice's rows first if several fit in it.
            np.setbufsize(_BUFFERED_VALUES)
            for start in range(0, len(symbols), _BATCH_TOKENS):
                batch = slice(start, start + _BATCH_TOKENS)
                weight_rows, _, classes, targets = self.all_levels(
                    rows[:, batch], symbols[batch]
                )
                negatives = rng.integers(
                    width, size=(_RIVALS, len(targets)), dtype=np.uint16
                )
                choices = np.concatenate([targets[None], negatives], dtype=np.intp)
                priors = self.classes.priors.take(
                    classes * width + choices, mode=_IN_RANGE
                )
                damping, shared = _count_uses(weight_rows, use_counts)
                weight_rows *= width
                self._step(
                    weight_rows,
                    choices,
                    priors,
                    np.divide(-rate, damping, out=damping),
                    shared,
                )

    def _step(
        self,
        row_starts: np.ndarray,
        choices: np.ndarray,
        priors: np.ndarray,
        rates: np.ndarray,
        shared: np.ndarray,
    ) -> None:
        """Apply one batch update, computing all gradients from the pre-update weights.

        A row used by a single choice is updated immediately, while it is still in the CPU cache.
        Rows at the ``shared`` indices are updated last. ``priors`` and ``rates`` are overwritten.
        """
        # An unpickled array has its own dtype instance, which makes ``add.at`` ten times slower.
        weights = self.weights.view(np.float32).reshape(-1)
        grads, shared_rates = priors, rates.take(shared)
        rates.put(shared, 0)
        for chunk in _cache_sized_slices(choices.shape[1]):
            indices = row_starts[:, None, chunk] + choices[:, chunk]
            probs = np.exp(np.add.reduce(weights.take(indices, mode=_IN_RANGE)))
            probs *= priors[:, chunk]
            probs /= np.add.reduce(probs)
            probs[0] -= 1
            grads[:, chunk] = probs
            np.add.at(weights, indices.ravel(), (rates[:, None, chunk] * probs).ravel())
        choice_idx = shared % choices.shape[1]
        indices = row_starts.take(shared) + choices.take(choice_idx, axis=1)
        np.add.at(
            weights,
            indices.ravel(),
            (shared_rates * grads.take(choice_idx, axis=1)).ravel(),
        )


class Learner:
    """Holds a model's structure and one weight buffer that is reused across training runs.

    Reusing the buffer saves the OS from mapping and zeroing new memory for every run.
    """

    def __init__(self, model: MaxEnt):
        self._model = replace(model, weights=model.weights[:0])

    def start_from(self, weights: np.ndarray) -> MaxEnt:
        """Return the model with a copy of ``weights``, valid only until the next call."""
        if self._model.weights.shape != weights.shape:
            self._model.weights = aligned_like(weights)
        self._model.weights[:] = weights
        return self._model


class Scorer:
    """Scores symbols with a frozen model.

    The weights are exponentiated on first use, so each softmax only has to multiply them.
    """

    def __init__(self, model: MaxEnt):
        self._model = model

    @cached_property
    def _factors(self) -> MaxEnt:
        model, self._model = self._model, None
        factors = aligned_like(model.weights)
        for chunk in _cache_sized_slices(len(factors)):
            factors[chunk] = np.exp(model.weights[chunk])
        return replace(model, weights=factors)

    def features(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """See :meth:`MaxEnt.features`."""
        return self._factors.features(words, lengths)

    def log10_probabilities(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the exactly normalised log10 probability of each symbol, given its features."""
        factors = self._factors
        result = np.empty(len(symbols))
        width = factors.weights.shape[1]
        ones = np.ones(width, np.float32)
        row_starts = np.arange(_CACHED_CHOICES) * width
        scratch = aligned_like(np.empty((2, _CACHED_CHOICES, width), np.float32))
        for start in range(0, len(symbols), _SCORING_TOKENS):
            batch = slice(start, start + _SCORING_TOKENS)
            weight_rows, positions, classes, targets = factors.all_levels(
                rows[:, batch], symbols[batch]
            )
            probs = np.empty(len(targets), np.float32)
            for chunk in _cache_sized_slices(len(targets)):
                mass, factor = scratch[:, : len(targets[chunk])]
                factors.classes.priors.take(
                    classes[chunk], axis=0, out=mass, mode=_IN_RANGE
                )
                for template_rows in weight_rows[:, chunk]:
                    mass *= factors.weights.take(
                        template_rows, axis=0, out=factor, mode=_IN_RANGE
                    )
                probs[chunk] = mass.take(row_starts[: len(mass)] + targets[chunk]) / (
                    mass @ ones
                )
            result[batch] = np.bincount(positions, np.log10(probs, dtype=np.float64))
        return result
