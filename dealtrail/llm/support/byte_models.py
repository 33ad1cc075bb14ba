"""Pairs of interpolated n-gram models over UTF-8 bytes, stored as log-likelihood ratios.

An n-gram of up to eight bytes is packed into one integer, with its last byte least significant.
Dropping the low byte gives its context; dropping the high byte gives its backoff n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

from dealtrail.errors import BadArgument
from dealtrail.llm.support import ragged

MAX_ORDER = 8
# Start padding and end-of-string marker. Neither byte occurs in valid UTF-8.
START, END = 0xFE, 0xFF


def validate_order(order: int) -> None:
    """Raise unless ``order`` is positive and its n-grams fit into a 64-bit integer."""
    if not 1 <= order <= MAX_ORDER:
        raise BadArgument(f"the order must lie between 1 and {MAX_ORDER}")


def byte_ngrams(
    data: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-string marker, with per-string bounds."""
    lengths = np.diff(bounds)
    padded_bounds = ragged.bounds_from_lengths(lengths + MAX_ORDER)
    padded = np.full(padded_bounds[-1] + MAX_ORDER, START, np.uint8)
    padded[ragged.ranges(padded_bounds[:-1] + MAX_ORDER - 1, lengths)] = data
    padded[padded_bounds[1:] - 1] = END
    windows = np.ndarray(padded_bounds[-1], ">u8", padded, strides=(1,))
    grams = windows[ragged.ranges(padded_bounds[:-1], lengths + 1)].astype(np.uint64)
    return ngram_suffixes(grams, order), bounds + np.arange(len(bounds))


def ngram_suffixes(grams: np.ndarray, length: int) -> np.ndarray:
    """Return the last ``length`` bytes of each n-gram."""
    return grams & (1 << 8 * length) - 1


def sum_ngram_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their sums for each column of ``counts``."""
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    sums = [
        np.bincount(inverse, col, len(unique_grams)).astype(counts.dtype)
        for col in counts.T
    ]
    return unique_grams, np.column_stack(sums)


class NgramLevel(NamedTuple):
    """Sorted n-grams of one order, with one column of unnormalised probability mass per model.

    ``kept`` is the mass assigned to the n-gram itself; ``passed`` is the mass reserved for backoff.
    """

    length: int
    grams: np.ndarray
    kept: np.ndarray
    passed: np.ndarray


class LikelihoodRatio:
    """Per-byte log-likelihood ratio of the second model to the first."""

    def __init__(self, levels: Iterable[NgramLevel]):
        """``levels`` must descend to unigrams, which back off to the uniform distribution.

        Low-order levels that are identical in both models cancel out and are not stored.
        """
        self._levels = []
        lower_grams = np.zeros(1, np.uint64)
        probs = np.full((1, 2), 1 / 256)
        for length, (grams, discounted_probs, weight, backoffs) in enumerate(
            _prune_levels(levels), 1
        ):
            lower_probs = probs[
                np.searchsorted(lower_grams, ngram_suffixes(grams, length - 1))
            ]
            lower_grams = grams
            probs = discounted_probs + weight * lower_probs
            if self._levels or len(backoffs) or (probs[:, 0] != probs[:, 1]).any():
                self._levels.append((length, _RatioLookup(grams, probs), backoffs))

    def of(self, grams: np.ndarray) -> np.ndarray:
        """Return the log ratio for each n-gram's last byte, given its longest observed context."""
        result = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, gram_lookup, backoffs in reversed(self._levels):
            grams = ngram_suffixes(grams, length)
            ratios, missing = gram_lookup.look_up(grams)
            result[pending] += ratios
            grams, pending = grams[missing], pending[missing]
            result[pending] += backoffs.look_up(grams >> 8)[0]
        return result


def _prune_levels(levels: Iterable[NgramLevel]) -> list[tuple]:
    """Return n-grams, discounted probabilities, backoff weights and a context lookup per level.

    Unigrams come first. Most n-grams are too rare to retain any mass, so backoff gives their exact
    probability. These are pruned unless a higher-order n-gram backs off to them.
    """
    tables = []
    retained_grams = np.empty(0, np.uint64)
    for length, grams, discounted_mass, backoff_mass in levels:
        bounds = ragged.run_bounds(grams >> 8)
        weight = ragged.totals(backoff_mass, bounds)
        weight[weight == 0] = 1
        total_mass = weight + ragged.totals(discounted_mass, bounds)
        weight /= total_mass
        keep_mask = discounted_mass.any(axis=1)
        keep_mask[np.searchsorted(grams, ngram_suffixes(retained_grams, length))] = True
        retained_grams = grams[keep_mask]
        context_ids = ragged.parent_indices(bounds)[keep_mask]
        weights_differ = weight[:, 0] != weight[:, 1]
        backoffs = _RatioLookup(
            grams[bounds[:-1][weights_differ]] >> 8, weight[weights_differ]
        )
        tables.insert(
            0,
            (
                retained_grams,
                discounted_mass[keep_mask] / total_mass[context_ids],
                weight[context_ids],
                backoffs,
            ),
        )
    return tables


class _RatioLookup:
    def __init__(self, keys: np.ndarray, pairs: np.ndarray):
        self._keys = pd.Index(keys)
        self._ratios = np.append(np.log(pairs[:, 1] / pairs[:, 0]), 0).astype(
            np.float32
        )

    def __len__(self) -> int:
        return len(self._keys)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's log ratio (0 if missing) and a mask of the missing keys."""
        indices = self._keys.get_indexer(keys)
        return self._ratios[indices], indices < 0
