"""Shingling, MinHash signatures and near-duplicate verification."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dealtrail.errors import BadArgument
from dealtrail.llm.support import ragged
from dealtrail.llm.support.words import GOLDEN, NOT_SPACE, mix64, ngrams, split_words

# Signatures store 16 bits per MinHash value; a collision can only add an extra candidate.
SIGNATURE_DTYPE = np.dtype("<u2")
# Standard deviations by which signature agreement may fall below its expected value at the threshold.
SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their sets of ``shingle_words``
    consecutive words reaches ``threshold``. A pair with similarity s shares none of the ``bands``
    with probability (1 - s ** band_rows) ** bands, about 1e-6 at the threshold with the defaults.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 36
    band_rows: int = 4

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise BadArgument(
                "the threshold must lie in (0, 1], and all counts must be positive"
            )

    @property
    def _hashes(self) -> int:
        return self.bands * self.band_rows

    def reaches_threshold(self, overlap, left_size, right_size):
        """Check the Jaccard threshold using exact integer arithmetic; accepts arrays or columns."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            overlap * threshold.denominator
            >= (left_size + right_size - overlap) * threshold.numerator
        )

    def buckets(self, signature_col: str) -> Column:
        """Return an array column with the LSH bucket key of each signature band."""
        band_bytes = self.band_rows * SIGNATURE_DTYPE.itemsize
        starts = range(1, self.bands * band_bytes, band_bytes)
        return F.array(
            *(
                F.xxhash64(F.lit(start), F.substring(signature_col, start, band_bytes))
                for start in starts
            )
        )

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes; too few words form a single shingle."""
        words = split_words(texts, NOT_SPACE)
        *_, shingles = ngrams(words.hashes, words.bounds, self.shingle_words)
        sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            hashes = np.sort(
                shingles[start:end][min(self.shingle_words, end - start) - 1 :]
            )
            sets.append(
                np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
            )
        return sets

    def sketch(self, texts: pa.Array) -> list:
        """Compute each text's shingle count, 128-bit shingle set digest and MinHash signature."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        starts = ragged.bounds_from_lengths(sizes)[:-1][sizes > 0]
        # Universal hash family a * x + b modulo 2 ** 64 with odd a, ordered by its high bits.
        seeds = mix64(
            np.arange(1, 2 * self._hashes + 1, dtype=np.uint64) * GOLDEN
        ).reshape(-1, 2)
        minhashes = np.zeros((len(sets), self._hashes), np.uint64)
        hashes = np.empty_like(shingles)
        for i, (multiplier, offset) in enumerate(seeds):
            np.multiply(shingles, multiplier | 1, out=hashes)
            hashes += offset
            minhashes[sizes > 0, i] = np.minimum.reduceat(hashes, starts)
        signatures = [row.tobytes() for row in mix64(minhashes).astype(SIGNATURE_DTYPE)]
        return [
            sizes,
            [xxh3_128_digest(shingle_set) for shingle_set in sets],
            signatures,
        ]

    def confirm(
        self,
        left_signatures: pa.Array,
        left_texts: pa.Array,
        right_signatures: pa.Array,
        right_texts: pa.Array,
    ) -> list:
        """Flag the pairs that pass both the signature prefilter and the exact Jaccard check."""
        is_match = self._plausible(
            self._minima(left_signatures), self._minima(right_signatures)
        )
        pairs = zip(
            *(
                self.shingle_sets(texts.filter(is_match))
                for texts in (left_texts, right_texts)
            )
        )
        is_match[np.flatnonzero(is_match)] = [
            self.reaches_threshold(
                len(np.intersect1d(left, right, True)), len(left), len(right)
            )
            for left, right in pairs
        ]
        return [is_match]

    def connect(self, tile: pa.Table) -> list:
        """Return a spanning forest of a tile's matches as ``label`` pairs (fewer edges than rows)."""
        edges = np.column_stack((tile["label"].to_numpy(), self._merged_labels(tile)))
        return list(np.unique(edges[edges[:, 0] != edges[:, 1]], axis=0).T)

    def recruit(self, tile: pa.Table) -> list:
        """Return ``pool``, ``node`` and new label for rows joining the head cluster (``follows``)."""
        in_head_cluster = tile["follows"].to_numpy()
        merged_labels = self._merged_labels(tile)
        is_new_member = (
            np.isin(merged_labels, merged_labels[in_head_cluster]) & ~in_head_cluster
        )
        pools, nodes, labels = (
            tile[name].to_numpy() for name in ("pool", "node", "label")
        )
        return [
            pools[is_new_member],
            nodes[is_new_member],
            np.repeat(labels[in_head_cluster][:1], is_new_member.sum()),
        ]

    def _merged_labels(self, tile: pa.Table) -> np.ndarray:
        """Return each row's ``label`` after merging matches between the first and last ``stripe``.

        Rows that are already known to be connected are not compared.
        """
        minhashes = self._minima(tile["signature"])
        sets = self.shingle_sets(tile["text"])
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        bounds = ragged.bounds_from_lengths(sizes)
        unique_shingles, shingle_ids = np.unique_inverse(np.concatenate(sets))
        last_seen_row = np.full(len(unique_shingles), -1, np.int32)
        labels = tile["label"].to_numpy().copy()
        stripes = tile["stripe"].to_numpy()
        is_pending = stripes == stripes.max()
        for row in np.flatnonzero(stripes == stripes.min()):
            is_pending[row] = False
            candidates = np.flatnonzero(is_pending & (labels != labels[row]))
            candidates = candidates[
                self._plausible(minhashes[candidates], minhashes[row])
            ]
            if not len(candidates):
                continue
            last_seen_row[shingle_ids[bounds[row] : bounds[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    shingle_ids[ragged.ranges(bounds[candidates], sizes[candidates])]
                ]
                == row
            )
            overlaps = ragged.totals(
                is_shared, ragged.bounds_from_lengths(sizes[candidates])
            )
            matches = candidates[
                self.reaches_threshold(overlaps, sizes[row], sizes[candidates])
            ]
            labels[np.isin(labels, labels[matches])] = labels[row]
        return labels

    def _minima(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return (
            ragged.flatten_bytes(signatures)[0]
            .view(SIGNATURE_DTYPE)
            .reshape(-1, self._hashes)
        )

    def _plausible(
        self, left_minhashes: np.ndarray, right_minhashes: np.ndarray
    ) -> np.ndarray:
        expected = self._hashes * self.threshold
        margin = SIGNATURE_MARGIN * sqrt(expected * (1 - self.threshold))
        return (
            np.count_nonzero(left_minhashes == right_minhashes, axis=1)
            >= expected - margin
        )
