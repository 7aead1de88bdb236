"""Shingling, MinHash signatures, LSH band keys and odd sketches for finding near-duplicates within a block.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples shared by two documents
cancel in the XOR of their sketches, so its population count (the Hamming distance) reflects only their differences.
The estimate becomes more precise as similarity increases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

# False-negative bounds at the threshold: probability of sharing no LSH band, and sketch margin in standard deviations.
BAND_MISS_PROBABILITY = 1e-6
SKETCH_MARGIN = 5.5

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class Sketcher:
    """Links texts whose shingles of ``shingle_words`` words have a Jaccard similarity of at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80
    n_samples: int = 192
    sketch_bits: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_samples, self.sketch_bits) < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Sizes must be positive, and a sketch must have a multiple of 64 bits."
            )
        if not 0 < self.min_percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")

    @cached_property
    def band_size(self) -> int:
        """The largest LSH band size that satisfies ``BAND_MISS_PROBABILITY`` for a pair at the threshold."""
        similarity = self.min_percent / 100
        sizes = range(1, self.n_samples + 1)
        valid_sizes = [
            size
            for size in sizes
            if (1 - similarity**size) ** (self.n_samples // size)
            <= BAND_MISS_PROBABILITY
        ]
        return max(valid_sizes, default=1)

    @cached_property
    def max_differing_bits(self) -> int:
        """The maximum Hamming distance between sketches at which a pair remains a candidate."""
        similarity = self.min_percent / 100
        expected_flips = 2 * self.n_samples * (1 - similarity)
        minhash_variance = similarity * (1 - similarity) / self.n_samples
        sketch_variance = (
            self.sketch_bits * math.expm1(4 * expected_flips / self.sketch_bits) / 4
            - expected_flips
        ) / (2 * self.n_samples) ** 2
        lower_bound = similarity - SKETCH_MARGIN * math.sqrt(
            minhash_variance + sketch_variance
        )
        return int(
            np.flatnonzero(
                self.estimate(np.arange(self.sketch_bits + 1)) >= lower_bound
            )[-1]
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. A text shorter than ``shingle_words`` forms one shingle."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        shingles = hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingles = (
                shingles * _ODD_MULTIPLIER + hashes[offset : offset + len(shingles)]
            )
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature, hashing each permutation's minimum together with the permutation index."""
        multipliers, offsets = self._permutations
        min_hashes = np.full(self.n_samples, 0xFFFFFFFF, np.uint32)
        values = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            permuted = multipliers * values[start : start + _SHINGLES_PER_STEP]
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return _mix64(np.arange(self.n_samples, dtype=np.uint64) << 32 | min_hashes)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        bands = signature[: self.n_samples - self.n_samples % self.band_size].reshape(
            -1, self.band_size
        )
        return bands.sum(axis=1).view(np.int64)

    def odd_sketch(self, signature: np.ndarray) -> np.ndarray:
        flip_counts = np.bincount(
            (signature % self.sketch_bits).astype(np.intp), minlength=self.sketch_bits
        )
        return np.packbits(flip_counts & 1).view(np.uint64)

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
        parity_bias = np.maximum(
            1 - 2 * hamming_distances / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )

    def spanning_links(
        self,
        shingle_sets: Sequence[np.ndarray],
        sketches: np.ndarray,
        labels: np.ndarray,
        n_left: int | None = None,
    ) -> Iterator[tuple[int, int]]:
        """Yield verified edges between component labels that form a spanning forest of the block's similarity graph.

        Sets with the same label are already connected and are never compared. Each edge merges two labels, so a block
        of near-duplicates takes one pass. If ``n_left`` is set, only the first ``n_left`` sets are compared with the rest.
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        labels = labels.copy()
        intersection_counter = _IntersectionCounter(shingle_sets)
        sketch_words = np.ascontiguousarray(sketches.T)
        for index in range(len(shingle_sets) - 1 if n_left is None else n_left):
            start = index + 1 if n_left is None else n_left
            candidates = start + np.flatnonzero(labels[start:] != labels[index])
            if len(candidates):
                hamming_distances = np.bitwise_count(
                    sketch_words.take(candidates, axis=1) ^ sketch_words[:, [index]]
                ).sum(axis=0)
                candidates = candidates[hamming_distances <= self.max_differing_bits]
            if len(candidates):
                intersection_sizes = intersection_counter.between(index, candidates)
                matches = candidates[
                    100 * intersection_sizes
                    >= self.min_percent
                    * (sizes[index] + sizes[candidates] - intersection_sizes)
                ]
                min_label, *merged_labels = sorted(
                    {labels[index].item(), *labels[matches].tolist()}
                )
                if merged_labels:
                    labels[np.isin(labels, merged_labels)] = min_label
                    yield from ((min_label, label) for label in merged_labels)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The odd multiplier and the offset for each affine permutation of the 32-bit integers."""
        seeds = _mix64(np.arange(1, self.n_samples + 1, dtype=np.uint64))[:, None]
        return (seeds >> 32).astype(np.uint32) | 1, seeds.astype(np.uint32)


class _IntersectionCounter:
    """Computes exact intersection sizes within a block. Shingles get dense IDs so a set can be stored as a bitmap."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]) -> None:
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        self.sets = np.split(shingle_ids, np.cumsum(self.sizes)[:-1])
        self.bitmap = np.zeros(len(unique_shingles), np.int32)

    def between(self, index: int, candidates: np.ndarray) -> np.ndarray:
        self.bitmap[self.sets[index]] = 1
        hits = self.bitmap.take(
            np.concatenate([self.sets[candidate] for candidate in candidates.tolist()])
        )
        self.bitmap[self.sets[index]] = 0
        return np.add.reduceat(
            hits,
            np.cumsum(self.sizes[candidates]) - self.sizes[candidates],
            dtype=np.int32,
        ).astype(int)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that every output bit depends on every input bit."""
    for _ in range(3):
        values = values * _ODD_MULTIPLIER
        values ^= values >> 32
    return values
