"""Shingling, MinHash signatures and near-duplicate detection within a bounded batch of documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from ledgersieve.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Finds near-duplicates: documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    The false negative rate is at most ``miss_rate`` for a pair exactly at the threshold, and much lower for
    more similar pairs. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6
    seed: int = 0

    @property
    def min_collisions(self) -> int:
        """The minimum number of matching signature coordinates for a pair to be a candidate for verification."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    def shingle_sets(self, tokens: TokenizedTexts) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A non-empty text shorter than a shingle yields one."""
        vocab_bytes = tokens.vocabulary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        # Zero-pad each text so that its shingles do not extend into the next text.
        padding = self.shingle_words - 1
        padded = np.insert(hashes[tokens.ids], np.repeat(tokens.bounds[1:], padding), 0)
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            shingles = (
                shingles + padded[shift : shift + len(shingles)]
            ) * _HASH_MULTIPLIER
            shingles ^= shingles >> 32

        lengths = np.diff(tokens.bounds)
        starts = tokens.bounds[:-1] + padding * np.arange(len(lengths))
        ends = starts + np.maximum(lengths - padding, lengths > 0)
        return [
            _sorted_unique(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set, all zeros for an empty set.

        Each value also encodes its coordinate index as ``value % coordinates``.
        """
        shingles = np.concatenate(sets)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.coordinates, dtype=np.uint64
            )
            | 1
        )
        signatures = np.zeros((len(sets), self.coordinates), np.uint64)
        permuted = np.empty_like(shingles)
        for coordinate, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), offsets[non_empty]
            )
            signatures[non_empty, coordinate] = (
                min_hashes - min_hashes % self.coordinates + coordinate
            )
        return signatures.view(np.int64)

    def links(
        self,
        signatures: np.ndarray,
        sets: list[np.ndarray],
        initial_components: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield enough verified row pairs to connect all near-duplicates, given each row's initial component.

        Uses prefix filtering: a row merges only the posting lists of its rarest values, since any pair with
        enough collisions must share one of them. Rows in the same component are skipped. The long posting
        lists are never scanned: their collisions are counted by comparing the remaining rows' signatures.
        """
        min_collisions = self.min_collisions
        components = initial_components.copy()
        scorer = _JaccardScorer(sets, self.threshold)
        _, value_ids, frequencies = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        rarest_first = np.argsort(
            frequencies[value_ids] * len(frequencies) + value_ids, axis=1
        )
        prefixes = np.take_along_axis(
            value_ids, rarest_first[:, : self.coordinates - min_collisions + 1], axis=1
        )
        postings = np.argsort(prefixes, axis=None) // prefixes.shape[1]
        lengths = np.bincount(prefixes.ravel())
        starts = lengths_to_offsets(lengths)

        for row, prefix in enumerate(prefixes):
            hits = np.flatnonzero(
                np.bincount(postings[ranges(starts[prefix], lengths[prefix])])[:row]
            )
            hits = hits[components[hits] != components[row]]
            candidates = hits[
                np.count_nonzero(signatures[hits] == signatures[row], axis=1)
                >= min_collisions
            ]
            if len(verified := scorer.confirm(row, candidates)):
                matched_components, first_indices = np.unique(
                    components[verified], return_index=True
                )
                components[np.isin(components, matched_components)] = components[row]
                yield from (
                    (row, matched_row)
                    for matched_row in verified[first_indices].tolist()
                )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


class _JaccardScorer:
    """Exact one-to-many Jaccard comparison of full sets. Shingles unique to a set count only towards its size."""

    def __init__(self, sets: list[np.ndarray], threshold: float):
        self._threshold = Fraction(threshold).limit_denominator()
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        _, shingle_ids, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = frequencies[shingle_ids] > 1
        self._shared_sizes = np.bincount(
            offsets_to_segment_ids(lengths_to_offsets(self._sizes))[is_shared],
            minlength=len(sets),
        )
        shared_ids = shingle_ids[is_shared]
        self._shared = [
            shared_ids[start:end]
            for start, end in pairwise(lengths_to_offsets(self._shared_sizes))
        ]
        self._marks = np.full(len(frequencies), -1, np.int32)

    def confirm(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to ``row`` meets the threshold."""
        candidates = candidates[
            self._suffices(
                np.minimum(self._shared_sizes[candidates], self._shared_sizes[row]),
                row,
                candidates,
            )
        ]
        if not len(candidates):
            return candidates
        self._marks[self._shared[row]] = row
        in_intersection = (
            self._marks[
                np.concatenate(
                    [self._shared[candidate] for candidate in candidates.tolist()]
                )
            ]
            == row
        )
        intersection_sizes = np.add.reduceat(
            in_intersection,
            lengths_to_offsets(self._shared_sizes[candidates])[:-1],
            dtype=np.int64,
        )
        return candidates[self._suffices(intersection_sizes, row, candidates)]

    def _suffices(
        self, intersection_sizes: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[candidates] + self._sizes[row] - intersection_sizes
        return (
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
