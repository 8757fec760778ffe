"""Multisets (bags) of word shingles and their BagMinHash signatures (Ertl, 2018).

The probability that two signatures match in a given component equals the weighted Jaccard similarity of their bags:
the sum of the element-wise minimum counts divided by the sum of the element-wise maximum counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np

from polewright.llm.ngrams import (
    GOLDEN_GAMMA,
    mix64,
    positions_in_runs,
    run_starts,
    words,
)

_HALF_WORD_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class WeightedBags:
    """A batch of non-empty bags, stored as flat arrays of distinct elements and integer weights, grouped by bag."""

    elements: np.ndarray
    weights: np.ndarray
    owners: np.ndarray

    @classmethod
    def of_shingles(cls, texts: list[str], shingle_size: int) -> WeightedBags:
        """Build one bag of word shingles per text.

        A text shorter than ``shingle_size`` words becomes a single shingle. A text with no words is hashed verbatim.
        """
        tokens = words(texts)
        chunks = list(tokens.ngrams((shingle_size,)))
        shingles = _group_by_text(
            [chunk.values for chunk in chunks],
            [chunk.owners for chunk in chunks],
            len(texts),
        )
        word_lists = _group_by_text([tokens.values], [tokens.owners], len(texts))
        bags = [
            (
                np.sort(text_shingles)
                if len(text_shingles)
                else _hash64(text_words.tobytes() or text.encode())
            )
            for text, text_shingles, text_words in zip(texts, shingles, word_lists)
        ]
        elements = np.concatenate(bags)
        bag_ids = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
        starts = run_starts(elements, bag_ids)
        return cls(
            elements[starts], np.diff(starts, append=len(elements)), bag_ids[starts]
        )

    def sizes(self) -> np.ndarray:
        return np.add.reduceat(self.weights, run_starts(self.owners))

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint for each bag. Identical bags have the same fingerprint."""
        pairs = np.column_stack([self.elements, self.weights.astype(np.uint64)])
        return [
            blake2b(bag, digest_size=16).digest()
            for bag in np.split(pairs, run_starts(self.owners)[1:])
        ]

    def numbered(self) -> np.ndarray:
        """Return a distinct hash per occurrence of each element, reducing multiset intersection to set intersection."""
        occurrences = positions_in_runs(self.weights).astype(np.uint64)
        return (
            np.repeat(self.elements, self.weights) + occurrences * GOLDEN_GAMMA
        ).view(np.int64)

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Compute the signature matrix, with one row of ``num_hashes`` components per bag.

        Each weight level of each element has a Poisson process whose points are assigned to random components.
        Each component keeps the earliest point among the levels covered by the bag's weights. Levels are grouped
        into a hierarchy (1, 2, 3-4, 5-8, ...) with one process per node, and random bits map each point to a level
        within its node. The cost is therefore logarithmic in the weight. A process stops as soon as its arrival
        time exceeds the current minimum of every component of its bag.
        """
        depths = np.frexp(self.weights - 1)[1] + 1
        element_idx = np.repeat(np.arange(len(depths)), depths)
        node_idx = positions_in_runs(depths)
        levels_below = (1 << node_idx) >> 1
        rates = np.maximum(levels_below, 1)
        coverage = (self.weights[element_idx] - levels_below) / rates
        seeds, bag_ids = (
            mix64(self.elements[element_idx] + node_idx.astype(np.uint64)),
            self.owners[element_idx],
        )

        min_arrivals = np.full((self.owners[-1] + 1, num_hashes), np.inf)
        signatures = np.zeros(min_arrivals.shape, np.uint64)
        times, num_drawn = np.zeros(len(seeds)), 0
        while len(seeds):
            # Grow the batch size so that small bags, which need many points, finish in few iterations.
            counters = np.arange(
                num_drawn, num_drawn + 1 + num_drawn // 3, dtype=np.uint64
            )[:, None]
            points = mix64(seeds + counters * GOLDEN_GAMMA)
            wait_times = -np.log(
                ((points >> np.uint64(12)).view(np.int64) + 0.5) / 2.0**52
            )
            arrivals = times + np.cumsum(wait_times, axis=0) / rates
            random_bits = mix64(points)
            accepted = (random_bits & _LOW_32_MASK).view(np.int64) < coverage * 2.0**32
            slots = bag_ids * num_hashes + (
                (random_bits >> _HALF_WORD_BITS).view(np.int64) * num_hashes >> 32
            )

            times, slots, arrivals, points = (
                arrivals[-1],
                slots[accepted],
                arrivals[accepted],
                points[accepted],
            )
            np.minimum.at(min_arrivals.ravel(), slots, arrivals)
            min_idx = np.flatnonzero(arrivals == min_arrivals.ravel()[slots])
            signatures.ravel()[slots[min_idx]] = points[min_idx]

            active = np.flatnonzero(times < min_arrivals.max(axis=1)[bag_ids])
            seeds, bag_ids, rates, coverage, times = (
                arr[active] for arr in (seeds, bag_ids, rates, coverage, times)
            )
            num_drawn += len(counters)
        return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Component positions are mixed in to keep keys distinct across bands."""
    component_hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        component_hashes.reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def _group_by_text(
    values: list[np.ndarray], text_ids: list[np.ndarray], num_texts: int
) -> list[np.ndarray]:
    flat_values = np.concatenate([np.empty(0, np.uint64), *values])
    offsets = np.searchsorted(
        np.concatenate([np.empty(0, np.int32), *text_ids]), np.arange(num_texts + 1)
    )
    return [flat_values[start:stop] for start, stop in pairwise(offsets.tolist())]


def _hash64(data: bytes) -> np.ndarray:
    return np.frombuffer(blake2b(data, digest_size=8).digest(), np.uint64)
