"""Vectorized hashing of characters, words and n-grams for a batch of texts, with no per-character Python loop."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

CHUNK_SIZE = 1 << 18

SPACE, SYMBOL, DIGIT, MARK, LETTER, CAPITAL = range(6)
_CLASS_OF_CATEGORY = {"Z": SPACE, "C": SPACE, "N": DIGIT, "M": MARK, "L": LETTER}

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so any subset of their bits can be used as a hash."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def buckets(values: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Map each value to one of ``2 ** bits`` buckets using multiply-shift hashing."""
    multiplier = mix64(np.array([seed + 1], np.uint64)) | np.uint64(1)
    return ((values * multiplier) >> np.uint64(64 - bits)).view(np.int64)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass(frozen=True)
class Units:
    """Characters, words or n-grams from a batch of texts, each with a 64-bit value and the index of its source text."""

    values: np.ndarray
    owners: np.ndarray

    def where(self, mask: np.ndarray) -> Units:
        return Units(self.values[mask], self.owners[mask])

    def ngrams(self, orders: Sequence[int]) -> Iterator[Units]:
        """Yield n-gram hashes for each n in ``orders``, in bounded chunks. N-grams never cross text boundaries."""
        for start in range(0, len(self.values), CHUNK_SIZE):
            chunk = slice(start, start + CHUNK_SIZE + max(orders) - 1)
            values = self.values[chunk]
            text_ids = self.owners[chunk]
            hashes = values + GOLDEN_GAMMA
            for order in range(1, max(orders) + 1):
                if order in orders:
                    count = min(len(hashes), CHUNK_SIZE)
                    start_text_ids = text_ids[:count]
                    end_text_ids = text_ids[order - 1 :][:count]
                    yield Units(hashes[:count], start_text_ids).where(
                        start_text_ids == end_text_ids
                    )
                hashes = hashes[:-1] * _MULTIPLIERS[0] + values[order:]


def extract_code_points(texts: Sequence[str]) -> tuple[Units, np.ndarray]:
    """Return the code points and their character classes, padding each text with a space on both sides."""
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )
    counts = np.bincount(code_points)
    class_lookup = np.zeros(len(counts), np.uint8)
    for code_point in np.flatnonzero(counts):
        category = unicodedata.category(chr(code_point))
        class_lookup[code_point] = (
            CAPITAL if category == "Lu" else _CLASS_OF_CATEGORY.get(category[0], SYMBOL)
        )
    return Units(code_points.view(np.uint64), text_ids), class_lookup[code_points]


def normalize_characters(texts: Sequence[str], min_class: int) -> Units:
    """Lowercase the texts and collapse each run of characters with a class below ``min_class`` into one space."""
    code_points, char_classes = extract_code_points([text.lower() for text in texts])
    is_token_char = char_classes >= min_class
    mask = is_token_char | np.roll(is_token_char, 1)
    mask[run_starts(code_points.owners)] = True
    return Units(
        np.where(is_token_char, code_points.values, np.uint64(ord(" "))),
        code_points.owners,
    ).where(mask)


def words(texts: Sequence[str]) -> Units:
    """Tokenize the texts into lowercased runs of letters and digits, and hash each token."""
    code_points, char_classes = extract_code_points([text.lower() for text in texts])
    return hash_runs(code_points, char_classes >= DIGIT)[0]


def hash_runs(
    code_points: Units, char_types: np.ndarray
) -> tuple[Units, np.ndarray, np.ndarray]:
    """Return the hash, start index and length of each run of characters of the same type, skipping type 0."""
    starts = run_starts(char_types)
    lengths = np.diff(starts, append=len(char_types))
    multipliers = mix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    sums = np.add.reduceat(
        code_points.values * multipliers[positions_in_runs(lengths)], starts
    )
    mask = char_types[starts] != 0
    return (
        Units(mix64(sums[mask]), code_points.owners[starts[mask]]),
        starts[mask],
        lengths[mask],
    )
