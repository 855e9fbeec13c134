"""Spaced seeds for approximate matching: hashes of a word window that each skip some of its positions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelrisk.llm.arrays import combine_hashes, hash_strings
from panelrisk.llm.words import lower_words

# Hash multipliers. Each maps a seed to one bit of the Bloom filter.
PROBE_FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``words`` consecutive words of a benchmark item, with up to ``substitutions`` replaced.

    A shorter item must match over its full length, with proportionally fewer substitutions. An item with fewer than
    ``min_words`` words is indistinguishable from a common phrase, so it must match exactly and is reported separately.
    """

    words: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if not (
            0 <= self.substitutions <= self.words - 2
            and 1 <= self.min_words <= self.words
        ):
            raise ValueError(
                "An overlap keeps two words or more, and min_words lies from 1 to words"
            )

    def allowed(self, width: int) -> int:
        """Return the maximum number of substitutions in a window of ``width`` words."""
        return (
            self.substitutions * width // self.words if width >= self.min_words else 0
        )

    def masks(self, width: int) -> list[tuple[range, range]]:
        """Return the window positions that each seed hashes.

        For k allowed substitutions, positions are assigned round-robin to k + 2 groups, and each pair of groups forms
        a mask. At least two groups always contain no substitution, so no overlap is missed.
        """
        n_groups = self.allowed(width) + 2
        return list(
            combinations(
                [range(start, width, n_groups) for start in range(n_groups)], 2
            )
        )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and the word count per text, ignoring case and all but letters, marks and digits."""
    words = lower_words(texts)
    normalized_vocab = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    words = words._replace(vocabulary=normalized_vocab).without_empty()
    return hash_strings(normalized_vocab)[words.codes], words.lengths


def window_seeds(
    hashes: np.ndarray, width: int, config: OverlapConfig
) -> Iterator[np.ndarray]:
    """Yield the seeds of all sliding windows for each mask. The caller must drop windows that cross a text boundary."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    by_group = {}
    for mask in config.masks(width):
        for positions in set(mask) - set(by_group):
            by_group[positions] = np.full(
                len(hashes), width << 32 | positions.start, np.uint64
            )
            for position in positions:
                by_group[positions] = combine_hashes(
                    by_group[positions], padded[position : position + len(hashes)]
                )
        yield combine_hashes(*(by_group[positions] for positions in mask))


def filter_bits(seeds: np.ndarray, multiplier: int, n_bits: int) -> np.ndarray:
    """Return each seed's bit index in a Bloom filter of ``n_bits`` bits. ``n_bits`` must be a power of two."""
    return (seeds * np.uint64(multiplier) >> np.uint64(65 - n_bits.bit_length())).view(
        np.int64
    )


def probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indexes of the seeds that the Bloom filter might contain."""
    indexes = None
    for multiplier in PROBE_FACTORS:
        bits = filter_bits(seeds, multiplier, 8 * len(bloom_filter))
        hits = np.flatnonzero(
            bloom_filter.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1
        )
        seeds = seeds[hits]
        indexes = hits if indexes is None else indexes[hits]
    return indexes
