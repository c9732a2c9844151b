"""Word shingling: shingle hashes, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from eyescreen.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    window_hashes,
)
from eyescreen.llm.columns import Fields
from eyescreen.llm.texts import TextBatch

# A signature is a list of 64-bit words (LSH bands). Each packs this many 16-bit MinHash values, most significant first.
VALUES_PER_WORD = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least ``percent`` percent over shingles of ``words`` words.

    Only ASCII letters are lowercased. A text shorter than the shingle size is a single shingle, and a text without
    words has none. ``miss_chance`` is the maximum probability that a pair exactly at the threshold never becomes a
    candidate (the false negative rate).
    """

    words: int = 5
    percent: int = 75
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "Shingles need a word or more, percent lies in (0, 100] and miss_chance in (0, 1)."
            )

    @property
    def trees(self) -> int:
        """Number of LSH bands needed for a pair at the threshold to match on at least one, given ``miss_chance``."""
        band_match_prob = min(self.percent / 100, 0.99) ** VALUES_PER_WORD
        return max(
            math.ceil(math.log(self.miss_chance) / math.log1p(-band_match_prob)), 2
        )

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct shingle hashes, and the per-text offsets into it."""
        words = TextBatch.of(texts).ascii_lower().words()
        padding = self.words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        counts = np.maximum(words.counts - padding, words.counts > 0)
        hashes = window_hashes(padded, self.words)[
            concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = run_start_mask(hashes)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return hashes[is_first_occurrence], lengths_to_offsets(
            row_sums(is_first_occurrence, offsets)
        )

    def sizes(self, texts: pa.Array) -> Fields:
        return {"n_shingles": np.diff(self.hashes(texts)[1])}

    def signatures(self, texts: pa.Array) -> Fields:
        """Compute each text's MinHash ``signature``, which is empty for a text without shingles."""
        hashes, offsets = self.hashes(texts)
        values = hashes.astype(np.uint32)
        sizes = np.diff(offsets)
        multipliers = mix64(np.arange(self.trees * VALUES_PER_WORD)).astype(
            np.uint32
        ) | np.uint32(1)
        minhashes = [
            np.minimum.reduceat(values * multiplier, offsets[:-1][sizes > 0])
            for multiplier in multipliers
        ]
        bands = (
            mix64(np.stack(minhashes, axis=1)).astype(np.uint16).ravel().view(np.int64)
        )
        return {
            "signature": pa.ListArray.from_arrays(
                lengths_to_offsets((sizes > 0) * self.trees), bands
            )
        }

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.words, len(words)))),
                strict=False,
            )
        )

    def links(self, left_text: bytes, right_text: bytes) -> bool:
        """Check whether the exact Jaccard similarity of the two texts' shingle sets meets the threshold."""
        left = self._shingles(left_text)
        right = self._shingles(right_text)
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )
