"""Remove repeated word sequences by iteratively doubling the n-gram length.

Every full-length window starts as a candidate, represented by its minimizer: the short n-gram in it with the smallest
hash. Identical windows therefore select the same n-gram, and adjacent windows usually share one. A global count finds
the n-grams that are repeated anywhere in the corpus, and all other candidates are pruned. The remaining n-grams are
doubled in length and counted again, until they span the full window or no candidates remain. For a 35-word window, the
n-gram lengths are 9, 18 and 35.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyescreen.llm.arrays import (
    interval_mask,
    sliding_argmin,
    mix64,
    row_indices,
    row_sums,
    find_runs,
    valid_window_mask,
    window_hashes,
)
from eyescreen.llm.columns import Fields
from eyescreen.llm.shards import SHARD_BYTES, ShardFingerprints, Shard, Shards
from eyescreen.llm.texts import TextBatch

# Shorter n-grams repeat by chance so often that counting them prunes few candidates.
_MIN_PART_LENGTH = 8


def level_lengths(window: int) -> list[int]:
    """Return the n-gram length for each level. Each is half of the next, rounded up."""
    return (
        [window]
        if window < 2 * _MIN_PART_LENGTH
        else [*level_lengths((window + 1) // 2), window]
    )


@dataclass(frozen=True)
class _Levels:
    lengths: list[int]
    bucket_count: int


class _Candidates:
    """A shard's candidate windows after ``completed_levels`` rounds of pruning, each with its representative n-gram."""

    def __init__(self, shard: Shard, levels: _Levels, completed_levels: int):
        self._levels = levels
        self._length = levels.lengths[0]
        self.window = levels.lengths[-1]
        self.texts = TextBatch.of(shard.rows["text"])
        self.words = self.texts.words()
        self._first_hashes = window_hashes(self.words.hashes(), self._length)
        self.starts = np.flatnonzero(valid_window_mask(self.words.offsets, self.window))
        self._parts = sliding_argmin(
            self._first_hashes, self.window - self._length + 1
        )[self.starts]
        for level in range(completed_levels):
            if not len(self.starts):
                break
            is_repeated = np.zeros(len(self.words.ids), bool)
            is_repeated[self._places()] = self.census().repeated(
                shard.messages.filter(pc.field("level") == level)
            )
            keep_mask = is_repeated[self._parts]
            self.starts, self._parts = self.starts[keep_mask], self._parts[keep_mask]
            if self._length < self.window:
                self._extend(levels.lengths[level + 1])

    def _places(self) -> np.ndarray:
        return np.flatnonzero(np.bincount(self._parts))

    def _extend(self, length: int) -> None:
        """Extend each n-gram to ``length`` words: to the right if it fits in its window, otherwise to the left."""
        left_starts = np.maximum(self._parts + self._length - length, self.starts)
        self._parts = np.where(
            self._parts + length <= self.starts + self.window, self._parts, left_starts
        )
        self._length = length

    def census(self) -> ShardFingerprints:
        """Compute each n-gram's fingerprint and bucket hash from the hashes of the first-level n-grams covering it."""
        positions = self._places()
        base_length = self._levels.lengths[0]
        fingerprints = bucket_hashes = self._first_hashes[
            positions + self._length - base_length
        ]
        for offset in range(0, self._length - base_length, base_length):
            hashes = self._first_hashes[positions + offset]
            fingerprints = mix64(fingerprints) ^ hashes
            bucket_hashes = mix64(bucket_hashes + hashes)
        return ShardFingerprints(fingerprints, bucket_hashes, self._levels.bucket_count)


def _collect_fingerprints(
    levels: _Levels, level: int, shard: Shard
) -> ShardFingerprints:
    return _Candidates(shard, levels, level).census()


def _remove_repeated_words(levels: _Levels, shard: Shard) -> Fields:
    duplicates = _Candidates(shard, levels, len(levels.lengths))
    texts, words = duplicates.texts, duplicates.words
    drop_mask = interval_mask(
        duplicates.starts, duplicates.starts + duplicates.window, len(words.ids)
    )
    run_starts, run_ends = find_runs(drop_mask, words.offsets)
    word_starts = np.append(
        find_runs(texts.in_word(), texts.offsets)[0], len(texts.data)
    )
    byte_ends = np.minimum(
        word_starts[run_ends], texts.offsets[row_indices(words.offsets)[run_starts] + 1]
    )
    deduplicated = texts.without(
        interval_mask(word_starts[run_starts], byte_ends, len(texts.data))
    )
    return {
        "n_words": words.counts,
        "n_removed": row_sums(drop_mask, words.offsets),
        "kept_text": deduplicated.to_arrow(),
    }


def without_repeated_windows(
    docs: DataFrame, window: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words in ``text`` that occurs more than once in the corpus.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, which omits each removed word and its trailing whitespace. Words
    are compared by hash, without normalization. All occurrences are removed, including the first and any that overlap
    within a text. Each row is a separate document regardless of its id, so duplicate rows match each other. Null texts
    are treated as empty, and texts shorter than the window are unchanged.

    Each task holds ``shard_bytes`` of text (or a single longer text) in memory at a time.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    shards = Shards(docs, shard_bytes)
    levels = _Levels(level_lengths(window), shards.group_count())
    flags_df = None
    for level in range(len(levels.lengths)):
        level_flags_df = shards.ask(
            partial(_collect_fingerprints, levels, level), flags_df
        ).withColumn("level", F.lit(level))
        flags_df = (
            level_flags_df if flags_df is None else flags_df.unionByName(level_flags_df)
        )
    return shards.with_fields(
        partial(_remove_repeated_words, levels),
        "n_words long, n_removed long, kept_text string",
        flags_df,
    )
