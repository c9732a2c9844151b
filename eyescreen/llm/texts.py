"""Vectorized text batches within a task: bytes, code points and words as arrays, with no per-item Python objects."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from eyescreen.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@cache
def categories() -> np.ndarray:
    """Return a lookup table from code point to Unicode category, such as ``b"Lu"``."""
    category_codes = "".join(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    )
    return np.frombuffer(category_codes.encode(), "S2")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all code points, and the per-text offsets into it."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return code_points(str(self.data, "utf-8")), self.offsets - np.searchsorted(
            continuations, self.offsets
        )

    def ascii_lower(self) -> TextBatch:
        return TextBatch(
            self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32),
            self.offsets,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text, computed by summing the hashes of its (position, byte) pairs."""
        return row_sums(
            mix64(concat_ranges(0, np.diff(self.offsets)) << 8 | self.data),
            self.offsets,
            np.uint64,
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes matched by :data:`WORD_PATTERN`, i.e. everything except ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def without(self, drop_mask: np.ndarray) -> TextBatch:
        """Return a new batch without the bytes flagged in ``drop_mask``."""
        return TextBatch(
            self.data[~drop_mask],
            self.offsets - lengths_to_offsets(row_sums(drop_mask, self.offsets)),
        )

    def words(self) -> WordBatch:
        in_word = self.in_word()
        starts, ends = find_runs(in_word, self.offsets)
        encoded = (
            TextBatch(self.data[in_word], lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        return WordBatch(
            encoded.indices.to_numpy(),
            np.searchsorted(starts, self.offsets),
            encoded.dictionary,
        )


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words: ``ids[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices for text ``i``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word. Unlike word ids, hashes are stable across batches."""
        return TextBatch.of(self.vocabulary).hashes()[self.ids]
