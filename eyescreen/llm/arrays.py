"""NumPy helpers for ragged arrays: variable-length rows stored as a flat array plus offsets."""

from __future__ import annotations

import numpy as np

# SplitMix64 increment and multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def valid_window_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the start positions whose window fits within its row."""
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    is_valid = np.ones(offsets[-1], bool)
    is_valid[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_valid


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any interval. Intervals may overlap."""
    max_ends = np.zeros(size, np.int32)
    np.maximum.at(max_ends, starts, ends.astype(np.int32))
    return np.maximum.accumulate(max_ends, out=max_ends) > np.arange(
        size, dtype=np.int32
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a rolling hash of the window starting at each position, zero-padding past the end."""
    padded = np.concatenate((hashes, np.zeros(window_size - 1, np.uint64)))
    windows, length = padded, 1
    for bit in f"{window_size:b}"[1:]:
        windows = (
            windows[:-length] * np.uint64(pow(int(GOLDEN_GAMMA), length, 2**64))
            + windows[length:]
        )
        length *= 2
        if bit == "1":
            windows = windows[:-1] * GOLDEN_GAMMA + padded[length:]
            length += 1
    return mix64(windows)


def sliding_argmin(priorities: np.ndarray, window_size: int) -> np.ndarray:
    """Return the argmin of the window starting at each position, comparing the top 32 bits; leftmost on ties.

    Selection depends only on the window's values, so equal windows select the same relative position: their minimizer.
    """
    index_mask = np.uint64(2**32 - 1)
    packed_minima = (priorities & ~index_mask) | np.arange(
        len(priorities), dtype=np.uint64
    )
    length = 1
    while length < window_size:
        step = min(length, window_size - length)
        packed_minima[:-step] = np.minimum(packed_minima[:-step], packed_minima[step:])
        length += step
    return (packed_minima & index_mask).view(np.int64)
