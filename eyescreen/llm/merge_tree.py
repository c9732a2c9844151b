"""BPE merging with a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank << 32 | i`` for the pair starting at symbol ``i``, and each internal node stores the minimum of
its children. The root is therefore the leftmost lowest-rank pair. Merging it updates three leaves, each in O(log n).
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from eyescreen.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from eyescreen.llm.vocabulary import Vocabulary

_NO_PAIR = 2**63 - 1
_POSITION_MASK = 2**32 - 1
_TOMBSTONE = -1
# Pieces shorter than this are common and are merged in vectorized batches. Longer ones are rare and merged one by one.
_LONG_PIECE_THRESHOLD = 64


class Merges:
    """Applies a vocabulary's BPE merge rules to pieces represented as token ids."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self._ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(vocabulary.merges)
        }
        self._pairs = pd.Index(list(self._ranks), np.int64)
        self._pair_leaves = np.array(
            [*(rank << 32 for rank in self._ranks.values()), _NO_PAIR]
        )
        self._results = np.array(
            [ids[left + right] for left, right in vocabulary.merges], np.int64
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each piece until no mergeable pair remains. Takes and returns token ids and piece offsets."""
        symbols = symbols.astype(np.int64)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for height in np.unique(
            heights[(lengths > 1) & (lengths < _LONG_PIECE_THRESHOLD)]
        ):
            in_batch = heights == height
            indices = concat_ranges(starts[in_batch], lengths[in_batch])
            mask = np.arange(2**height) < lengths[in_batch, None]
            padded = np.full(mask.shape, _TOMBSTONE)
            padded[mask] = symbols[indices]
            symbols[indices] = self._merge_together(padded)[mask]
        for piece_index in np.flatnonzero(lengths >= _LONG_PIECE_THRESHOLD):
            indices = slice(offsets[piece_index], offsets[piece_index + 1])
            symbols[indices] = self._merge_alone(symbols[indices].tolist())
        is_live = symbols != _TOMBSTONE
        return symbols[is_live], lengths_to_offsets(row_sums(is_live, offsets))

    def _merge_alone(self, piece: list[int]) -> list[int]:
        """Merge a single piece, leaving ``_TOMBSTONE`` in place of each symbol merged into its predecessor."""
        width, symbols = len(piece), [*piece, _TOMBSTONE]
        next_pos = list(range(1, width + 2))
        prev_pos = list(range(-1, width))
        tree = [_NO_PAIR] * (2 * width)

        def update_leaf(position: int) -> None:
            rank = self._ranks.get(
                symbols[position] << 32 | symbols[next_pos[position]]
            )
            node = width + position
            min_value = _NO_PAIR if rank is None else rank << 32 | position
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        for position in range(width):
            update_leaf(position)
        while tree[1] != _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = (
                int(self._results[tree[1] >> 32]),
                _TOMBSTONE,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                update_leaf(position)
        return symbols[:-1]

    def _merge_together(self, rows: np.ndarray) -> np.ndarray:
        """Merge a batch with one piece and tree per row. Rows must be a power of two wide and end in ``_TOMBSTONE``."""
        width, symbols = rows.shape[1], rows.ravel()
        positions = np.arange(len(symbols))
        next_pos = np.minimum(positions + 1, positions[-1])
        prev_pos = np.maximum(positions - 1, 0)

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            return (
                self._pair_leaves[
                    self._pairs.get_indexer(symbols[pos] << 32 | symbols[next_pos[pos]])
                ]
                | pos
            )

        levels = [compute_leaves(positions).reshape(rows.shape)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels]).ravel()
        tree_offsets = np.arange(len(rows)) * 2 * width
        while len(tree_offsets := tree_offsets[trees[tree_offsets + 1] != _NO_PAIR]):
            roots = trees[tree_offsets + 1]
            left = roots & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = self._results[roots >> 32], _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.stack((prev_pos[left], left, right), axis=1).ravel()
            offset = (changed & -width) * 2
            node = width + (changed & (width - 1))
            trees[offset + node] = compute_leaves(changed)
            for _ in levels[1:]:
                left_child = offset + (node & -2)
                node >>= 1
                trees[offset + node] = np.minimum(
                    trees[left_child], trees[left_child + 1]
                )
        return symbols.reshape(rows.shape)
