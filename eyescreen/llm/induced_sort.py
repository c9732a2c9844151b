"""Build a suffix array and its longest common prefix (LCP) array by induced sorting with external priority queues.

A suffix is *S-type* if the next suffix is greater, and *L-type* otherwise; an S-type suffix preceded by an L-type one
is *LMS* (leftmost S-type). Given the sorted LMS suffixes, an ascending pass sorts the L-type suffixes: it pops the
smallest suffix from the queue and pushes the one that starts a symbol earlier. A descending pass then does the same for
the S-type suffixes. The LMS suffixes are sorted by ranking the LMS substrings and recursing on the string of ranks.

Each queue item packs a position and its LCP with the previous item, and items are processed in blocks. Data that
exceeds the memory budget spills to disk: the queue as runs, the text-sized arrays as memory-mapped files.
See Nong, Zhang and Chan (2009), Fischer (2011) on the LCP array, and Bingmann, Fischer and Osipov (2013) on the queues.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from eyescreen.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from eyescreen.llm.spilling import SpillingQueue, SpooledArray, blocks, spillable_zeros

MAX_LCP = 2**15 - 2

_LCP_BITS = 16
_LEAST_LANE_SIZE, _WANTED_LANES = 2**14, 64


def _tie_mask(is_first: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted items with duplicate keys, given a mask of each key's first occurrence."""
    return ~(is_first & np.append(is_first[1:], True))


class _LcpTracker:
    """Computes LCP values, capped at ``max_lcp``, for the suffixes pushed during an induction pass."""

    def __init__(self, text: np.ndarray, max_lcp: int, budget: int):
        padded = spillable_zeros(len(text) + max_lcp, text.dtype, budget)
        padded[: len(text)] = text
        self._windows = sliding_window_view(padded, max_lcp + 1)
        self._limit = max_lcp
        self._block = budget // max_lcp + 1

    def start_sweep(self, n_priorities: int) -> None:
        self._least_since_push = np.full(n_priorities, -1, np.int16)

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute LCPs directly from the text. Only needed for LMS suffixes and at L-type/S-type boundaries."""
        lcps = np.empty(len(left), np.int64)
        for start, end in blocks(len(left), self._block):
            mismatches = (
                self._windows[left[start:end]] != self._windows[right[start:end]]
            )
            mismatches[:, -1] = True
            lcps[start:end] = mismatches.argmax(axis=1)
        return np.minimum(lcps, len(self._windows) - np.maximum(left, right))

    def induce(
        self,
        lcps: np.ndarray,
        sources: np.ndarray,
        starts: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Induce the LCP of suffixes pushed consecutively to one priority: 1 + the minimum LCP popped between them.

        ``sources`` index the popped ``lcps``, in groups that begin at ``starts`` and push to priorities ``targets``.
        """
        padded = np.append(lcps, np.int16(self._limit))
        range_min = np.roll(np.minimum.reduceat(padded, sources + 1), 1)
        range_min[starts] = np.minimum(
            self._least_since_push[targets],
            np.minimum.accumulate(lcps)[sources[starts]],
        )
        tail_min = np.minimum.accumulate(padded[::-1])[::-1]
        np.minimum(self._least_since_push, tail_min[0], out=self._least_since_push)
        self._least_since_push[targets] = tail_min[sources[np.roll(starts, -1) - 1] + 1]
        return np.minimum(range_min + 1, self._limit)


class _InductionPass:
    """One induced-sorting pass. A bucket's even priority holds its induced suffixes, the next odd one its seeds."""

    def __init__(
        self, level: _RecursionLevel, descending: bool, lcp_tracker: _LcpTracker | None
    ):
        self._level = level
        self._descending = descending
        self._prefixes = lcp_tracker
        self._top = 2 * len(level.lane_widths) - 1
        self._queue = SpillingQueue(level.budget)
        # Position -1 is outside the text, so give it an odd priority, which is never induced.
        level.kinds[-1] = not descending
        if lcp_tracker:
            lcp_tracker.start_sweep(self._top + 1)

    def _priorities(self, positions: np.ndarray) -> np.ndarray:
        kinds = self._level.kinds.take(positions)
        return self._top - kinds if self._descending else kinds

    def _push(
        self,
        items: np.ndarray,
        priorities: np.ndarray,
        indices: np.ndarray,
        lcps: np.ndarray | None,
    ) -> None:
        indices = indices.take(np.argsort(priorities.take(indices), kind="stable"))
        items = items.take(indices)
        priorities = priorities.take(indices)
        starts = np.flatnonzero(run_start_mask(priorities))
        targets = priorities[starts]
        if lcps is not None:
            items |= self._prefixes.induce(lcps, indices, starts, targets)
        for target, (start, end) in zip(
            targets.tolist(), pairwise([*starts.tolist(), len(items)]), strict=True
        ):
            self._queue.push(target, items[start:end])

    def _induce(self, items: np.ndarray, min_priority: int) -> None:
        predecessors = (items >> _LCP_BITS) - 1
        priorities = self._priorities(predecessors)
        indices = np.flatnonzero((priorities & 1 == 0) & (priorities >= min_priority))
        self._push(
            predecessors << _LCP_BITS,
            priorities,
            indices,
            items.astype(np.int16) if self._prefixes else None,
        )

    def _settle_lane(self, priority: int) -> np.ndarray:
        """Sort an entire bucket of rare symbols, including the suffixes it would induce into itself.

        Induced suffixes are ordered by first symbol, then by their source suffix's rank, using pointer doubling.
        """
        empty = np.empty(0, np.int64)
        induced, seeds = (
            np.concatenate([empty, *self._queue.drain(priority + parity)])
            for parity in (0, 1)
        )
        frontiers = [np.concatenate((induced, seeds)) >> _LCP_BITS]
        sources = [np.arange(len(frontiers[0]))]
        offset = 0
        while len(
            in_bucket := np.flatnonzero(self._priorities(frontiers[-1] - 1) == priority)
        ):
            sources.append(offset + in_bucket)
            offset += len(frontiers[-1])
            frontiers.append(frontiers[-1][in_bucket] - 1)
        positions = np.concatenate(frontiers)
        pointers = np.concatenate(sources)
        queue_order = np.full(len(positions), len(induced))
        queue_order[: len(frontiers[0])] = np.delete(
            np.arange(len(frontiers[0]) + 1), len(induced)
        )
        symbols = self._level.text.take(positions)
        keys = (-symbols if self._descending else symbols) * (
            len(positions) + 1
        ) + queue_order
        order, ranks, unresolved = (np.arange(len(positions)) for _ in range(3))
        while len(unresolved):
            key_order = np.argsort(keys)
            order[unresolved] = indices = order.take(unresolved.take(key_order))
            is_first = run_start_mask(keys.take(key_order))
            ranks[indices] = np.maximum.accumulate(unresolved * is_first)
            tied = np.flatnonzero(_tie_mask(is_first))
            unresolved = unresolved[tied]
            indices = indices[tied]
            keys = ranks[indices] * len(positions) + ranks[pointers[indices]]
            pointers[indices] = pointers[pointers[indices]]
        return positions[order] << _LCP_BITS

    def run(self, seeds: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the seed suffixes and all suffixes induced from them, in this pass's sort order."""
        level = self._level
        with self._queue as queue:
            for items in seeds:
                self._push(
                    items,
                    self._priorities(items >> _LCP_BITS),
                    np.arange(len(items)),
                    None,
                )
            if not self._descending:
                self._induce(np.array([len(level.text) << _LCP_BITS]), 0)
            for bucket, width in enumerate(
                level.lane_widths[:: -1 if self._descending else 1].tolist()
            ):
                if width > 1:
                    items = self._settle_lane(2 * bucket)
                    self._induce(items, 2 * bucket + 2)
                    yield items
                    continue
                last = None
                for items in queue.drain(2 * bucket):
                    self._induce(items, 2 * bucket)
                    last = items[-1:] >> _LCP_BITS
                    yield items
                for items in queue.drain(2 * bucket + 1):
                    if self._prefixes and last is not None:
                        first, items = items[:1] >> _LCP_BITS, items.copy()
                        items[:1], last = (
                            first << _LCP_BITS | self._prefixes.compare(first, last),
                            None,
                        )
                    self._induce(items, 2 * bucket)
                    yield items


class _RecursionLevel:
    """The text at one recursion level. ``bounds`` split its alphabet into buckets of one symbol or many rare ones."""

    def __init__(self, text: np.ndarray, bounds: np.ndarray, budget: int):
        self.text = text
        self.lane_widths = np.diff(bounds)
        self.budget = budget
        # Encoded as 2 * bucket, plus 1 for an S-type suffix. The extra last slot represents position -1.
        self.kinds = spillable_zeros(
            len(text) + 1, np.min_scalar_type(2 * len(bounds)), budget
        )
        next_symbol, next_is_s = -1, False
        for start, end in reversed(blocks(len(text), budget)):
            symbols = text[start:end]
            diffs = np.diff(symbols.astype(np.int64), append=next_symbol)
            edges = np.flatnonzero(diffs)
            is_s = np.repeat(
                np.append(diffs[edges] > 0, next_is_s),
                np.diff(edges, prepend=-1, append=len(diffs) - 1),
            )
            buckets = (
                symbols
                if len(bounds) > bounds[-1]
                else bounds.searchsorted(symbols, "right") - 1
            )
            self.kinds[start:end] = 2 * buckets.astype(self.kinds.dtype) + is_s
            next_symbol, next_is_s = int(symbols[0]), is_s[0]
        lms = SpooledArray(np.int64, budget)
        for start, end in blocks(len(text), budget):
            lms.append(self._only_valleys(np.arange(start, end)))
        self._valleys = lms.finish()

    def _rises(self, positions: np.ndarray) -> np.ndarray:
        return self.kinds.take(positions) & 1 == 1

    def _only_valleys(self, positions: np.ndarray) -> np.ndarray:
        return positions.compress(
            self._rises(positions) & ~self._rises(positions - 1) & (positions > 0)
        )

    def _induced(
        self, lms: np.ndarray, lcp_tracker: _LcpTracker | None, *, complete: bool
    ) -> Iterator[np.ndarray]:
        """Induce the suffixes in descending order. They are fully sorted only if ``lms`` is in ascending suffix order.

        If ``complete`` is false, omit the L-type suffixes that do not induce an S-type suffix.
        """

        def pack_lms_block(start: int, end: int) -> np.ndarray:
            items = lms[start:end] << _LCP_BITS
            if lcp_tracker:
                first = max(start, 1)
                items[first - start :] |= lcp_tracker.compare(
                    lms[first:end], lms[first - 1 : end - 1]
                )
            return items

        def reverse_block(start: int, end: int) -> np.ndarray:
            items = l_type_items[start:end] >> _LCP_BITS << _LCP_BITS
            next_lcps = l_type_items[start + 1 : end + 1].astype(np.int16)
            items[: len(next_lcps)] |= next_lcps
            return items[::-1]

        spool = SpooledArray(np.int64, self.budget)
        seeds = (pack_lms_block(*block) for block in blocks(len(lms), self.budget))
        for items in _InductionPass(self, False, lcp_tracker).run(seeds):
            positions = items >> _LCP_BITS
            spool.append(
                items.compress(
                    ~self._rises(positions) & (complete or self._rises(positions - 1))
                )
            )
        l_type_items = spool.finish()
        seeds = (
            reverse_block(*block)
            for block in reversed(blocks(len(l_type_items), self.budget))
        )
        return _InductionPass(self, True, lcp_tracker).run(seeds)

    def _stretches_differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the LMS substrings at each pair of indices differ. The last substring is always unique."""
        lms, last = self._valleys, len(self._valleys) - 1
        lengths, right_lengths = (
            lms[np.minimum(side + 1, last)] - lms[side] for side in (left, right)
        )
        differs = lengths != right_lengths
        left, right, lengths = (
            lms[left[~differs]],
            lms[right[~differs]],
            lengths[~differs] + 1,
        )
        mismatches = self.text.take(concat_ranges(left, lengths)) != self.text.take(
            concat_ranges(right, lengths)
        )
        differs[~differs] = row_sums(mismatches, lengths_to_offsets(lengths)) > 0
        return differs

    def _stretches_by_induction(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS indices sorted by substring, and whether each substring differs from the previous one.

        Inducing from unsorted LMS suffixes gives this order. They are never adjacent, so ``position >> 1`` is unique.
        """
        n_lms, budget = len(self._valleys), self.budget
        spool = SpooledArray(np.int64, budget)
        lms_index = spillable_zeros(len(self.text) // 2 + 1, np.int64, budget)
        for start, end in blocks(n_lms, budget):
            lms_index[self._valleys[start:end] >> 1] = np.arange(start, end)
        for items in self._induced(self._valleys, None, complete=False):
            spool.append(lms_index[self._only_valleys(items >> _LCP_BITS) >> 1])
        order = spool.finish()[::-1]
        differs = spillable_zeros(n_lms, bool, budget)
        for start, end in blocks(n_lms - 1, budget):
            differs[start + 1 : end + 1] = self._stretches_differ(
                order[start:end], order[start + 1 : end + 1]
            )
        differs[0] = True
        return order, differs

    def _stretches_by_radix(self) -> tuple[np.ndarray, np.ndarray]:
        """In-memory equivalent of ``_stretches_by_induction``: radix sort on symbols packed into 63-bit keys."""
        lms, text_length = self._valleys, len(self.text)
        bits = (2 * int(self.lane_widths.sum())).bit_length()
        lengths = np.diff(lms, append=text_length) + 1
        differs = np.zeros(len(lms), bool)
        depth = 0
        order = np.arange(len(lms))
        unresolved = np.arange(len(lms))
        while len(unresolved):
            indices, keys = order[unresolved], 0
            for positions in (
                lms[indices] + np.arange(depth, depth + 63 // bits)[:, None]
            ):
                clamped = np.minimum(positions, text_length - 1)
                codes = (
                    2 * self.text.take(clamped).astype(np.int64)
                    + self._rises(clamped)
                    + 1
                )
                keys = keys << bits | codes * (positions < text_length)
            key_order = (
                np.lexsort((keys, np.cumsum(differs[unresolved])))
                if depth
                else np.argsort(keys)
            )
            order[unresolved] = indices = indices[key_order]
            differs[unresolved] = is_first = differs[unresolved] | run_start_mask(
                keys[key_order]
            )
            depth += 63 // bits
            unresolved = unresolved[_tie_mask(is_first) & (lengths[indices] > depth)]
        return order, differs

    def _sorted_valleys(self) -> np.ndarray:
        n_lms, budget = len(self._valleys), self.budget
        if n_lms < 2:
            return self._valleys
        order, differs = (
            self._stretches_by_radix()
            if n_lms <= budget
            else self._stretches_by_induction()
        )
        reduced_text = spillable_zeros(n_lms, np.int64, budget)
        max_rank = -1
        bounds = {0}
        for start, end in blocks(
            n_lms, min(budget, max(_LEAST_LANE_SIZE, n_lms // _WANTED_LANES))
        ):
            reduced_text[order[start:end]] = ranks = max_rank + np.cumsum(
                differs[start:end]
            )
            max_rank = int(ranks[-1])
            bounds |= {max_rank, max_rank + 1}
        if max_rank + 1 == n_lms <= budget:
            return self._valleys[order]
        spool = SpooledArray(np.int64, budget)
        for items in _RecursionLevel(
            reduced_text, np.array(sorted(bounds)), budget
        ).descending(None):
            spool.append(self._valleys[items >> _LCP_BITS])
        return spool.finish()[::-1]

    def descending(self, lcp_tracker: _LcpTracker | None) -> Iterator[np.ndarray]:
        return self._induced(self._sorted_valleys(), lcp_tracker, complete=True)


def descending_suffixes(
    text: np.ndarray, max_lcp: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a byte array's suffixes in descending order, as blocks of positions and LCPs with the previous suffix.

    LCPs are capped at ``max_lcp``. Each array or queue keeps at most about ``budget`` items in memory.
    """
    if len(text):
        for items in _RecursionLevel(text, np.arange(257), budget).descending(
            _LcpTracker(text, max_lcp, budget)
        ):
            yield items >> _LCP_BITS, items.astype(np.int16)
