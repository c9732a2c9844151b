"""Task-local arrays and a priority queue that spill to disk when their item count exceeds a budget.

Like Spark's own spill files, these are written to the executor's scratch space. They are anonymous temporary files, so
they are cleaned up however the task ends, and no other task depends on them.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import IO

import numpy as np


def _create_spill_file() -> IO[bytes]:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def blocks(count: int, size: int) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` ranges that split ``count`` items into blocks of at most ``size``."""
    return [(start, min(start + size, count)) for start in range(0, count, size)]


def spillable_zeros(count: int, dtype: np.dtype | type, budget: int) -> np.ndarray:
    """Allocate a zero-filled array, memory-mapped if it has more than ``budget`` items."""
    if count <= budget:
        return np.zeros(count, dtype)
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=count))


class SpooledArray:
    """An append-only array that spills to disk above ``budget`` items. Call :meth:`finish` to read it."""

    def __init__(self, dtype: np.dtype | type, budget: int):
        self._dtype = dtype
        self._budget = budget
        self._held = []
        self._file = None
        self.count = 0

    def append(self, values: np.ndarray) -> None:
        self._held.append(np.ascontiguousarray(values, self._dtype))
        self.count += len(values)
        if self.count > self._budget:
            self._file = self._file or _create_spill_file()
            self._file.writelines(chunk.tobytes() for chunk in self._held)
            self._held.clear()

    def finish(self) -> np.ndarray:
        if self._file is None:
            return np.concatenate([np.empty(0, self._dtype), *self._held])
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class SpillingQueue:
    """A bucket queue of 64-bit items with small integer priorities, FIFO within each priority."""

    def __init__(self, budget: int):
        self._budget = budget
        self._count = 0
        self._file = None
        self._held: dict[int, list[np.ndarray]] = defaultdict(list)
        self._spilled: dict[int, deque[tuple[int, int]]] = defaultdict(deque)

    def __enter__(self) -> SpillingQueue:
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def push(self, priority: int, items: np.ndarray) -> None:
        self._held[priority].append(items.copy())
        self._count += len(items)
        if self._count > self._budget:
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or _create_spill_file()
        for priority, chunks in self._held.items():
            offset = self._file.seek(0, os.SEEK_END)
            self._spilled[priority].append(
                (offset, self._file.write(np.concatenate(chunks)))
            )
        self._held.clear()
        self._count = 0

    def drain(self, priority: int) -> Iterator[np.ndarray]:
        """Pop all items with the given priority in blocks, including any pushed during iteration."""
        while True:
            if self._spilled.get(priority):
                offset, size = self._spilled[priority].popleft()
                self._file.seek(offset)
                yield np.frombuffer(self._file.read(size), np.int64)
            elif priority in self._held:
                items = np.concatenate(self._held.pop(priority))
                self._count -= len(items)
                yield items
            else:
                return
