"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files in the executor's local directory, alongside Spark's own
spills. They are deleted when their arrays are released and are never read outside the task, so a
retry can safely start from scratch.
"""

from __future__ import annotations

import os
import tempfile
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import numpy as np

from tallymill.llm.arrays import Columns, concat_blocks, stable_argsort

_MAX_RUNS_IN_MEMORY = 128


@dataclass(frozen=True)
class MemoryBudget:
    """Item limits for each in-memory array or queue (`items`) and processing step (`block`)."""

    items: int = 1 << 22
    block: int = 1 << 16

    def zeros(self, length: int, dtype: np.dtype | type) -> np.ndarray:
        if length <= self.items:
            return np.zeros(length, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def gather(self, blocks: Iterable[Columns]) -> Columns:
        """Concatenate blocks by column, spilling if needed. Empty input returns no columns."""
        blocks, buffered, count = iter(blocks), [], 0
        for block in blocks:
            buffered.append(block)
            count += max(map(len, block))
            if count > self.items:
                return _spill_to_disk(
                    chain(buffered, blocks), [column.dtype for column in block]
                )
        return concat_blocks(buffered)

    def steps(self, length: int) -> Iterator[slice]:
        return (
            slice(i, min(i + self.block, length)) for i in range(0, length, self.block)
        )


class PriorityQueue:
    """A disk-backed queue of rows ordered by their first column, FIFO among equal keys.

    Rows are pushed and popped in blocks and stored as sorted runs, oldest first. When the recent
    runs exceed the memory budget, they are merged and spilled as one run that is read sequentially.
    """

    def __init__(self, memory: MemoryBudget, sorted_rows: Columns = ()) -> None:
        self._memory = memory
        self._settled = [sorted_rows] if sorted_rows else []
        self._young: list[Columns] = []

    def push(self, sorted_rows: Columns) -> None:
        self._young.append(sorted_rows)
        if sum(len(run[0]) for run in self._young) > self._memory.items:
            self._settled.append(self._memory.gather([_merge_runs(self._young)]))
            self._young = []
        elif len(self._young) > _MAX_RUNS_IN_MEMORY:
            self._young = [_merge_runs(self._young)]

    def pop_below(self, bound: int) -> Columns:
        """Pop all rows with keys less than `bound`. Return no columns if there are none."""
        return _merge_runs(self._take(bound, np.iinfo(np.int64).max))

    def pop_block(self, min_key: int) -> Columns:
        """Pop up to one block of the oldest rows with `min_key`. No smaller key may be queued."""
        return concat_blocks(self._take(min_key + 1, self._memory.block))

    def _take(self, bound: int, max_rows: int) -> list[Columns]:
        popped = []
        for runs in (self._settled, self._young):
            for index, run in enumerate(runs):
                if count := min(_count_below(run[0], bound), max_rows):
                    popped.append(tuple(column[:count] for column in run))
                    runs[index] = tuple(column[count:] for column in run)
                    max_rows -= count
            runs[:] = [run for run in runs if len(run[0])]
        return popped


def _count_below(keys: np.ndarray, bound: int) -> int:
    """Count the sorted `keys` that are less than `bound`.

    Avoids `searchsorted`, which would copy a reversed view and load a whole file into memory.
    """
    return bisect_left(keys, bound) if len(keys) and keys[0] < bound else 0


def _merge_runs(runs: list[Columns]) -> Columns:
    columns = concat_blocks(runs)
    if len(runs) < 2:
        return columns
    order = stable_argsort(columns[0])
    return tuple(column[order] for column in columns)


def _spill_to_disk(blocks: Iterable[Columns], dtypes: list[np.dtype]) -> Columns:
    with ExitStack() as stack:
        files = [stack.enter_context(_create_spill_file()) for _ in dtypes]
        for block in blocks:
            for column, file in zip(block, files):
                file.write(np.ascontiguousarray(column))
        return tuple(
            (
                np.asarray(np.memmap(file, dtype, "r"))
                if file.tell()
                else np.empty(0, dtype)
            )
            for file, dtype in zip(files, dtypes)
        )


def _create_spill_file() -> BinaryIO:
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir or None)
