"""Walking Arrow batches inside tasks, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import run_starts

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 1 << 20
_BATCH_ROWS = 2000
_BATCH_BYTES = 8 << 20


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Each text as UTF-8 bytes; null counts as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def concat_text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, each between `before` and `after`, and the offsets that bound them."""
    texts = as_bytes(texts)
    if before or after:
        first, last, glue = (
            pa.scalar(part, texts.type) for part in (before, after, b"")
        )
        texts = pc.binary_join_element_wise(first, texts, last, glue)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = 4096
) -> Iterator[slice]:
    """Cut texts into runs of about `block_bytes` and at most `block_rows`; none is split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    sizes = np.maximum(sizes, -(-block_bytes // block_rows), dtype=np.int64)
    starts = run_starts((np.cumsum(sizes) - sizes) // block_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Each row as a dictionary, for rows that are few or large."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Gather rows into batches that stay small even where binary values are large."""
    gathered, size = [], 0
    for row in rows:
        gathered.append(row)
        size += sum(len(value) for value in row.values() if isinstance(value, bytes))
        if len(gathered) >= _BATCH_ROWS or size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(gathered, schema)
            gathered, size = [], 0
    if gathered:
        yield pa.RecordBatch.from_pylist(gathered, schema)


def iter_sorted_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Stream each group of a partition that is sorted by `keys`, which hold no nulls."""

    def pieces() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, end in pairwise([*run_starts(*columns).tolist(), len(batch)]):
                yield tuple(column[start] for column in columns), batch[start:end]

    for key, group in groupby(pieces(), itemgetter(0)):
        yield key, map(itemgetter(1), group)
