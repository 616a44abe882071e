"""Helpers for iterating over Arrow batches row by row within a task, using bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def enable_memory_reuse() -> None:
    """Let this worker reuse up to 60 MB of freed memory instead of requesting new pages from the OS for each array.

    glibc sets its trim threshold to twice the size of the largest buffer freed so far (for buffers up to 32 MB).
    The buffer allocated here only raises that threshold; its pages are never touched.
    """
    np.empty(30 << 20, np.uint8)


def rows_of(batches: Iterable[pa.RecordBatch], size: int = 1 << 20) -> Iterator[dict]:
    """Yield rows as dictionaries, converting about ``size`` bytes at a time."""
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * size // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_chunk):
            yield from batch.slice(start, rows_per_chunk).to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, size: int = 1 << 20
) -> Batches:
    """Group rows into Arrow batches of about ``size`` bytes or list items. The inverse of :func:`rows_of`."""
    buffered_rows, buffered_size = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_size += sum(
            len(value) if hasattr(value, "__len__") else 8 for value in row.values()
        )
        if buffered_size >= size:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_size = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
