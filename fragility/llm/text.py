"""Splitting Arrow columns of text into words, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each piece holds about ``most_bytes`` of ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row number of each word, and the words: runs of anything but ASCII white space. Null texts have none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    flat, rows = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(flat), 0)
    return rows.filter(filled).to_numpy(zero_copy_only=False), flat.filter(filled)


def gathered(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Batches joined so that each table holds up to ``most_bytes`` of ``column``, or one row, in chunks of up to ``SLICE_BYTES``."""
    held, full = [], 0
    for part in slices(batches, column, min(most_bytes, SLICE_BYTES)):
        size = pc.sum(pc.binary_length(part.column(column))).as_py() or 0
        if held and full + size > most_bytes:
            yield pa.Table.from_batches(held)
            held, full = [], 0
        held, full = [*held, part], full + size
    if held:
        yield pa.Table.from_batches(held)
