"""Working on whole Arrow batches with numpy: text buffers, blocks and sorted runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Text is worked on in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1_000_000

#: ASCII white space: tab to carriage return, and the space.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER_ASCII = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins; null is empty."""
    return _flat(column.cast(pa.large_string()).fill_null(""))


def bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The same of a table's column of byte strings."""
    return _flat(column.cast(pa.large_binary()).combine_chunks())


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of utf8: texts that lie one after another in data."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about size bytes together; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def words(data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words between gap bytes: their letters without gaps, their lengths, and how many each text has."""
    gap = is_gap[data]
    after_gap = np.ones(len(data) + 1, bool)
    after_gap[1:] = gap
    after_gap[offsets] = True
    starts = np.flatnonzero(~gap & after_gap[:-1])
    counts = np.diff(np.searchsorted(starts, offsets))
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~gap, out=before[1:])
    return data[~gap], np.diff(np.append(before[starts], before[-1])), counts


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes: the group of each element, and its place in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def sorted_runs(batches: Iterable[pa.RecordBatch], keys: int = 1) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole runs of equal keys, and where each run begins (and the last one ends).

    The batches are sorted by their first columns, which are the keys. A run
    that goes on in the next batch is held back until its end is seen.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        cuts = _changes(table, keys)
        if held:
            last = held[-1].slice(held[-1].num_rows - 1)
            if any(last.column(k)[0] != table.column(k)[0] for k in range(keys)):
                cuts = np.append(0, cuts)
        if len(cuts):
            held.append(table.slice(0, int(cuts[-1])))
            yield _runs(held, keys)
            held = []
            table = table.slice(int(cuts[-1]))
        held.append(table)
    if held:
        yield _runs(held, keys)


def _changes(table: pa.Table, keys: int) -> np.ndarray:
    new = np.zeros(max(table.num_rows - 1, 0), bool)
    for k in range(keys):
        column = table.column(k).to_numpy()
        new |= column[1:] != column[:-1]
    return np.flatnonzero(new) + 1


def _runs(held: list[pa.Table], keys: int) -> tuple[pa.Table, np.ndarray]:
    table = pa.concat_tables(held).combine_chunks()
    return table, np.concatenate([[0], _changes(table, keys), [table.num_rows]]).astype(np.int64)
