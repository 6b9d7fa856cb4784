"""Moving between Arrow columns and flat NumPy arrays, for work inside tasks.

Rows of varying length are held as one flat array and `bounds`, which has one entry more than there
are rows: row i is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
ArrowColumn = pa.Array | pa.ChunkedArray


def whole(column: ArrowColumn) -> pa.Array:
    """The column as one array."""
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def to_bytes_and_offsets(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a text or binary column. Null is empty."""
    array = whole(column.cast(pa.large_binary()))
    if array.null_count:
        array = array.fill_null(b"")
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows are the raw bytes of the rows of `values`."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def build_list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A list column of the rows of `values`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the row that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs within which none of the keys changes."""
    opens = np.zeros(len(keys[0]) + 1, bool)
    opens[[0, -1]] = True
    for key in keys:
        opens[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(opens)


def chunk_offsets_by_size(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Bounds that cut rows into stretches of `limit` in size, exceeded by at most one row."""
    return find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.Table]:
    """The rows in order, regrouped into tables with about `limit` bytes of `column` each."""
    held, room = [], limit
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        # Every row counts for a few bytes, so that empty ones cannot pile up without limit.
        filled, start = lengths_to_offsets(sizes + 16), 0
        while start < len(batch):
            stop = min(int(np.searchsorted(filled, filled[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room = room - (filled[stop] - filled[start])
            start = stop
            if room <= 0:
                yield pa.Table.from_batches(held)
                held, room = [], limit
    if held:
        yield pa.Table.from_batches(held)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rows sorted by `key`, regrouped so that no group is parted. Groups must be bounded."""
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)
