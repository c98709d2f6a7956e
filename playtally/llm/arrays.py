"""NumPy and Arrow helpers for processing a batch of rows within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_start_indices(is_start: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row in its run."""
    return np.maximum.accumulate(np.where(is_start, np.arange(len(is_start)), 0))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into a single array."""
    end_offsets = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(
        starts - (end_offsets - lengths), lengths
    )


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive [start, end) ranges whose total size, excluding the last row, is below `limit`."""
    starts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // limit)).tolist()
    return zip(starts, [*starts[1:], len(sizes)], strict=False)


def to_record_batch(**columns: np.ndarray | pa.Array | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def to_single_row_batch(**columns: np.ndarray | np.generic) -> pa.RecordBatch:
    """Build a single-row record batch, flattening each array into a list value."""
    return to_record_batch(
        **{
            name: (
                pa.ListArray.from_arrays([0, value.size], value.ravel())
                if value.ndim
                else pa.array([value])
            )
            for name, value in columns.items()
        }
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting lists to NumPy arrays. Intended for batches with a few large rows."""
    for batch in batches:
        for cells in zip(*batch.columns, strict=True):
            values = (
                (
                    cell.values.to_numpy()
                    if isinstance(cell, pa.ListScalar)
                    else cell.as_py()
                )
                for cell in cells
            )
            yield dict(zip(batch.schema.names, values, strict=True))
