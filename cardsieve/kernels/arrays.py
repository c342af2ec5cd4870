"""Conversions between Arrow and NumPy."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Large enough to amortize NumPy's per-call overhead; a thirty-column chunk takes 16 MB.
CHUNK_ROWS = 65_536


def arrays_to_matrix(arrays: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow arrays into a matrix with one row per array. Nulls become NaN."""
    return np.array([array.to_numpy(zero_copy_only=False) for array in arrays], float)


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Null elements become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``CHUNK_ROWS`` rows, preserving row order."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)
