"""Helpers for factor vectors, both as Spark columns and as NumPy matrices within tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str) -> Column:
    """Return the double-precision dot product of two array columns, or null if either is null."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def zeros(dim: int) -> Column:
    """Return a zero vector with `dim` elements."""
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


def flatten_lists(lists: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column into its values and their row indices."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def as_matrix(vectors: pa.ChunkedArray | pa.Array, dim: int = -1) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix. An empty column requires `dim`."""
    return as_native_matrix(vectors, dim).astype(np.float64)


def as_native_matrix(vectors: pa.ChunkedArray | pa.Array, dim: int = -1) -> np.ndarray:
    """Convert to a matrix like `as_matrix`, but preserve the column's dtype."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one float32 list per row."""
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, matrix.astype(np.float32).ravel()
    )


class SparsePacker:
    """Serializes matrix rows in a sparse format that omits zeros."""

    def __init__(self, matrix: np.ndarray):
        is_nonzero = matrix != 0
        self.values = matrix.take(np.flatnonzero(is_nonzero))
        self.masks = np.packbits(is_nonzero, axis=1)
        self.counts = is_nonzero.sum(axis=1)
        self.starts = np.cumsum(self.counts) - self.counts

    def pack(self, rows: np.ndarray) -> bytes:
        """Serialize `rows` as an 8-byte row count, the nonzero values, and a bitmask of their positions."""
        values = self.values[concat_ranges(self.starts[rows], self.counts[rows])]
        return b"".join(
            part.tobytes()
            for part in (np.int64(len(rows)), values, self.masks.take(rows, axis=0))
        )


def unpack_sparse(
    buffers: list[bytes | pa.Buffer], dim: int, dtype: type
) -> np.ndarray:
    """Deserialize buffers produced by `SparsePacker.pack` into a single dense matrix."""
    row_counts = [np.frombuffer(buffer, np.int64, 1)[0] for buffer in buffers]
    mask_bytes = (dim + 7) // 8
    matrix = np.zeros((sum(row_counts), dim), dtype)
    for buffer, rows in zip(buffers, np.split(matrix, np.cumsum(row_counts))):
        _, values, masks = np.split(
            np.frombuffer(buffer, np.uint8), [8, len(buffer) - len(rows) * mask_bytes]
        )
        is_nonzero = np.unpackbits(
            masks.reshape(-1, mask_bytes), axis=1, count=dim
        ).view(bool)
        rows.ravel()[np.flatnonzero(is_nonzero)] = values.view(dtype)
    return matrix
