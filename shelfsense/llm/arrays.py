"""Ragged arrays stored as flat NumPy values plus offsets, with conversions to and from Arrow.

`offsets` has one more entry than there are rows: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd 32-bit multipliers, each defining a pseudorandom permutation of well-mixed hashes."""
    return (
        mix64(mix64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed)).astype(
            np.uint32
        )
        | 1
    )


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    offsets = offsets_from_counts(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning zero for empty rows."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping half-open intervals within each row. `starts` must be sorted ascending.

    Returns the starts and ends of the merged intervals, and the offsets that group them by row.
    """
    max_ends = np.maximum.accumulate(ends)
    is_start = run_starts(np.searchsorted(offsets, starts, side="right"))
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return (
        starts[is_start],
        max_ends[np.roll(is_start, -1)],
        np.searchsorted(starts[is_start], offsets),
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def span_lists(
    starts: np.ndarray, ends: np.ndarray, span_offsets: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Convert the output of `merge_intervals` to lists of (start, end) spans relative to the start of each row."""
    row_starts = offsets[row_indices(span_offsets)]
    spans = struct_array(
        start=(starts - row_starts).astype(np.int32),
        end=(ends - row_starts).astype(np.int32),
    )
    return list_array(spans, span_offsets)


def bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = strings.buffers()
    dtype = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, dtype, strings.offset + len(strings) + 1)[
        strings.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from UTF-8 bytes and row offsets."""
    return binary_array(data, offsets).view(pa.string())


def compress(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch as zstd-compressed Arrow IPC to reduce shuffle and checkpoint size."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompress(payload: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by `compress`."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
