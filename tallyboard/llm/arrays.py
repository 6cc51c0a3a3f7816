"""NumPy helpers for ragged arrays, represented as a flat array of values plus per-row lengths."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# Header preceding each packed array: NumPy dtype code and element count.
_HEADER = struct.Struct("<3sQ")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each uint64 with the SplitMix64 finalizer, returning a new array."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) row ranges totalling at most `max_size`. An oversized row gets its own chunk."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert flat values and row lengths to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize flat arrays into one zstd-compressed blob, byte-shuffled so that small numbers compress well."""
    parts = []
    for array in arrays:
        byte_planes = (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        )
        parts += [
            _HEADER.pack(array.dtype.str.encode(), len(array)),
            byte_planes.tobytes(),
        ]
    return zstandard.compress(b"".join(parts), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays from a blob produced by `pack`."""
    data = zstandard.decompress(packed)
    offset = 0
    arrays = []
    while offset < len(data):
        dtype_code, length = _HEADER.unpack_from(data, offset)
        dtype = np.dtype(dtype_code.decode())
        byte_planes = np.frombuffer(
            data, np.uint8, length * dtype.itemsize, offset + _HEADER.size
        )
        arrays.append(byte_planes.reshape(dtype.itemsize, length).T.ravel().view(dtype))
        offset += _HEADER.size + byte_planes.size
    return arrays
