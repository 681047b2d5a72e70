"""Arrays packed into the binary columns that tasks exchange."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compress an integer array, byte plane by byte plane, so that small values take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array that :func:`pack` was given; ``kind`` is its number type."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress rising 64-bit integers by their steps."""
    return pack(np.diff(values, prepend=np.zeros(1, values.dtype)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)
