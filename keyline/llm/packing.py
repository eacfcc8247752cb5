"""Rows of numbers and bytes packed for a shuffle.

Operators that look at every position of every text would shuffle one small row per
position. They send one packed row per chunk and partition instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def pack(arrays: list[np.ndarray]) -> bytes:
    """Compress arrays together; :func:`unpack` gives them back by the same types.

    The first bytes of all numbers stand together, then the second ones, and so on,
    so the zeros of small numbers take no room. Each such group is a block of its own, as the low bytes
    of hashes look random and would spoil the code of the others.
    """
    sizes = np.array([len(a) for a in arrays], np.int64).tobytes()
    frame = zstandard.ZstdCompressor(level=1).compressobj(size=len(sizes) + sum(a.nbytes for a in arrays))
    out = [frame.compress(sizes)]
    for a in arrays:
        for plane in a.view(np.uint8).reshape(len(a), a.itemsize).T:
            out += [frame.compress(plane.tobytes()), frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)]
    return b"".join(out) + frame.flush()


def unpack(row: bytes, types: list[type]) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(row)
    at, out = 8 * len(types), []
    for size, kind in zip(np.frombuffer(data, np.int64, len(types)).tolist(), types):
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(data, np.uint8, size * width, at).reshape(width, size)
        out.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind))
        at += size * width
    return out


def pack_keys(keys: np.ndarray, parts: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Deal ascending 64-bit hashes over ``parts`` by range: part, first and last (exclusive) place, and steps.

    The steps between neighbours are smaller numbers than the hashes; their running sum restores them.
    """
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    at = cuts(part)
    for a, b in zip(at.tolist(), at[1:].tolist()):
        yield int(part[a]), a, b, np.append(keys[a], np.diff(keys[a:b]))


def unpack_all(rows: list[bytes], types: list[type]) -> list[np.ndarray]:
    """The arrays of many rows, joined end to end."""
    parts = [unpack(row, types) for row in rows]
    return [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, t) for i, t in enumerate(types)]


def take_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``data[start:start + length]`` of every span, end to end."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return data[:0]
    return data[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def cuts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin, with the length of ``values`` at the end."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])), len(values))


def batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
