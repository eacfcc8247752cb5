"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

A word is a run of ASCII letters and digits and of all non-ASCII bytes, with
A-Z lower-cased. Texts are read in chunks, so memory follows the chunk size (or
the longest single text) and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

LOWER = np.zeros(256, np.uint8)
for _b in range(256):
    _low = _b + 32 if 65 <= _b <= 90 else _b
    if 48 <= _b <= 57 or 97 <= _low <= 122 or _b >= 128:
        LOWER[_b] = _low


class Chunk(NamedTuple):
    """Texts ``first_row`` onwards; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    offsets: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Word ``j`` is ``lowered[starts[j]:ends[j]]``; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    lowered: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a string column into runs of whole texts of about ``chunk_bytes``; null counts as empty."""
    if len(column) == 0:
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Chunk(row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]])
        row = end


def words(chunk: Chunk, alphabet: np.ndarray = LOWER) -> Words:
    """``alphabet`` gives the lower-cased form of each byte of a word, and 0 for all others."""
    lowered = alphabet[chunk.data]
    inside = lowered != 0
    filled = chunk.offsets[:-1] < chunk.offsets[1:]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[chunk.offsets[:-1][filled]] = False
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[chunk.offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(lowered, starts, ends, np.searchsorted(starts, chunk.offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can pick a bucket."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order; sorting beats a hash table on arrays of this size."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, CHUNK_BYTES + 1)
        _powers, _inverses = np.ones(n, np.uint64), np.ones(n, np.uint64)
        _powers[1:] = np.uint64(_BASE)
        _inverses[1:] = np.uint64(pow(_BASE, -1, 1 << 64))
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)
    return _powers, _inverses


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every span, the same wherever the bytes stand."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])
