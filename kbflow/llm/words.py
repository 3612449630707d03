"""Word hashes of whole text columns, computed on Arrow buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All words of a batch are found and hashed at once:
a word's hash is a polynomial over its bytes modulo 2**64, read off a running
sum, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed at once; bounds the temporary arrays.
BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    have = _powers.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        have = _powers[0] = (made[0], made[1])
    return have[0][:n], have[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of consecutive texts: ``hashes`` of all, text i has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def find_words(column: pa.Array, lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """Hash every word of a string column; ``lower`` treats A-Z as a-z.

    ``gaps`` marks the bytes that separate words, white space by default.
    """
    data, offsets = text_bytes(column)
    table = _BYTE_LOWER if lower else _BYTE
    inner = offsets[1:-1]
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        stop = min(len(data), at + BLOCK)
        while stop < len(data):  # cut between words
            gap = np.flatnonzero(gaps[data[stop:stop + BLOCK]])
            if len(gap):
                stop += int(gap[0])
                break
            stop = min(len(data), stop + BLOCK)
        block = data[at:stop]
        solid = ~gaps[block]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        cuts = inner[(inner > at) & (inner < stop)] - at
        first[cuts] = solid[cuts]
        last[cuts - 1] = solid[cuts - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _base_powers(len(block) + 1)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(table[block] * up[:-1], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = join(starts, np.int64)
    return Words(join(hashes, np.uint64), np.searchsorted(starts, offsets), starts,
                 join(ends, np.int64), data, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries; entry i covers i to i + size - 1."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    up, down = _base_powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[:len(hashes) - size + 1])


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``text``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            stop = min(max(stop, at + 1), batch.num_rows)
            yield batch.slice(at, stop - at)
            at = stop
