"""Word and shingle hashes of whole texts, computed over Arrow batches.

Words are maximal runs of bytes other than space and the controls 9 to 13,
with A to Z lower-cased. Each word is hashed to 64 bits by a polynomial over
its bytes, so one pass of array arithmetic hashes every word of a batch.
Texts are worked through in segments of about a megabyte, cut between words:
memory depends on the segment and not on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
_MASK = (1 << 64) - 1


def _stream(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers (splitmix64)."""
    out = []
    for _ in range(n):
        seed = (seed + 0x9E3779B97F4A7C15) & _MASK
        z = ((seed ^ (seed >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
        z = ((z ^ (z >> 27)) * 0x94D049BB133111EB) & _MASK
        out.append(z ^ (z >> 31))
    return np.array(out, dtype=np.uint64)


_BYTE_CODES = _stream(1, 256)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x5851F42D4C957F2D
_PLACES = _stream(2, 64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; a bijection."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        inverse = pow(_BASE, -1, 1 << 64)
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, k, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(inverse, k, 1 << 64))])
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and the ``n + 1`` bounds of its rows.

    Nulls count as empty texts.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _segments(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into segments that end at a white space or a text's end."""
    start, end = 0, len(data)
    while start < end:
        stop = start + SEGMENT_BYTES
        while stop < end:
            spaces = np.flatnonzero(_IS_SPACE[data[stop:stop + 4096]])
            edge = bounds[np.searchsorted(bounds, stop)]
            near = stop + int(spaces[0]) if len(spaces) else end
            if min(near, edge) < end and min(near, edge) <= stop + 4096:
                stop = int(min(near, edge))
                break
            stop += 4096
        stop = min(stop, end)
        yield start, stop
        start = stop


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``most`` bytes of text, one row at least."""
    _, bounds = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a string column.

    Returns the words' hashes, the ``n + 1`` bounds of each row's words, and
    the byte position of each word's start within the column's bytes.
    """
    data, bounds = text_bytes(column)
    hashes, places = [], []
    for start, stop in _segments(data, bounds):
        part = data[start:stop]
        inside = ~_IS_SPACE[part]
        fresh = np.zeros(len(part) + 1, dtype=bool)
        fresh[0] = fresh[-1] = True
        edges = bounds[np.searchsorted(bounds, start):np.searchsorted(bounds, stop, "right")] - start
        fresh[edges] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | fresh[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | fresh[1:-1]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _POWERS.upto(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[part] * up, out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * down[first]))
        places.append(first + start)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64), np.zeros(0, np.int64)
    places = np.concatenate(places)
    return np.concatenate(hashes), np.searchsorted(places, bounds), places


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column.

    A shingle is a run of ``words`` words. A text with fewer words has its
    whole sequence as its one shingle; a text without words has none.
    """
    hashes, bounds, _ = word_hashes(column)
    runs = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for k in range(words):
        runs += hashes[k:k + len(runs)] * _PLACES[k]
    runs = mix(runs)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        n = stop - start
        if n >= words:
            yield np.unique(runs[start:stop - words + 1])
        elif n:
            yield mix((hashes[start:stop] * _PLACES[:n]).sum(dtype=np.uint64, keepdims=True) + _PLACES[32 + n:33 + n])
        else:
            yield np.zeros(0, dtype=np.uint64)
