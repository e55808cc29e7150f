"""Sets of word shingles of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in parts of about this size, longer ones each on their own.
PART_BYTES = 1 << 19
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly, without collisions."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))


class _Powers(dict):
    """Powers of a base modulo 2^64 by (base, number); the last few are kept in a worker, but not sent along with a task."""

    def __missing__(self, key: tuple[int, int]) -> np.ndarray:
        base, n = key
        if len(self) >= 4:  # workers live on from job to job, and tables for long texts are large
            self.clear()
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        self[key] = np.multiply.accumulate(out)
        return self[key]

    def __reduce__(self):
        return _Powers, ()


POWERS = _Powers()


def text_parts(texts: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``part_bytes`` of text, or a single longer one."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // part_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def joined_bytes(texts: pa.Array, before: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each after ``before``, and where each begins; null counts as empty."""
    kind = pa.large_binary()
    raw = pc.fill_null(texts.cast(kind), pa.scalar(b"", kind))
    joined = pc.binary_join_element_wise(pa.scalar(before, kind), raw, pa.scalar(b"", kind))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = joined.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, with A-Z lower-cased, and the number of words before each text and in all."""
    data, begins = joined_bytes(texts, b" ")
    space = np.append(_SPACE[data], True)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a polynomial in its bytes: a difference of running sums, moved back to power 0.
    n = 1 << int(max(PART_BYTES * 2, len(data) + 1) - 1).bit_length()
    inverse = pow(_BASE, -1, 1 << 64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[_LOWER[data]] * POWERS[_BASE, n][:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * POWERS[inverse, n][starts]), np.searchsorted(starts, begins)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``width`` words as sorted hashes; a shorter text is one shingle."""
    words, first = word_hashes(texts)
    rows = max(0, len(words) - width + 1)
    rolled = np.zeros(rows, dtype=np.uint64)
    for i in range(width):
        rolled = rolled * _U(_BASE) + words[i:i + rows]
    rolled = mixed(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            found = np.sort(rolled[a:b - width + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif b > a:
            short = np.array([b - a], dtype=np.uint64)
            for word in words[a:b]:
                short = short * _U(_BASE) + word
            yield mixed(short)
        else:
            yield words[:0]
