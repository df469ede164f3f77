"""Words of many texts at once, as numpy arrays over an Arrow string column.

A word is a maximal run of bytes other than space and the controls tab to
carriage return. Letters A-Z count as a-z. Words are identified by a 64-bit
hash, so two different words are taken for one with probability 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; numpy needs about 60 times as much memory.
CHUNK_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly; each salt gives an independent result."""
    x = x + np.uint64((salt + 1) * _MULTIPLIER % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pack(numbers: np.ndarray, ascending: bool = False) -> bytes:
    """Numbers as bytes that compress well: first all their lowest bytes, then all
    the next ones. ``ascending`` numbers are stored as the steps between them."""
    stored = np.diff(numbers, prepend=numbers.dtype.type(0)) if ascending else np.ascontiguousarray(numbers)
    return stored.view(np.uint8).reshape(-1, stored.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    """The numbers of type ``kind`` that ``pack`` was given."""
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    stored = np.ascontiguousarray(planes.T).view(kind).ravel()
    return np.cumsum(stored, dtype=kind) if ascending else stored


def _byte_values(punctuation: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    if punctuation:
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    else:
        space = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return space, np.where(space, np.uint64(0), mix(lower.astype(np.uint64)))


_VALUES = {punctuation: _byte_values(punctuation) for punctuation in (True, False)}


class _Powers:
    """Powers of the multiplier and of its inverse, grown to the longest chunk."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.ones(max(n, CHUNK_BYTES + 1), np.uint64)
            steps[1:] = np.uint64(_MULTIPLIER)
            cls.up = np.cumprod(steps)
            steps[1:] = np.uint64(_INVERSE)
            cls.down = np.cumprod(steps)
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """Words of the texts ``first`` to ``first + n_texts``, in reading order."""

    first: int
    n_texts: int
    text: np.ndarray  # index of each word's text, from 0 at ``first``
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and the n + 1 offsets between them.
    Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each, at least one text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def words(texts: pa.Array | pa.ChunkedArray, punctuation: bool = True) -> Iterator[Words]:
    """The words of all texts, a bounded number of bytes at a time. Without
    ``punctuation``, ASCII signs part words as spaces do."""
    is_space, value = _VALUES[punctuation]
    raw, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        data = raw[offsets[first] : offsets[last]]
        starts_of_texts = offsets[first:last] - offsets[first]
        if not len(data):
            yield Words(first, last - first, np.zeros(0, np.int64), np.zeros(0, np.uint64))
            continue
        up, down = _Powers.of(len(data) + 1)
        inside = ~is_space[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[starts_of_texts] = cut[-1] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | cut[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | cut[1:-1]
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(value[data] * up[:-1], out=total[1:])
        hashes = mix((total[end] - total[begin]) * down[begin])
        text = np.searchsorted(starts_of_texts, begin, "right") - 1
        yield Words(first, last - first, text, hashes)
