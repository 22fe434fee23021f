"""Word shingles of whole texts as 64-bit hashes, computed on whole Arrow batches with numpy.

Words are runs of bytes other than space and \\t \\n \\v \\f \\r, with A-Z lower-cased; a shingle is ``width``
consecutive words of one text. The same words hash alike in every batch, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows of about ``limit`` bytes (a longer text is a run of its own).

    Yields the first row, the row after the last, the run's bytes, and the offset at which each row starts, with
    the end. Null texts are empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, last, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of a chunk, and the offset of each text's first word, with the end."""
    space = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    starts = ~space
    ends = starts.copy()
    starts[1:] &= space[:-1] | cut[1:-1]
    ends[:-1] &= space[1:] | cut[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    words = np.searchsorted(first, at)
    if not len(first):
        return np.zeros(0, np.uint64), words
    length = last - first + 1
    letters = np.flatnonzero(~space)
    begin = np.cumsum(length) - length
    place = np.arange(len(letters)) - np.repeat(begin, length)
    power = np.multiply.accumulate(np.full(int(length.max()), _BASE))
    return mix(np.add.reduceat(_BYTE[data[letters]] * power[place], begin)), words


def shingle_hashes(data: np.ndarray, at: np.ndarray, width: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each shingle of a chunk, in text order, and the offset of each text's first one, with the end.

    A text of fewer than ``width`` words has its whole word sequence as its one shingle, or with ``short=False``
    none; a text without words has none.
    """
    words, at = word_hashes(data, at)
    n = np.diff(at)
    count = np.maximum(n - width + 1, 0)
    few = np.flatnonzero((n > 0) & (n < width)) if short else np.zeros(0, np.int64)
    count[few] = 1
    offsets = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - at[:-1], count)
    size = np.full(len(start), width)
    size[offsets[few]] = n[few]
    out = np.zeros(len(start), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        out = np.where(k < size, out * _BASE + padded[start + k], out)
    return mix(out), offsets
