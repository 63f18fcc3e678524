"""Vectorised word hashing over Arrow batches of texts.

Tasks that compare documents word by word need a hash per word, not the word
itself. ``hash_words`` computes them for many texts at once with array
arithmetic: the texts stay one byte buffer, and a word's hash is a difference of
two running sums over that buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))

SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
NOT_ALNUM = np.ones(256, bool)
NOT_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole texts of about ``limit`` bytes.

    Yields first row, last row (exclusive), the bytes, and the offset of each
    text in them (one more than texts). A null text counts as empty.
    """
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@cache
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of an odd base modulo 2^64, and of its inverse."""
    base = _BASES[seed]
    both = np.ones((2, size), np.uint64)
    both[0, 1:], both[1, 1:] = base, pow(int(base), -1, 1 << 64)
    return tuple(np.multiply.accumulate(both, axis=1))


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (one more than texts)."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a word of one text touches the next text's
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES, lower: bool = False,
               seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and the number of words before each text (one more than texts).

    ``lower`` first lower-cases A to Z. Another ``seed`` (0 or 1) gives independent hashes.
    """
    starts, ends, words = word_bounds(data, offsets, separators)
    if not len(starts):
        return np.zeros(0, np.uint64), words
    values = (_LOWER[data] if lower else data).astype(np.uint64)
    values += np.uint64(1)
    powers, inverse = _powers(seed, 1 << max(10, len(data).bit_length()))
    values *= powers[:len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), words


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of spans of consecutive word hashes."""
    powers, inverse = _powers(seed, 1 << (len(hashes) + 1).bit_length())
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])
