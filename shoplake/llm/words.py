"""Words of whole texts as 64-bit hashes, taken from the bytes of an Arrow column.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z. Everything works on whole arrays of bytes, one bounded chunk of texts at a
time (a single text is never cut).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    size = 1 << max(12, int(n).bit_length())
    return _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hashes; ``span_hashes`` turns them into hashes of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0][: len(values)], out=sums[1:])
    return sums


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same value for equal spans, wherever they start."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def sliding_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    """``span_hashes`` of the ``size`` values from every position."""
    sums = prefix[size:] - prefix[:-size]
    return mix(sums * powers(len(prefix))[1][: len(sums)])


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of each text in them) for about ``size`` bytes of texts at a time.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row]
        row = stop


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, hashes, first) of all words of a chunk.

    ``starts`` and ``ends`` are byte positions; the words of text ``i`` are
    ``first[i]`` to ``first[i + 1]``.
    """
    data = LOWER[data]
    inside = IN_WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (~np.concatenate(([False], inside[:-1])) | cut[:-1]))
    ends = np.flatnonzero(inside & (~np.concatenate((inside[1:], [False])) | cut[1:])) + 1
    hashes = span_hashes(prefix_hashes(BYTE_VALUES[data]), starts, ends)
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def characters_before(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """How many characters of UTF-8 ``data`` begin before each byte position."""
    counts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=counts[1:])
    return counts[positions]
