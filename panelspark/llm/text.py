"""Numpy views of text inside Arrow batches: blocks of bytes, words, hashes.

Text stays UTF-8 bytes in Arrow's own buffers, so no Python string is made per row.
Words are runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; as these are single bytes, splitting bytes splits characters
the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def random_words(seed: int, size: int) -> np.ndarray:
    """Fixed pseudo-random odd 64-bit multipliers."""
    return np.random.default_rng(seed).integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_CODES = random_words(11, 256)
_BASE = random_words(12, 1)[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    """The first powers of the hash base, modulo 2**64."""
    out = np.full(max(count, 1), _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def array_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows holding about ``limit`` bytes.

    Yields the first row, the row after the last, the run's text as one byte array, and
    the bounds of each row in it. A row is never cut, so one row longer than the limit is
    a run of its own. A null text reads as empty.
    """
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary())
    _, places, content = texts.buffers()
    bounds = np.frombuffer(places, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        end = min(max(row + 1, end), len(texts))
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES,
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """``array_blocks`` over record batches, with the slice of the batch for each run."""
    for batch in batches:
        for row, end, data, bounds in array_blocks(batch.column(batch.schema.get_field_index(column)), limit):
            yield batch.slice(row, end - row), data, bounds


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte as it is."""
    return _LOWER[data]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the bounds of each row's words in these lists."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(bounds))
    first[bounds[full]] = inside[bounds[full]]
    last[bounds[full + 1] - 1] = inside[bounds[full + 1] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sizes = ends - starts
    heads = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(heads, sizes)
    letters = data[place + np.repeat(starts, sizes)]
    return mix(np.add.reduceat(_BYTE_CODES[letters] * powers(int(sizes.max()))[place], heads) + sizes.astype(np.uint64))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive codes; entry i starts at code i."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for step, factor in enumerate(random_words(13, size)):
        total += codes[step:step + count] * factor
    return mix(total)
