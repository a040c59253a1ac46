"""Words and shingles of a column of texts, hashed with numpy over the raw UTF-8 bytes.

A batch of texts is one byte buffer.  Words are runs of bytes that are no separator;
the hash of every word comes from one running sum over the buffer, so the cost is a few
array operations per byte however short the words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that ends a word: tab, line feed, vertical tab, form feed, carriage return, blank.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
SLICE_BYTES = 1 << 19
_ROOT = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_ROOT, -1, 1 << 64)
_MASK = (1 << 64) - 1


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """A map of bytes: separators become 0, A-Z lower case if asked, others stay.

    The null character, unless it separates words, becomes a byte that UTF-8 never has.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


def slices(batch: pa.RecordBatch, column: str, budget: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of one slice hold about ``budget`` bytes, or one text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + budget, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    # An idle Python worker stays in memory beside the stages that follow.
    pa.default_memory_pool().release_unused()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(32)
    return h


_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, base & _MASK, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 16 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Words:
    """Words of a slice of texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    lengths: np.ndarray | None = None  # bytes of each text

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word; equal words have equal hashes."""
        n = len(self.data)
        running = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.data.astype(np.uint64) * _power_table(_ROOT, n), out=running[1:])
        raw = (running[self.end] - running[self.start]) * _power_table(_INVERSE, n + 1)[self.start]
        return mix(raw + (self.end - self.start).astype(np.uint64))


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Find the words of each text; ``table`` says which bytes separate them. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    raw = texts.buffers()[2]
    data = table[np.frombuffer(raw, dtype=np.uint8)[low:high]] if raw is not None and high > low \
        else np.empty(0, dtype=np.uint8)
    offsets = offsets - low
    edges = offsets[offsets < len(data)]
    inside = data != 0
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[edges] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), np.diff(offsets))


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """The distinct hashed shingles of ``size`` words of each text, ascending.

    A text with fewer words has its whole sequence as its only shingle, an empty text
    has none.
    """
    h = words.hashes()
    rolled = np.zeros(max(len(h) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_ROOT) + h[k:k + len(rolled)]
    rolled = mix(rolled)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for x in h[a:b]:
                whole = np.uint64((int(whole) * _ROOT + int(x)) & _MASK)
            out.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out
