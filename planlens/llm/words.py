"""Words of many texts at once, as flat arrays.

A task of a text job receives its rows as Arrow batches.  The functions here
treat all texts of a batch as one run of bytes and find words, word hashes and
hashes of word windows with array operations, so no Python code runs per word.

Words are maximal runs of bytes that are not separators.  Equal words have
equal 64-bit hashes in every task, whatever batch they stand in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 3


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits, without collisions."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int) -> np.ndarray:
    steps = np.full(_PIECE + 1, base & (2**64 - 1), np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_tables: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _tables:
        _tables.extend([_powers(_BASE), _powers(pow(_BASE, -1, 2**64))])
    return _tables


@dataclass
class Words:
    """The words of a block of texts.

    ``first[d]`` to ``first[d + 1]`` are the words of text ``d``; ``start`` and
    ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.start), np.uint64)
        up, down = _power_tables()
        at = 0
        while at < len(out):
            origin = self.start[at]
            to = max(int(np.searchsorted(self.end, origin + _PIECE, "right")), at + 1)
            length = int(self.end[to - 1] - origin)
            if length > _PIECE:  # one word longer than the tables
                out[at] = _long_word_hash(self.data[origin:origin + length])
            else:
                sums = np.zeros(length + 1, np.uint64)
                np.cumsum(_BYTE_CODES[self.data[origin:origin + length]] * up[:length], out=sums[1:])
                begin, stop = self.start[at:to] - origin, self.end[at:to] - origin
                out[at:to] = (sums[stop] - sums[begin]) * down[begin]
            at = to
        return mix(out + (self.end - self.start).astype(np.uint64))


def _long_word_hash(word: np.ndarray) -> np.uint64:
    up, _ = _power_tables()
    total = 0
    for k in range(0, len(word), _PIECE):
        piece = word[k:k + _PIECE]
        part = int(np.sum(_BYTE_CODES[piece] * up[:len(piece)], dtype=np.uint64))
        total = (total + part * pow(_BASE, k, 2**64)) % 2**64
    return np.uint64(total)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Finds the words of each text; a null text has none.  ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one run, and where each text begins in it; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring entries, by doubling; windows may span texts."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    have, out = 1, hashes
    while have < width:
        step = min(have, width - have)  # the two halves overlap in the last step
        out = mix(out[:-step] * np.uint64(0xD6E8FEB86659FD93) + out[step:] + np.uint64(step))
        have += step
    return out


def windows_inside(counts: np.ndarray, width: int) -> np.ndarray:
    """Marks the window starts whose window stays within one text."""
    left = np.repeat(np.cumsum(counts), counts) - np.arange(int(counts.sum()))
    return (left >= width)[:max(len(left) - width + 1, 0)]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches into blocks of whole rows with at most ``most`` bytes of text, one row at least."""
    for batch in batches:
        at = 0
        _, offsets = text_bytes(batch.column(column))
        while at < batch.num_rows:
            to = max(int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1, at + 1)
            yield batch.slice(at, to - at)
            at = to
