"""Whole Arrow batches of text as numpy arrays of words and word hashes.

A word is a maximal run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``. Texts are
read from the Arrow buffers without making Python strings, in slices of a few megabytes that
always hold whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_ALNUM = np.ones(256, bool)  # white space, ASCII punctuation and control characters
_NOT_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; the table is kept for the next slices."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def forget_powers() -> None:
    """Drop the tables of :func:`powers`; they are built again when needed."""
    _powers.clear()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offsets of its rows; null counts as empty."""
    texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset: texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def plain_bytes(raw: np.ndarray) -> np.ndarray:
    """``raw`` with A-Z lower-cased and a blank for each byte that separates plain words."""
    return np.where(_NOT_ALNUM[raw], np.uint8(32), _LOWER[raw])


def row_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of whole rows whose texts take about ``max_bytes``."""
    if batch.num_rows == 0:
        return
    _, at = text_buffers(batch.column(batch.schema.get_field_index(column)))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


@dataclass
class Words:
    """Words of several documents in order: ``hashes[starts[d]:starts[d + 1]]`` are those of row ``d``."""

    hashes: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def hash_words(texts: pa.Array, plain: bool = False) -> Words:
    """A 64-bit hash of every word; equal words have equal hashes wherever they stand.

    With ``plain``, A-Z are lower-cased and ASCII punctuation separates words like white space.
    """
    raw, at = text_buffers(texts)
    n = len(raw)
    if n == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    if plain:
        raw = _LOWER[raw]
    word = ~(_NOT_ALNUM if plain else _IS_SPACE)[raw]
    edge = np.zeros(n + 1, bool)  # a row's first byte starts a new word
    edge[at] = True
    first = word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last = word.copy()
    last[:-1] &= ~word[1:] | edge[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    total = np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n))
    sums = total[end] - np.where(begin > 0, total[begin - 1], np.uint64(0))
    return Words(mix(sums * powers(_INVERSE, n)[begin]), np.searchsorted(begin, at).astype(np.int64))


def window_hashes(words: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """For each position a hash of the words at the given distances from it, in order.

    The result is shorter than ``words`` by the last distance.
    """
    n = len(words) - places[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i, place in enumerate(places):
        out += words[place: place + n] * np.uint64(2 * i * i + 3 + (i << 40))
    return mix(out)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on, for all positions that have so many."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE, len(words)))])
    return mix((sums[length:] - sums[:n]) * powers(_INVERSE, n))
