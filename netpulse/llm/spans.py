"""Words of an Arrow batch as stretches of its bytes, for work that needs the words and not only their hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from netpulse.llm.text import mix, powers

_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_set(separators: str | bytes) -> np.ndarray:
    """A table of 256 flags, true for the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(separators.encode() if isinstance(separators, str) else separators)] = True
    return table


@dataclass
class Spans:
    """Words in order: word ``i`` is ``raw[begin[i]:end[i]]`` and stands in row ``row[i]``."""

    raw: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same wherever the word stands."""
        if not len(self.begin):
            return np.zeros(0, np.uint64)
        n = len(self.raw)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.raw + np.uint64(1)) * powers(_BASE, n))])
        return mix((total[self.end] - total[self.begin]) * powers(_INVERSE, n)[self.begin])


def word_spans(raw: np.ndarray, at: np.ndarray, separators: np.ndarray) -> Spans:
    """The runs of bytes outside ``separators`` in each row ``raw[at[i]:at[i + 1]]``."""
    word = np.concatenate([[False], ~separators[raw], [False]])
    cut = np.zeros(len(raw) + 1, bool)  # words of two rows never join
    cut[at] = True
    begin = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    end = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    return Spans(raw, begin, end, np.searchsorted(at, begin, side="right") - 1)
