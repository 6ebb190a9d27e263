"""Words of a text as numbers: stable hashes of words and of runs of words.

A word is a run of characters other than the six ASCII white-space characters.
Python's ``bytes.split`` cuts exactly there, so texts are handled as UTF-8 bytes.
``folded_words`` hashes the same words without making Python objects of them.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 1 << 64)
_CACHED_WORDS = 1 << 18


class WordHashes(dict):
    """64-bit hashes by word; forgets them all when it has grown too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """The same numbers with their bits well spread (a bijection of 64-bit numbers)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; a table of them grows with the longest text."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(1 << 16, 1 << n.bit_length()), base, np.uint64)
        out[0] = 1
        _powers[base] = np.cumprod(out, dtype=np.uint64)
    return _powers[base][:n]


class Runs:
    """Hashes of runs of neighbouring words, each from two prefix sums."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers(_STEP, n), dtype=np.uint64, out=self.sums[1:])
        self.back = powers(_INVERSE, n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of words start to end - 1, which also depends on their number."""
        total = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        return mixed(total + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; none if the text is shorter."""
    n = len(hashes) - width + 1
    if n < 1:
        return hashes[:0]
    total = hashes[:n].copy()
    for k in range(1, width):
        total = total * np.uint64(_STEP) + hashes[k : n + k]
    return mixed(total)


_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]


def folded_words(text: bytes) -> np.ndarray:
    """Hash of each word of a text, the capitals A to Z taken as small letters."""
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
    return Runs(_LETTERS[raw]).of(edges[::2], edges[1::2])
