"""Words and their hashes, as every word-based operator here defines them.

A word is a maximal run of characters other than the six ASCII white-space
characters. Splitting UTF-8 bytes does exactly that: ``bytes.split()`` knows
only those six, and ``bytes.lower()`` changes only A-Z.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_CACHED_WORDS = 400_000

#: Odd multiplier of the polynomial hashes of word sequences, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


class _WordHashes(dict):
    """64-bit hashes of words; keeps the first ones it sees, to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < _CACHED_WORDS:
            self[word] = value
        return value


_hash_of = _WordHashes().__getitem__


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word, in order."""
    return np.fromiter(map(_hash_of, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (none if there are fewer).

    Doubles the run length step by step, so the work is n * log(size).
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    done, out, power = 0, np.zeros(count, np.uint64), hashes
    length = 1
    rest = size
    while rest:
        if rest & 1:
            out = out * np.uint64(pow(_BASE, length, 1 << 64)) + power[done : done + count]
            done += length
        rest >>= 1
        if rest:
            power = power[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + power[length:]
            length *= 2
    return mix(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of documents that models never learn from."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))
