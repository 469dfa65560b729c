"""Helpers on the bytes and words of one text, used inside tasks."""

from __future__ import annotations

from typing import Any

import numpy as np
import xxhash

_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Salt for a second hash of the same windows.
SECOND = 0x2545F4914F6CDD1D
_MULTIPLIERS = [
    np.uint64(m)
    for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
]


class WordIds(dict):
    """64-bit ids of words (bytes), remembered so a frequent word is hashed once."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    values ^= values >> np.uint64(29)
    values *= _MIX
    values ^= values >> np.uint64(32)
    return values


def window_hashes(values: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive values, another one for each salt.

    Windows of 2, 4, 8 ... values are hashed from two halves, and the last
    step joins two overlapping windows, so the cost is logarithmic in
    ``length``. Equal windows have equal hashes wherever they stand.
    """
    if len(values) < length:
        return np.empty(0, np.uint64)
    out, size, level = mix(values.astype(np.uint64) + np.uint64(salt)), 1, 0
    while size < length:
        step = min(size, length - size)
        out = mix(out[: len(out) - step] * _MULTIPLIERS[level % 5] + out[step:] + np.uint64(step))
        size, level = size + step, level + 1
    return out


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every run of ``length`` consecutive values."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values = np.minimum(values[: len(values) - step], values[step:])
        size += step
    return values


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n places lie in a window of ``length`` from one of the distinct starts."""
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change[:n]) > 0


def arrow_batch(schema: Any, **columns: Any) -> Any:
    """A record batch with the columns named in the schema."""
    import pyarrow as pa

    return pa.record_batch([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
