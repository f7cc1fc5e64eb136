"""Hashes of words and word n-grams, computed for many texts at once with numpy.

Texts come as UTF-8 bytes. A-Z count as lower case, and words are what stands
between ASCII white space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

#: Bytes hashed together; a longer word is hashed on its own.
WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS: list[np.ndarray] = []


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if not _POWERS:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(WINDOW + 1, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return _POWERS[0], _POWERS[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; one-to-one."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _long_word(word: np.ndarray) -> np.ndarray:
    lowered = (_LOWER[word] - 1).astype(np.uint8).tobytes()
    return np.frombuffer(hashlib.blake2b(lowered, digest_size=8).digest(), dtype=np.uint64)


def words_at(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of ``text`` in order, and where each one starts."""
    data = np.frombuffer(text, dtype=np.uint8)
    powers, inverse = _powers()
    found, places, at = [], [], 0
    while at < len(data):
        part = data[at:at + WINDOW]
        space = _SPACE[part]
        if at + WINDOW < len(data) and not _SPACE[data[at + WINDOW]]:
            last = np.flatnonzero(space)
            if not len(last):
                end = at + WINDOW
                while end < len(data) and not _SPACE[data[end]]:
                    end += 1
                found.append(_long_word(data[at:end]))
                places.append(np.array([at]))
                at = end
                continue
            part, space = part[:last[-1] + 1], space[:last[-1] + 1]
        edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_LOWER[part] * powers[:len(part)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]
                         + (ends - starts).astype(np.uint64)))
        places.append(starts + at)
        at += len(part)
    if not found:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    return np.concatenate(found), np.concatenate(places)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; of the whole text if it has fewer."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = mix(total) + words[i:len(words) - n + 1 + i]
    return mix(total)


def words_of(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and the number of words of each text."""
    words, starts = words_at(b"\n".join(texts))
    ends = np.cumsum([len(text) + 1 for text in texts])
    return words, np.diff(np.searchsorted(starts, ends), prepend=0)


def slices(batches: Iterator[pd.DataFrame], column: str = "text",
           most: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """Cut batches so that the texts of a slice have about ``most`` bytes together."""
    for batch in batches:
        if len(batch):
            part = np.cumsum(batch[column].map(len).to_numpy()) // most
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(part)) + 1):
                yield batch.iloc[rows]
