"""Hashes of word sequences, computed in bulk with numpy inside Spark tasks.

Words are maximal runs of bytes other than ASCII white space, with A-Z in lower case.  A word gram is a run of
``size`` consecutive words; a text with fewer words has one gram, its whole word sequence, and a text without
words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Texts are hashed together up to this many bytes, so that temporary arrays stay small.
CHUNK_BYTES = 1 << 20
_WHITE = b" \t\n\r\x0b\x0c"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; a bijection, so different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[65:91] = values[97:123]
    values[list(_WHITE)] = 0
    return values


_VALUES = _byte_values()
_POWERS = np.cumprod(np.full(1 << 12, 0x5851F42D4C957F2D, dtype=np.uint64))
_PLACES = mix(np.arange(1, 65, dtype=np.uint64))


def _hash_chunk(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words of ``data``."""
    values = _VALUES[np.frombuffer(data, np.uint8)]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    first = starts[0]
    lengths = np.diff(np.append(starts, len(values)))
    place = np.arange(first, len(values)) - np.repeat(starts, lengths)
    values = values[first:] * _POWERS[place & 0xFFF]
    return starts, mix(np.add.reduceat(values, starts - first))


def _hash_long(data: bytes) -> np.ndarray:
    """Word hashes of a text of any length, cut at white space."""
    found, at = [], 0
    while at < len(data):
        end = at + CHUNK_BYTES
        while end < len(data) and data[end] not in _WHITE:
            end += 1
        found.append(_hash_chunk(data[at:end])[1])
        at = end
    return np.concatenate(found)


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """One array of word hashes per text, in order; null counts as empty."""
    waiting: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if waiting:
            ends = np.cumsum([len(x) + 1 for x in waiting])
            starts, hashes = _hash_chunk(b" ".join(waiting))
            yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if len(data) > CHUNK_BYTES:
            yield from flush()
            waiting, size = [], 0
            yield _hash_long(data)
            continue
        waiting.append(data)
        size += len(data)
        if size > CHUNK_BYTES:
            yield from flush()
            waiting, size = [], 0
    yield from flush()


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the word grams of a text, in text order, repeats included."""
    if not len(words):
        return words
    width = min(size, len(words))
    last = len(words) - width + 1
    total = np.full(last, width, dtype=np.uint64)
    for i in range(width):
        total += words[i : i + last] * (_PLACES[i] | np.uint64(1))
    return mix(total)


def set_hash(items: np.ndarray) -> np.uint64:
    """Hash of a set of distinct hashes, whatever their order."""
    total = mix(items ^ np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64)
    return mix(np.array([total], dtype=np.uint64) + np.uint64(len(items)))[0]
