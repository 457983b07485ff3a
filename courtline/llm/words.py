"""Word and shingle hashing for whole Arrow batches of texts, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A byte map for ``bytes.translate``: white space becomes 0, all other bytes stay, with A-Z in
#: lower case. NUL belongs to words, as 255, a byte that UTF-8 never uses.
SPACED_WORDS = bytes(0 if b in b"\t\n\v\f\r " else b or 255 for b in bytes(range(256)).lower())

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHUNK = 1 << 15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def mapped_texts(texts: pa.Array, byte_map: bytes) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text after ``byte_map``; a null text counts as empty."""
    for text in texts:
        held = text.as_buffer()
        yield np.frombuffer(held.to_pybytes().translate(byte_map) if held else b"", np.uint8)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWER, _POWER_INVERSE = _powers(_BASE, _CHUNK), _powers(_BASE_INVERSE, _CHUNK)


def word_hashes(mapped: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of one mapped text, in order; it depends on the word alone."""
    n = len(mapped)
    if not n:
        return np.empty(0, np.uint64)
    power, inverse = _POWER, _POWER_INVERSE
    if n > _CHUNK:
        power, inverse = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    inside = np.zeros(n + 2, np.bool_)
    np.not_equal(mapped, 0, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mapped * power[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, none if empty."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = words[:len(words) - size + 1]
    for i in range(1, size):
        runs = runs * _BASE + words[i:len(words) - size + 1 + i]
    runs = np.sort(mix(runs + np.uint64(size)))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
