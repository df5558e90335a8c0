"""Words of a text and their 64-bit hashes, as numpy arrays over the text's UTF-8 bytes.

A word is a run of bytes other than space and the control characters tab to carriage return. All of
those are single bytes in UTF-8, so words can be cut and hashed without decoding.
"""

from __future__ import annotations

import numpy as np

WHITESPACE = b" \t\n\v\f\r"
GAP = np.zeros(256, bool)
GAP[list(WHITESPACE)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_BYTE = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(pow(_BASE, -1, 2**64), _BLOCK)


_HALF, _MIX = np.uint64(32), np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits (a bijection)."""
    h = (h ^ (h >> _HALF)) * _MIX
    h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the words of a byte array."""
    edges = np.flatnonzero(np.diff(GAP[data], prepend=True, append=True))
    return edges[0::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes hash alike wherever they stand.

    Prefix sums of a polynomial over the bytes give every span's hash at once. They are taken over blocks
    of at most a megabyte (or one span, if that is longer), so memory does not grow with the text.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        n = int(ends[to - 1] - low)
        up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data[low : low + n]] * up[:n], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * down[a]
        at = to
    return mix(out)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n successive hashes, in order; none if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, n):
        out *= np.uint64(0xC2B2AE3D27D4EB4F)
        out += hashes[k : k + count]
    return mix(out)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def shingle_sets(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words, A-Z lower-cased.

    A text of fewer words is one shingle; a null text or one without words has none.
    """
    parts = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = LOWER[np.frombuffer(b" ".join(parts), np.uint8)]
    starts, ends = word_bounds(data)
    hashes = span_hashes(data, starts, ends)
    every = windows(hashes, size)
    edges = np.searchsorted(starts, np.cumsum([0, *(len(part) + 1 for part in parts)])).tolist()
    out = []
    for a, b in zip(edges, edges[1:]):
        if b - a >= size:
            found = np.sort(every[a : b - size + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            out.append(windows(hashes[a:b], b - a) if b > a else hashes[:0])
    return out
