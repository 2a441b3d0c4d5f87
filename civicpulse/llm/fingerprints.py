"""64-bit fingerprints of words, word windows and byte windows, computed with numpy.

A stretch of bytes is hashed as a polynomial over its bytes, with a random weight
per byte value, modulo the prime 2**31 - 1 and for two bases; both results make one
fingerprint. Modulo a power of two, patterned texts could be equal by construction.
Cumulative sums make the fingerprint of any stretch two lookups, so all windows of a
text cost a few array operations.
"""

from __future__ import annotations

import numpy as np

_PRIME = np.uint64((1 << 31) - 1)
_SHIFT = np.uint64(31)
_BASES = (1_103_515_245, 1_812_433_253)
_SPACE = 32
_STRIDE = 1 << 15  # places worked on at a time, so that they stay in the processor's cache


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _folded(x: np.ndarray) -> np.ndarray:
    """The same values modulo the prime, 31 bits shorter or nearly below the prime. Changes ``x``."""
    high = x >> _SHIFT
    x &= _PRIME
    x += high
    return x


def _reduced(x: np.ndarray) -> np.ndarray:
    """Values below 2**63 modulo the prime. Changes ``x``."""
    x = _folded(_folded(x))
    x += np.uint64(1)  # the prime itself becomes zero
    x = _folded(x)
    x -= np.uint64(1)
    return x


_WEIGHTS = [_reduced(_mixed(np.arange(start, start + 256, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(2)) for start in (1, 1001)]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo the prime, kept for the next call."""
    known = _powers.get(base, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate((known, _reduced(known * np.uint64(pow(base, len(known), int(_PRIME))))))
    _powers[base] = known
    return known[:n]


class Stretches:
    """Fingerprints of stretches of one byte string."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        self.sums = [np.zeros(len(codes) + 1, np.uint64) for _ in _BASES]
        for sums, base, weights in zip(self.sums, _BASES, _WEIGHTS):
            powers = _powers_of(base, len(codes))
            for i in range(0, len(codes), _STRIDE):
                sums[i + 1:i + 1 + _STRIDE] = _folded(weights[codes[i:i + _STRIDE]] * powers[i:i + _STRIDE])
            np.cumsum(sums, out=sums)
        self.back = [_powers_of(pow(base, -1, int(_PRIME)), len(codes) + 1) for base in _BASES]

    def _of(self, starts: slice | np.ndarray, ends: slice | np.ndarray) -> np.ndarray:
        """Fingerprints from the sums over stretches, brought to the start of the text."""
        first, second = (_reduced(_folded(sums[ends] - sums[starts]) * back[starts]) for sums, back in zip(self.sums, self.back))
        return _mixed(first << _SHIFT | second)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._of(starts, ends)

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of all windows of ``size`` bytes, by start."""
        out = np.empty(max(0, len(self.sums[0]) - size), np.uint64)
        for i in range(0, len(out), _STRIDE):
            stop = min(i + _STRIDE, len(out))
            out[i:stop] = self._of(slice(i, stop), slice(i + size, stop + size))
        return out


def spaced_words(text: bytes | None, letters: bytes | None = None) -> bytes:
    """The words of a text joined by single spaces.

    Words are separated by ASCII white space; ``letters`` is an optional table
    that translates each byte first, to fold case or to turn more bytes into spaces.
    """
    if not text:
        return b""
    return b" ".join((text.translate(letters) if letters else text).split())


def word_bounds(spaced: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of a text made by ``spaced_words``."""
    if not spaced:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(spaced, np.uint8) == _SPACE)
    return np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(spaced)]))


def word_windows(spaced: bytes, size: int) -> tuple[np.ndarray, int]:
    """Fingerprints of all windows of ``size`` words, by first word, and the number of words."""
    starts, ends = word_bounds(spaced)
    if len(starts) < size:
        return np.zeros(0, np.uint64), len(starts)
    return Stretches(spaced).between(starts[:len(starts) - size + 1], ends[size - 1:]), len(starts)


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie inside a window of ``size`` places at one of ``starts``."""
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.subtract.at(change, np.minimum(starts + size, length), 1)
    return np.cumsum(change[:-1]) > 0
