"""64-bit hashes of words, word sequences and byte strings, vectorised over one text at a time.

A word is a maximal run of bytes other than ASCII white space. All hashes are fixed functions of
the bytes, so they agree between executors, runs and machines.
"""

from __future__ import annotations

import numpy as np

#: Words of a long text are hashed in pieces of about this many bytes, which bounds memory.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes about half of the output bits."""
    z = values.astype(np.uint64)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, 1 << 16)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


class RangeHashes:
    """Hashes of any stretch of a sequence of 64-bit values, from one pass over it."""

    def __init__(self, values: np.ndarray):
        up, self._down = _power_tables(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every stretch of ``length`` values, by start; empty when there are fewer."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * self._down[:count]) if count else np.zeros(0, np.uint64)


def byte_values(text: bytes) -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return _BYTE_VALUES[np.frombuffer(text, np.uint8)]


def _word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """Hash of every word of ``text`` in order; ``lower`` reads A-Z as a-z."""
    data, found, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data):
        end = min(len(data), at + PIECE_BYTES)
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        piece = _LOWER[data[at:end]] if lower else data[at:end]
        starts, ends = _word_bounds(piece)
        found.append(RangeHashes(_BYTE_VALUES[piece]).of(starts, ends))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def sequence_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive units, by start; empty when there are fewer."""
    count = len(units) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = units[:count].copy()
    for j in range(1, length):
        total *= _ODD
        total += units[j : j + count]
    return mix(total)


def shingle_set(text: bytes, words: int, lower: bool = True) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles of ``text``.

    A text with fewer words has its whole word sequence as its one shingle; a text without words
    has none.
    """
    units = word_hashes(text, lower)
    if not len(units):
        return units
    return np.unique(sequence_hashes(units, min(words, len(units))))


def anchors(units: np.ndarray, window: int) -> np.ndarray:
    """Of every ``window`` consecutive units, the position of the smallest one (the first of equals).

    Equal stretches of units therefore choose the same anchors wherever they stand. Returns one
    position per window start; neighbouring windows mostly share theirs.
    """
    count = len(units) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    # The upper 40 bits of the unit decide, then the position in the lower 24 bits.
    low = np.uint64((1 << 24) - 1)
    keys = (units & ~low) | (np.arange(len(units), dtype=np.uint64) & low)
    padded = np.full(-(-len(keys) // window) * window, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[window - 1 : window - 1 + count])
    starts = np.arange(count, dtype=np.int64)
    return starts + (((least & low).astype(np.int64) - starts) & int(low))
