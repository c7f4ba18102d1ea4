"""Words and word windows of Arrow text columns, found and hashed on their UTF-8 bytes.

A word is a longest run of characters other than space and the control characters 9 to 13.
Hashes have 64 bits and depend only on the words' bytes, so they agree between machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

# A-Z to a-z, every other byte unchanged.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (the SplitMix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def row_slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows; nulls count as empty texts.

    Yields each run's bytes and its row offsets in them. A run holds at most ``most_bytes``, or
    one longer row.
    """
    column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most_bytes, side="right")) - 1)
        yield raw[at[row]: at[end]], at[row: end + 1] - at[row]
        row = end


class Words:
    """The words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    def __init__(self, raw: np.ndarray, at: np.ndarray, fold: bool = False):
        self.raw = FOLDED[raw] if fold else raw
        self.at = at
        inside = np.zeros(len(raw) + 2, dtype=bool)
        inside[1:-1] = ~BLANK[raw]
        fresh = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(raw))]
        fresh[edges] = inside[edges + 1]
        last[edges - 1] = inside[edges]
        self.start = np.flatnonzero(fresh)
        self.end = np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.start, at)
        self.count = np.diff(self.first)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text holds."""
        total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return total[self.at[1:]] - total[self.at[:-1]]

    def hashes(self) -> np.ndarray:
        """One hash per word: a polynomial over its bytes, from running sums over all bytes."""
        up, down = _power_tables(len(self.raw) + 1)
        total = np.zeros(len(self.raw) + 1, dtype=np.uint64)
        np.cumsum(_CODES[self.raw] * up[: len(self.raw)], dtype=np.uint64, out=total[1:])
        return mix((total[self.end] - total[self.start]) * down[self.start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the window of ``width`` words that starts at each word.

        Windows that reach past their text's end hold no meaning; a text's last usable one
        starts ``width`` words before its end.
        """
        each = np.concatenate((self.hashes(), np.zeros(width, dtype=np.uint64)))
        n, total = len(self.start), np.zeros(len(self.start), dtype=np.uint64)
        for j in range(width):
            # Chained, so that no sum of places equals another.
            total = mix(total + each[j: n + j])
        return total
