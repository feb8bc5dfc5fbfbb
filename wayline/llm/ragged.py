"""Ragged arrays: runs of different lengths kept in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins, and as the last entry where they all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slices_of(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive rows, about ``most`` in size together; a larger row may end a slice."""
    cuts = np.flatnonzero(np.diff(starts_of(sizes)[:-1] // most)) + 1
    bounds = [0, *cuts.tolist(), len(sizes)]
    return (slice(low, high) for low, high in zip(bounds, bounds[1:]) if high > low)


def pick(values: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given runs one after another, and each run's length."""
    lengths = starts[runs + 1] - starts[runs]
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[runs] - (ends - lengths), lengths)], lengths


def pack_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers as little-endian base-128 bytes, and each one's number of bytes."""
    sizes = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in range(7, 63, 7))
    starts = starts_of(sizes)
    packed = np.zeros(starts[-1], np.uint8)
    for place in range(int(sizes.max(initial=0))):
        has = sizes > place
        more = (sizes[has] > place + 1).astype(np.uint8) << 7
        packed[starts[:-1][has] + place] = (values[has] >> (7 * place) & 127).astype(np.uint8) | more
    return packed, sizes


def unpack_varints(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The integers that ``pack_varints`` wrote, and the index of each one's last byte."""
    last = np.flatnonzero(packed < 128)
    first = np.concatenate([[0], last[:-1] + 1])[:len(last)]
    values = np.zeros(len(last), np.int64)
    for place in range(int((last - first).max(initial=-1)) + 1):
        has = first + place <= last
        values[has] |= (packed[first[has] + place].astype(np.int64) & 127) << (7 * place)
    return values, last
