"""Simple-8b: integers packed into 64-bit words, as many per word as fit.

The low four bits of a word are its selector; the other 60 hold a fixed number of integers of a
fixed width. Selector 0 is an escape: the whole next word is one integer.
"""

from __future__ import annotations

import numpy as np

# Integers per word and bits of each, by selector from 1 on
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))


def encode(values: np.ndarray) -> np.ndarray:
    """Pack unsigned 64-bit integers into words. The last word may be padded with zeros."""
    values = np.ascontiguousarray(values, np.uint64)
    # Exact below 2**53. Rounding can only call a value one bit wider, which costs a little space.
    width = np.zeros(len(values) + 60, np.uint8)
    width[:len(values)] = np.frexp(values.astype(np.float64))[1]
    selector = np.zeros(len(values), np.uint8)  # of a word that would start at each place
    for number, (count, bits) in reversed([*enumerate(LAYOUTS, 1)]):
        too_wide = np.zeros(len(width) + 1, np.int32)
        np.cumsum(width > bits, out=too_wide[1:])
        selector[too_wide[count:count + len(values)] == too_wide[:len(values)]] = number
    step = np.array([1, *[count for count, _ in LAYOUTS]])[selector]
    # Words start where the steps lead from 0. Jumps of 1, 2, 4, ... words double the known starts.
    jump = np.append(np.minimum(np.arange(len(values)) + step, len(values)), len(values))
    first = np.zeros(1, np.int64)
    while first[-1] < len(values):
        first, jump = np.concatenate([first, jump[first]]), jump[jump]
    first = first[first < len(values)]
    chosen = selector[first]
    place = np.concatenate([[0], np.cumsum(1 + (chosen == 0))])
    words = np.zeros(place[-1], np.uint64)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for number in np.unique(chosen):
        here = chosen == number
        if number == 0:
            words[place[:-1][here] + 1] = values[first[here]]
            continue
        count, bits = LAYOUTS[number - 1]
        packed = np.full(here.sum(), number, np.uint64)
        for k in range(count):
            packed |= padded[first[here] + k] << np.uint64(4 + k * bits)
        words[place[:-1][here]] = packed
    return words


def decode(words: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` integers packed in ``words``."""
    selector = (words & np.uint64(15)).astype(np.int64)
    if not selector.all():  # a word after an escape is no selector, whatever its low bits are
        at = 0
        while (jump := np.flatnonzero(selector[at:] == 0)).size:
            at += int(jump[0]) + 2
            selector[at - 1] = -1
    held = np.array([1, *[n for n, _ in LAYOUTS], 0])[selector]
    start = np.cumsum(held) - held
    values = np.zeros(int(held.sum()), np.uint64)
    for number in np.unique(selector[selector >= 0]):
        here = np.flatnonzero(selector == number)
        if number == 0:
            values[start[here]] = words[here + 1]
            continue
        size, bits = LAYOUTS[number - 1]
        for k in range(size):
            values[start[here] + k] = words[here] >> np.uint64(4 + k * bits) & np.uint64((1 << bits) - 1)
    return values[:count]
