"""Suffix arrays by induced sorting, and common prefixes in the order of the text."""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, size: int, seeds: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Sort the suffixes at ``wanted`` positions from sorted ``seeds``.

    Walking over the sorted suffixes from the smallest, the suffix one place to the left of
    each goes to the next free place of its own first symbol. Symbols whose suffixes do not
    lead to each other are walked over together.
    """
    room = np.bincount(text[wanted], minlength=size)
    planted = np.bincount(text[seeds], minlength=size)
    start = np.concatenate([[0], np.cumsum(room + planted)])
    free, own_end = start[:-1].copy(), start[:-1] + room
    order = np.full(int(start[-1]), -1, np.int64)
    first = np.cumsum(planted) - planted
    order[np.arange(len(seeds)) + (own_end - first)[text[seeds]]] = seeds

    def lead_left(sources: np.ndarray) -> None:
        left = sources[sources > 0] - 1
        left = left[wanted[left]]
        if not len(left):
            return
        symbols = text[left]
        by_symbol = np.argsort(symbols, kind="stable")
        left, symbols = left[by_symbol], symbols[by_symbol]
        begins = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        counts = np.diff(np.append(begins, len(symbols)))
        order[free[symbols] + np.arange(len(symbols)) - np.repeat(begins, counts)] = left
        free[symbols[begins]] += counts

    symbol, ahead = 0, 1
    while symbol < size:
        end = min(size, symbol + ahead)
        sources = order[start[symbol] : start[end]]
        sources = sources[sources >= 0]
        left = np.maximum(sources - 1, 0)
        leads = (sources > 0) & wanted[left]
        targets = np.minimum.accumulate(np.where(leads, text[left], size)) if len(sources) else sources
        at = text[sources]
        unsafe = np.flatnonzero(at >= targets)
        if len(unsafe):
            end = min(int(at[unsafe[0]]), int(targets[unsafe[0]]))
        elif len(targets):
            end = min(end, int(targets[-1]))
        if end > symbol:
            lead_left(sources[: np.searchsorted(at, end)])
        else:
            # This symbol leads to itself: walk over its own suffixes as they appear.
            end, done = symbol + 1, start[symbol]
            while done < free[symbol]:
                upto = free[symbol]
                lead_left(order[done:upto])
                done = upto
            lead_left(order[own_end[symbol] : start[end]])
        ahead = 2 * (end - symbol)
        symbol = end
    return order[np.arange(len(order)) < np.repeat(own_end, room + planted)]


def suffix_array(text: np.ndarray, size: int) -> np.ndarray:
    """The positions of all suffixes in sorted order.

    ``text`` holds symbols below ``size`` and ends with a 0 that occurs nowhere else. A
    suffix is small if it sorts before the next one, else large. Small ones after a large
    one cut the text into substrings. Sorting these, recursively if some are equal, gives
    the order from which all other suffixes follow.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    # A run of equal symbols sorts like its last one.
    last = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    run_end = last[np.searchsorted(last, np.arange(n))]
    small = text[run_end] < text[np.minimum(run_end + 1, n - 1)]
    small[-1] = True
    leftmost = small & np.concatenate([[False], ~small[:-1]])
    cuts = np.flatnonzero(leftmost)
    rest = small.copy()
    rest[-1] = False

    def spread(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        large = _induce(text, size, seeds, ~small)
        return large, _induce(size - 1 - text, size, large[::-1], rest)[::-1]

    _, found = spread(cuts[np.argsort(text[cuts], kind="stable")])
    ordered = np.concatenate([[n - 1], found[leftmost[found]]])
    # Name the substrings: equal neighbours in the order share a name.
    length = np.zeros(n, np.int64)
    length[cuts] = np.append(np.diff(cuts), 0) + 1
    a, b = ordered[:-1], ordered[1:]
    equal = length[a] == length[b]
    open_pairs, offset = np.flatnonzero(equal), 0
    while len(open_pairs):
        same = text[a[open_pairs] + offset] == text[b[open_pairs] + offset]
        equal[open_pairs[~same]] = False
        offset += 1
        open_pairs = open_pairs[same & (length[a[open_pairs]] > offset)]
    names = np.zeros(n, np.int64)
    names[ordered] = np.concatenate([[0], np.cumsum(~equal)])
    if not equal.all() and names.max() + 1 < len(cuts):
        ordered = cuts[suffix_array(names[cuts], int(names.max()) + 1)]
    large, found = spread(ordered)
    both = np.concatenate([[n - 1], large, found])
    return both[np.argsort(2 * text[both] + small[both], kind="stable")]


def byte_words(data: bytes) -> np.ndarray:
    """The eight bytes that start at each position, as one number."""
    words = np.empty(max(len(data) - 7, 0), np.uint64)
    for offset in range(min(8, len(words))):
        part = words[offset::8]
        part[:] = np.frombuffer(data, "<u8", len(part), offset)
    return words


def common_prefixes(data: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """In text order, whether each suffix shares ``length`` bytes with the one sorted before it.

    ``order`` is the suffix array of ``data``, and ``length`` at least eight. Eight bytes
    are compared at a time, and only suffixes that are still equal go on.
    """
    before = np.full(len(data), -1, np.int64)
    before[order[1:]] = order[:-1]
    place = np.arange(len(data))
    equal = np.flatnonzero((before >= 0) & (np.maximum(before, place) <= len(data) - length))
    words = byte_words(data)
    for offset in [*range(0, length - 8, 8), length - 8]:
        equal = equal[words[equal + offset] == words[before[equal] + offset]]
    shared = np.zeros(len(data), bool)
    shared[equal] = True
    return shared
