"""Suffix arrays of byte strings by induced sorting.

Suffixes are of type S (smaller than the next suffix) or L (larger). The leftmost S
of each run of S is sorted first; the order of all other suffixes follows from it in
two sweeps over the first bytes. Each sweep handles all suffixes with one first byte
together.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True for suffixes that are smaller than the one after them; the last suffix is larger than the empty one."""
    n = len(text)
    step = np.diff(text.astype(np.int16))
    at = np.where(step != 0, np.arange(n - 1), n - 1)
    following = np.minimum.accumulate(np.append(at, n - 1)[::-1])[::-1]
    return np.append(step > 0, False)[following]


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    n = len(text)
    counts = np.bincount(text, minlength=256)
    starts = np.cumsum(counts) - counts
    order = np.empty(n, np.int32)
    first_bytes = text[leftmost]
    bounds = np.searchsorted(first_bytes, np.arange(257))
    heads, tails = starts.copy(), starts + counts

    def place(suffixes: np.ndarray, wanted: bool) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[smaller[before] == wanted]
        if not len(before):
            return
        keys = text[before]
        by_key = np.argsort(keys, kind="stable")
        before, keys = before[by_key], keys[by_key]
        own = np.bincount(keys, minlength=256)
        rank = np.arange(len(keys)) - (np.cumsum(own) - own)[keys]
        if wanted:
            order[tails[keys] - 1 - rank] = before
            np.subtract(tails, own, out=tails)
        else:
            order[heads[keys] + rank] = before
            np.add(heads, own, out=heads)

    place(np.array([n], np.int32), False)
    used = np.flatnonzero(counts)
    for byte in used:
        done = starts[byte]
        while done < heads[byte]:
            batch, done = order[done : heads[byte]].copy(), heads[byte]
            place(batch, False)
        place(leftmost[bounds[byte] : bounds[byte + 1]], False)
    for byte in used[::-1]:
        done = starts[byte] + counts[byte]
        while done > tails[byte]:
            batch, done = order[tails[byte] : done][::-1].copy(), tails[byte]
            place(batch, True)
        place(order[starts[byte] : heads[byte]][::-1].copy(), True)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix of ``text`` (bytes), in the order of the suffixes."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    smaller = suffix_types(text)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if not len(leftmost):
        return _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    # Sorting them by their first byte alone and inducing puts the substrings between them in order.
    rough = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    found = rough[is_leftmost[rough]]

    powers = np.cumprod(np.full(n + 1, _BASE, np.uint64))
    inverse = np.cumprod(np.full(n + 1, np.uint64(pow(int(_BASE), -1, 1 << 64)), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[:n])])
    ends = np.append(leftmost[1:] + 1, n)
    place = np.zeros(n, np.int32)
    place[leftmost] = np.arange(len(leftmost))
    codes, lengths = (sums[ends] - sums[leftmost]) * inverse[leftmost], ends - leftmost
    at = place[found]
    name = np.zeros(len(leftmost), np.int64)
    name[at] = np.concatenate([[0], np.cumsum((codes[at][1:] != codes[at][:-1]) | (lengths[at][1:] != lengths[at][:-1]))])
    # Equal substrings are told apart by what follows them; each round looks twice as far.
    span = 1
    while name.max() + 1 < len(name):
        beyond = np.append(name[span:] + 1, np.zeros(min(span, len(name)), np.int64))
        pair = name * np.int64(len(name) + 1) + beyond
        at = np.argsort(pair, kind="stable")
        ordered = pair[at]
        name[at] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        span *= 2
    in_order = np.empty(len(leftmost), np.int32)
    in_order[name] = leftmost
    return _induce(text, smaller, in_order)


def common_prefixes(text: np.ndarray, order: np.ndarray, enough: int) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in ``order``; counted up to ``enough``.

    The array is in the order of the text (permuted), so that neighbours read neighbouring memory.
    """
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int32)
    left = np.flatnonzero(before >= 0)
    other = before[left]
    padded = np.concatenate([text.astype(np.int16), [-1]])
    for _ in range(enough):
        if not len(left):
            break
        a, b = left + shared[left], other + shared[left]
        same = (a < n) & (b < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])
        left, other = left[same], other[same]
        shared[left] += 1
    return shared
