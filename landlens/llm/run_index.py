"""A run-length index of a text: matching statistics from the ends of its BWT runs.

The Burrows-Wheeler transform of repetitive text has few runs of equal letters. Inside a run,
the longest match of a suffix is one shorter than that of the suffix before it in the text, so
only the suffixes at run ends are compared with their neighbours. All other match lengths
follow from these samples while the text is read once from left to right.
"""

from __future__ import annotations

import numpy as np


#: Symbols that the first sort looks at together; with the parts' numbers they fill 63 bits.
PACKED, MOST_PARTS = 5, 1 << 22


def _ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank of every suffix by prefix doubling; only suffixes still tied are sorted again."""
    n = len(symbols)
    key, ended = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in range(PACKED):
        ahead = np.full(n, -1, np.int64)
        ahead[:max(n - i, 0)] = symbols[i:]
        ended = np.where((ended == 0) & (ahead < 0), -ahead, ended)
        key = key * 257 + np.where(ended > 0, 0, ahead + 1)
    key = key * MOST_PARTS + ended  # the parts' ends are symbols of their own
    order = np.argsort(key, kind="stable")
    sorted_ = key[order]
    heads = np.concatenate(([True], sorted_[1:] != sorted_[:-1]))
    first = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = first, -1
    tied = order[~(heads & np.append(heads[1:], True))]
    length = PACKED
    while len(tied):
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + length, n)] + 1
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        group = rank[tied]
        heads = np.concatenate(([True], key[1:] != key[:-1]))
        start = np.concatenate(([True], group[1:] != group[:-1]))
        at = np.arange(len(tied))
        inside = np.maximum.accumulate(np.where(heads, at, 0)) - np.maximum.accumulate(np.where(start, at, 0))
        rank[tied] = group + inside
        tied = tied[~(heads & np.append(heads[1:], True))]
        length *= 2
    return rank[:n]


def _common(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of each pair of suffixes."""
    size = np.zeros(len(a), np.int64)
    last = len(symbols) - 1
    going, step = np.arange(len(a)), 16
    ahead = np.arange(step)
    while len(going):
        x, y = a[going] + size[going], b[going] + size[going]
        same = symbols[np.minimum(x[:, None] + ahead, last)] == symbols[np.minimum(y[:, None] + ahead, last)]
        equal = np.where(same.all(1), step, same.argmin(1))
        size[going] += equal
        going = going[equal == step]
    return size


def longest_matches(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of ``parts``, the length of the longest match from there on that also
    starts anywhere else in them. Returns these lengths end to end, with one 0 after each part,
    and the parts' offsets among them. No match goes beyond the end of a part."""
    offsets = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))
    symbols = np.empty(offsets[-1], np.int64)
    for i, (part, at) in enumerate(zip(parts, offsets)):
        symbols[at:at + len(part)] = part
        symbols[at + len(part)] = -1 - i  # each end is a symbol of its own
    n = len(symbols)
    suffix = np.empty(n, np.int64)
    suffix[_ranks(symbols)] = np.arange(n)
    bwt = symbols[suffix - 1]
    change = np.flatnonzero(bwt[1:] != bwt[:-1]) + 1
    common = _common(symbols, suffix[change], suffix[change - 1])
    longest = np.zeros(n, np.int64)
    # A run's first suffix is compared with the one above it, its last with the one below.
    for ends in (suffix[change], suffix[change - 1]):
        sampled = np.zeros(n, np.int64)
        sampled[ends] = common
        mark = np.zeros(n, np.int64)
        mark[ends] = ends
        last = np.maximum.accumulate(mark)
        np.maximum(longest, sampled[last] - (np.arange(n) - last), out=longest)
    return longest, offsets
