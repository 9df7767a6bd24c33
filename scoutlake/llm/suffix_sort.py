"""Suffix order of a byte string to a fixed depth, by two-stage sorting.

Only suffixes smaller than their successors are sorted directly.  Every other suffix is
larger than its successor, so its place follows from it: scanning the sorted suffixes
by first byte, the ones that begin one byte earlier join the group of that byte in the
order in which their successors come up.
"""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.lib.stride_tricks.as_strided(padded, (len(text), 8), (1, 1)).copy().view(">u8").ravel().astype(np.uint64)


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each position is smaller than the one after it.  The end
    of the string counts as smaller than any byte."""
    begin = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    byte = text[begin].astype(np.int64)
    return np.repeat(byte < np.append(byte[1:], -1), np.diff(np.append(begin, len(text))))


def _sorted_directly(at: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their ``depth`` bytes, eight more bytes in each round
    for those that still tie."""
    at = at[np.argsort(keys[at], kind="stable")]
    first = keys[at]
    group = np.cumsum(np.concatenate(([0], first[1:] != first[:-1]))) if len(at) else at
    open_ = np.arange(len(at))
    for offset in range(8, depth, 8):
        ties = np.concatenate(([False], group[1:] == group[:-1])) if len(group) else np.zeros(0, bool)
        ties[:-1] |= ties[1:].copy()
        open_, group = open_[ties], group[ties]
        if not len(open_):
            break
        later = at[open_] + offset
        key = np.where(later < len(keys), keys[np.minimum(later, len(keys) - 1)], np.uint64(0))
        order = np.lexsort((key, group))
        at[open_], key = at[open_][order], key[order]
        group = np.cumsum(np.concatenate(([0], (key[1:] != key[:-1]) | (group[1:] != group[:-1]))))
    return at


def suffix_order(text: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text`` in the order of their suffixes' first ``depth`` bytes.
    ``keys`` is ``eight_bytes(text)``."""
    if not len(text):
        return np.zeros(0, np.int64)
    direct = _sorted_directly(np.flatnonzero(smaller_than_next(text)), keys, depth)
    ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    out = []
    for byte in range(256):
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        induced = []
        while len(level):  # one more of the same byte in front each time
            induced.append(level)
            before = level[level > 0] - 1
            level = before[text[before] == byte]
        group = np.concatenate([*induced, direct[ends[byte]:ends[byte + 1]]])
        waiting[byte] = []
        out.append(group)
        before = group[group > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        cuts = np.searchsorted(text[before], np.arange(257))
        for larger in np.flatnonzero(np.diff(cuts)):
            waiting[larger].append(before[cuts[larger]:cuts[larger + 1]])
    return np.concatenate(out)


def same_prefix(a: np.ndarray, b: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """Whether the suffixes at ``a`` and ``b`` share their first ``depth`` bytes; all of
    them must have so many."""
    same = np.ones(len(a), bool)
    for offset in [*range(0, depth - 7, 8), depth - 8]:
        left = np.flatnonzero(same)
        same[left] = keys[a[left] + offset] == keys[b[left] + offset]
    return same
