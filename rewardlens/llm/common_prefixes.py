"""Repeated strings of a text from its Burrows-Wheeler transform, and winnowed anchors to find them by."""

from __future__ import annotations

import numpy as np

from rewardlens.llm.arrow_text import _BASE, _SYMBOLS, _power, mix

ANCHOR_BYTES = 32
_PLACE = np.uint64((1 << 28) - 1)


def anchor_runs(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut all strings of ``size`` bytes of a block's documents into runs that share an anchor.

    A string's anchor is the least-hashed piece of ``ANCHOR_BYTES`` in it, so equal strings
    have equal anchors at equal places.  Returns for each run the start of its first string,
    the number of strings (one byte apart), the anchor's hash and its place.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(data) - size + 1
    if n <= 0:
        return none
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SYMBOLS[data] * _power(_BASE, len(data)))])
    pieces = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * _power(pow(_BASE, -1, 1 << 64), len(sums) - ANCHOR_BYTES))
    # The least hash of every window of pieces, its place in the low bits (leftmost wins).
    width = size - ANCHOR_BYTES + 1
    ranked = np.full(-(-len(pieces) // width) * width, ~np.uint64(0))
    ranked[:len(pieces)] = (pieces & ~_PLACE) | np.arange(len(pieces), dtype=np.uint64)
    rows = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & _PLACE).astype(np.int64)
    # Strings that fit into their document.
    change = np.zeros(n + 1, np.int64)
    fits = np.diff(offsets) >= size
    change[offsets[:-1][fits]] += 1
    change[offsets[1:][fits] - size + 1] -= 1
    inside = np.cumsum(change[:n]) > 0
    fresh = inside.copy()
    fresh[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    fresh[offsets[:-1][fits]] = True
    start = np.flatnonzero(fresh)
    if not len(start):
        return none
    return start, np.add.reduceat(inside, start, dtype=np.int64), pieces[anchor[start]], anchor[start]


def suffix_order(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of at least their first ``least`` bytes, and the row of each."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + n]
    order = np.argsort(key)
    key = key[order]
    fresh = np.append(True, key[1:] != key[:-1])
    length = 8
    while length < least:
        # Suffixes that share ``length`` bytes are ordered by what follows; all others are in place.
        group = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        rank = np.zeros(n + length, np.int64)
        rank[order] = group + 1
        tied = np.flatnonzero(~fresh | np.append(~fresh[1:], False))
        if not len(tied):
            break
        suffix = order[tied]
        key = (group[tied] << 32) | rank[suffix + length]
        best = np.argsort(key)
        order[tied], key = suffix[best], key[best]
        fresh[tied] = np.append(True, key[1:] != key[:-1])
        length *= 2
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    return order, rank


def common_prefix_groups(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``text``, and for each row the number of its group of suffixes that share ``least`` bytes.

    Breadth first over the lengths 1, 2, ...: the rows that start with a string form an
    interval, and extending the strings of one length backwards by the characters of the
    Burrows-Wheeler transform gives the intervals of the next.  A border between rows is
    found at the length of their common prefix, so prefixes come by increasing length and
    the search ends at ``least``; borders not found by then lie inside a group.
    """
    order, rank = suffix_order(text, least)
    n = len(text)
    transform = text[order - 1]
    # Where each row's suffix stands once its first byte is taken off: the way back along the transform.
    back = rank[np.minimum(order + 1, n - 1)]
    back[rank[n - 1]] = -1
    first = np.searchsorted(np.cumsum(np.bincount(transform, minlength=256)), np.arange(n), "right")
    border = np.append(True, first[1:] != first[:-1])
    open_ = np.flatnonzero(~border)
    above, below = back[open_ - 1], back[open_]
    interval = np.zeros(n + 1, np.int32)  # the last stands for the end of the text, a string of its own
    for _ in range(2, least + 1):
        np.cumsum(border, out=interval[:n])
        found = interval[above] != interval[below]
        if not found.any():
            break
        border[open_[found]] = True
        open_, above, below = open_[~found], above[~found], below[~found]
    return order, np.cumsum(border)


def repeated_starts(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Marks those of ``starts`` (ascending) whose next ``size`` bytes also follow an earlier one of them."""
    order, group = common_prefix_groups(text, size)
    name = np.empty(len(text), np.int64)
    name[order] = group
    repeated = np.ones(len(starts), bool)
    repeated[np.unique(name[starts], return_index=True)[1]] = False
    return repeated
