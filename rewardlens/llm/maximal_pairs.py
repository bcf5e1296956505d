"""Maximal pairs of repeated word sequences, from suffix order and common prefixes.

Two places of a sequence form a maximal pair of length ``n`` if the ``n`` words from there
on are equal, the words before them differ and so do the words after them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np


def suffix_rows(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``words`` (numbers from 0 to below 2^31) in sorted order."""
    n = len(words)
    following = np.append(words[1:] + 1, 0)
    key = (words << 32) | following
    order = np.argsort(key, kind="stable")
    key = key[order]
    fresh = np.append(True, key[1:] != key[:-1])
    # A suffix's rank is the first row of those it is still tied with; the empty suffix has rank 0.
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0)) + 1
    tied = np.flatnonzero(~fresh | np.append(~fresh[1:], False))
    length = 2
    while len(tied):
        suffix = order[tied]
        key = (rank[suffix] << 32) | rank[np.minimum(suffix + length, n)]
        best = np.argsort(key, kind="stable")
        order[tied], key = suffix[best], key[best]
        fresh = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(fresh, tied, 0)) + 1
        tied = tied[~fresh | np.append(~fresh[1:], False)]
        length *= 2
    return order


def common_prefixes(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each row of the suffix order, how many words it shares with the row before.

    A suffix whose preceding word equals that of its neighbour shares one word less than
    the suffix before it, so only the others are compared word by word.
    """
    n = len(words)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    chained = (before > 0) & (np.arange(n) > 0)
    at = np.flatnonzero(chained)
    chained[at] = words[at - 1] == words[before[at] - 1]
    lengths = np.zeros(n, np.int64)
    own = np.flatnonzero(~chained & (before >= 0))
    padded = np.append(words, -1)
    width = 1
    while len(own):
        steps = lengths[own][:, None] + np.arange(width)
        left, right = own[:, None] + steps, before[own][:, None] + steps
        equal = (padded[np.minimum(left, n)] == padded[np.minimum(right, n)]) & (np.maximum(left, right) < n)
        whole = equal.all(axis=1)
        lengths[own] += np.where(whole, width, equal.argmin(axis=1))
        own = own[whole]
        width = min(2 * width, 1 << 12)
    head = np.maximum.accumulate(np.where(chained, 0, np.arange(n)))
    lengths = lengths[head] - (np.arange(n) - head)
    return lengths[order]


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first + 1 .. last]`` for each pair of rows."""
    span = last - first
    level = np.frexp(span)[1] - 1
    least = np.zeros(len(first), values.dtype)
    table, width = values, 1
    for k in range(int(level.max(initial=-1)) + 1):
        at = np.flatnonzero(level == k)
        least[at] = np.minimum(table[first[at] + 1], table[last[at] + 1 - width])
        table = np.minimum(table[:-width], table[width:])
        width *= 2
    return least


def close_clusters(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[list[int], list[int]]]:
    """Suffixes that can form a maximal pair no further apart than they are equal.

    Only suffixes that share ``least`` words are of use, and each reaches as far as the
    most words it shares with any other.  Yields the clusters linked that way: starts in
    suffix order, and the words each shares with the one before (0 for the first).
    """
    n = len(order)
    most = np.maximum(shared, np.append(shared[1:], 0))
    rows = np.flatnonzero(most >= least)
    if not len(rows):
        return
    start, most, shared = order[rows], most[rows], shared[rows]
    group = np.cumsum(shared < least) - 1
    # By place within each group; groups are kept apart by an offset above any reach.
    place = group * (2 * n + 2) + start
    by_place = np.argsort(place)
    place = place[by_place]
    reach = np.maximum.accumulate(place + most[by_place])
    number = np.empty(len(rows), np.int64)
    number[by_place] = np.cumsum(np.append(True, place[1:] > reach[:-1])) - 1
    inside = np.flatnonzero(np.bincount(number)[number] > 1)
    inside = inside[np.argsort(number[inside], kind="stable")]
    if not len(inside):
        return
    own = number[inside]
    edges = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    common = np.zeros(len(inside), np.int64)
    follows = np.ones(len(inside), bool)
    follows[edges] = False
    at = np.flatnonzero(follows)
    common[at] = _least_between(shared, inside[at - 1], inside[at])
    starts, commons = start[inside].tolist(), common.tolist()
    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(inside)]):
        yield starts[a:b], commons[a:b]


def near_pairs(starts: list[int], shared: list[int], left: np.ndarray) -> list[tuple[int, int, int]]:
    """Maximal pairs of a cluster that are no further apart than they are equal.

    Goes through the tree of LCP intervals from the bottom up.  Each interval lists its
    places by the word to their left; when two intervals meet, places of the smaller one
    are looked up among the near ones of the larger with another word to their left.
    ``left`` names the word before each place.  Returns the earlier place, the distance
    and the number of equal words of each pair.
    """
    found = []

    def meet(one, other, common):
        (few, small), (many, large) = sorted((one, other), key=lambda node: node[0])
        for word, places in small.items():
            for other_word, others in large.items():
                if word == other_word:
                    continue
                for place in places:
                    for k in range(bisect_left(others, place - common), len(others)):
                        if others[k] > place + common:
                            break
                        found.append((min(place, others[k]), abs(place - others[k]), common))
        for word, places in small.items():
            known = large.setdefault(word, [])
            if not known or known[-1] < places[0]:
                known.extend(places)
            else:
                for place in places:
                    insort(known, place)
        return few + many, large

    stack, node = [], None
    for place, common in zip(starts, shared):
        while stack and stack[-1][0] >= common:
            depth, before = stack.pop()
            node = meet(before, node, depth)
        if node is not None:
            stack.append((common, node))
        node = 1, {int(left[place]): [place]}
    while stack:
        depth, before = stack.pop()
        node = meet(before, node, depth)
    return found
