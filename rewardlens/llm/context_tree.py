"""Context-tree weighting over bytes, trained from counts of byte runs.

A byte is coded as eight binary decisions.  For each decision, every context (the
bytes before, from none up to the tree's depth) has a Krichevsky-Trofimov estimate
from the counts seen there.  Context-tree weighting mixes the estimates of all depths:
a context weighs its own estimate against those of the contexts one byte longer by how
well either explains the counts.  Where a longer context was never seen, the tree ends.

Text is modelled as its words in lower case, one space between them and an end mark.
"""

from __future__ import annotations

import numpy as np

from rewardlens.llm.arrow_text import IS_SPACE, LOWER

END_MARK = 10


class Lookup:
    """A read-only hash table on arrays: 64-bit keys to float values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        left = np.arange(len(keys))
        while len(left):
            bits = max(4, int(len(left) * 2 - 1).bit_length())
            factor = np.uint64((0x9E3779B97F4A7C15 * (2 * len(self.levels) + 1)) & ((1 << 64) - 1))
            slot = (keys[left] * factor) >> np.uint64(64 - bits)
            owner = np.full(1 << bits, -1, np.int64)
            owner[slot] = left  # of several keys for a slot one stays, the others go to the next level
            full = owner >= 0
            names, stored = np.zeros(1 << bits, np.uint64), np.full(1 << bits, np.nan)
            names[full], stored[full] = keys[owner[full]], values[owner[full]]
            self.levels.append((factor, np.uint64(64 - bits), names, stored))
            left = left[owner[slot] != left]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of the keys, NaN where a key is missing."""
        found, left = np.full(len(keys), np.nan), None
        for factor, shift, names, stored in self.levels:
            asked = keys if left is None else keys[left]
            slot = (asked * factor) >> shift
            value = np.where(names[slot] == asked, stored[slot], np.nan)
            if left is None:
                found = value
                left = np.flatnonzero(np.isnan(found))
            else:
                found[left] = value
                left = left[np.isnan(value)]
            if not len(left):
                break
        return found


def symbol_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The modelled bytes of a block's documents, each closed by an end mark, and where they start."""
    text = np.insert(np.where(IS_SPACE[data], np.uint8(32), LOWER[data]), offsets[1:], END_MARK)
    starts = offsets + np.arange(len(offsets))

    def without(drop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return text[~drop], np.concatenate([[0], np.cumsum(~drop)])[starts]

    space = text == 32
    before = np.append(True, space[:-1] | (text[:-1] == END_MARK))[:len(text)]
    text, starts = without(space & before)  # all but the first space after a word
    last = np.append(text[1:] == END_MARK, False)[:len(text)]
    text, starts = without((text == 32) & last)
    return text, starts


def byte_runs(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Each byte with the ``depth`` bytes before it, packed; before a document stand end marks."""
    runs = text.astype(np.uint64)
    first = starts[:-1]
    for lag in range(1, depth + 1):
        before = np.full(len(text), END_MARK, np.uint64)
        before[lag:] = text[:-lag] if len(text) > lag else []
        for place in range(lag):
            at = first + place
            before[at[at < len(text)]] = END_MARK
        runs |= before << np.uint64(8 * lag)
    return runs


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series beyond 7."""
    low = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3) + np.log(x + 4) + np.log(x + 5) + np.log(x + 6)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - low


def _kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives such counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


class ContextTree:
    """The weighted tree: for each depth and bit its contexts, their estimates and own weights.

    A tree can be built in parts.  One with a ``least`` depth ends there and is whole if the
    runs include all that share their last ``least`` context bytes; ``summary`` then says how
    well its contexts explain the counts.  The summaries of all such parts, added up, are what
    the tree of the shorter contexts takes as ``longer``.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray, depth: int, least: int = 0,
                 longer: dict[int, tuple[np.ndarray, np.ndarray]] | None = None):
        self.depth, self.least, self.nodes = depth, least, {}
        order = np.argsort(runs)
        runs, counts = runs[order], counts[order].astype(np.float64)
        self.below = below = dict(longer or {})
        for level in range(depth, least - 1, -1):
            if level < depth:
                runs = runs & np.uint64((1 << (8 * level + 8)) - 1)
                runs, inverse = np.unique(runs, return_inverse=True)
                counts = np.bincount(inverse, counts, len(runs))
            for bit in range(8):
                names = runs >> np.uint64(8 - bit)
                start = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(names) else np.zeros(0, int)
                names = names[start]
                one = ((runs >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
                ones = np.add.reduceat(np.where(one, counts, 0), start) if len(start) else np.zeros(0)
                zeros = (np.add.reduceat(counts, start) if len(start) else np.zeros(0)) - ones
                own = _kt(zeros, ones)
                total, share = own, np.ones(len(own))
                if bit in below:
                    children, weighted = below[bit]
                    parent = np.searchsorted(names, children & np.uint64((1 << (8 * level + bit)) - 1))
                    total = np.logaddexp(own, np.bincount(parent, weighted, len(names))) - np.log(2)
                    share = np.exp(own - np.log(2) - total)
                below[bit] = names, total
                self.nodes[level, bit] = names, ((ones + 0.5) / (zeros + ones + 1)).astype(np.float32), share.astype(np.float32)

    def summary(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each bit the contexts one byte shorter than ``least`` and the weighted log probabilities below them."""
        found = {}
        for bit, (names, total) in self.below.items():
            parents, inverse = np.unique(names & np.uint64((1 << (8 * self.least - 8 + bit)) - 1), return_inverse=True)
            found[bit] = parents, np.bincount(inverse, total, len(parents))
        return found

    def log_probabilities(self, runs: np.ndarray) -> np.ndarray:
        """Log10 probability of each run's last byte after the bytes before it."""
        result = np.zeros(len(runs))
        for bit in range(8):
            one = ((runs >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
            chance = np.full(len(runs), np.nan)
            for level in range(self.depth, -1, -1):
                names, estimate, share = self.nodes[level, bit]
                if not len(names):
                    continue
                asked = (runs >> np.uint64(8 - bit)) & np.uint64((1 << (8 * level + bit)) - 1)
                at = np.minimum(np.searchsorted(names, asked), len(names) - 1)
                mixed = np.where(np.isnan(chance), estimate[at], share[at] * estimate[at] + (1 - share[at]) * chance)
                chance = np.where(names[at] == asked, mixed, chance)
            chance = np.clip(np.where(np.isnan(chance), 0.5, chance), 2.0 ** -24, 1 - 2.0 ** -24)
            result += np.log10(np.where(one, chance, 1 - chance))
        return result
