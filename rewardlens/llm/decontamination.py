"""Find passages of benchmark items in documents, also where words were changed.

A random walk over a word sequence (the CGK embedding) repeats some words and steps
on at others, so that sequences a few edits apart agree at most places of their
walks.  Sampling a few places gives a hash that such sequences share with fair
probability; it is repeated until a target share of edited copies is found.  Every
window of a document that is as long as an item is looked up this way, and each
find is verified by its exact edit distance in words.

Before that, windows that cannot match are left out without loss.  One edit changes at
most three of the places where a pair of neighbouring words differs from the pair
before it, so a true copy keeps most of its item's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.arrow_text import BLOCK_BYTES, LOWER, blocks, mix, shingle_hashes, span_hashes, word_spans

#: Lower-cases A to Z and turns ASCII punctuation into spaces.
_PLAIN = LOWER.copy()
_PLAIN[[c for c in range(33, 128) if not chr(c).isalnum()]] = 32
#: Edited copies made for each item length to measure how many are found.
TRIAL_COPIES = 200


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


def _turns(pairs: np.ndarray) -> np.ndarray:
    """Marks the pairs that differ from the pair before them."""
    return np.append(True, pairs[1:] != pairs[:-1])


def edit_distances(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word edits from each item to the closest prefix of its text row, and that prefix's length."""
    rows, width = texts.shape
    places = np.arange(width + 1)
    costs = np.tile(places, (rows, 1))
    for k in range(items.shape[1]):
        fresh = costs + 1  # the item's word is missing
        fresh[:, 1:] = np.minimum(fresh[:, 1:], costs[:, :-1] + (texts != items[:, k:k + 1]))
        # A run of extra words in the text costs one each.
        costs = np.minimum.accumulate(fresh - places, axis=1) + places
    return costs.min(axis=1), costs.argmin(axis=1)


@dataclass(frozen=True)
class Walks:
    """Repetitions of the walk, one a row: its step function and the places sampled.

    A walk takes about two steps for each word.  Places are drawn from the first steps,
    one for each word of the window: fewer edits disturb those, and the edit distance
    decides in the end.
    """

    steps: np.ndarray
    places: np.ndarray

    @classmethod
    def random(cls, count: int, random: np.random.Generator) -> Walks:
        odd = random.integers(1, 1 << 63, (count, 512), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        return cls(odd, random.random((count, 3)))

    def first(self, count: int) -> Walks:
        return Walks(self.steps[:count], self.places[:count])

    def keys(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Hashes of windows of ``length`` words, a row for each walk; beyond ``ends`` a walk reads zeros."""
        last = np.minimum(starts + length, ends)
        at = np.tile(starts, (len(self.steps), 1))
        key = np.zeros(at.shape, np.uint64)
        places = (self.places * length).astype(int)
        for step in range(places.max() + 1):
            word = np.where(at < last, words[np.minimum(at, len(words) - 1)], np.uint64(0))
            rows = np.flatnonzero((places == step).any(axis=1))
            if len(rows):
                key[rows] = mix(key[rows] + word[rows])
            at += ((word * self.steps[:, step % 512, None]) >> np.uint64(63)).astype(np.int64)
        return key


class ItemIndex:
    """Benchmark items by length, with their neighbouring pairs and walk hashes."""

    def __init__(self, ids: list, texts: list[str], max_edits: float, min_words: int, recall: float,
                 exact_words: int = 4, seed: int = 5):
        random = np.random.default_rng(seed)
        self.max_edits, self.items = max_edits, {}
        by_length: dict[int, list] = {}
        short: dict[int, list] = {}
        for item, text in zip(ids, texts):
            data = _PLAIN[np.frombuffer((text or "").encode(), np.uint8)]
            starts, ends, _ = word_spans(data, np.array([0, len(data)]))
            if len(starts) >= min_words:
                by_length.setdefault(len(starts), []).append((item, span_hashes(data, starts, ends)))
            elif len(starts) >= exact_words:
                short.setdefault(len(starts), []).append((int(shingle_hashes(span_hashes(data, starts, ends), len(starts))[0]), item))
        self.short = {length: sorted(found, key=lambda x: x[0]) for length, found in short.items()}
        for length, found in sorted(by_length.items()):
            self.items[length] = ([x[0] for x in found], np.array([x[1] for x in found]))
        self.least = {length: min(_turns(_pairs(row)).sum() for row in rows) - 3 * int(max_edits * length)
                      for length, (_, rows) in self.items.items()}
        words = [row for _, rows in self.items.values() for row in rows]
        self.pairs = np.unique(np.concatenate([_pairs(row) for row in words])) if words else np.zeros(0, np.uint64)
        # Repeat for each length until enough copies with the most edits allowed are found by at least one walk.
        copies = {length: self._copies(rows, -(-TRIAL_COPIES // len(rows)), random) for length, (_, rows) in self.items.items()}
        missed = {length: np.ones(len(spans), bool) for length, (_, spans, _) in copies.items()}
        self.repeats, walks = {}, []
        while copies:
            walk = Walks.random(1, random)
            walks.append(walk)
            for length, (text, spans, origin) in list(copies.items()):
                rows = self.items[length][1]
                starts = np.arange(len(rows)) * length
                own = walk.keys(rows.ravel(), starts, starts + length, length)[0][origin]
                missed[length] &= own != walk.keys(text, spans[:, 0], spans[:, 1], length)[0]
                if missed[length].mean() <= 1 - recall:
                    self.repeats[length] = len(walks)
                    del copies[length]
        self.walks = Walks(np.concatenate([w.steps for w in walks]), np.concatenate([w.places for w in walks])) if walks else None
        self.keys = {}
        for length, (_, rows) in self.items.items():
            starts = np.arange(len(rows)) * length
            keys = self.walks.first(self.repeats[length]).keys(rows.ravel(), starts, starts + length, length)
            order = np.argsort(keys, axis=1, kind="stable")
            self.keys[length] = np.take_along_axis(keys, order, axis=1), order

    def _copies(self, rows: np.ndarray, each: int, random: np.random.Generator) -> tuple:
        """Copies of the rows with the most edits allowed: their words, spans and the rows they come from."""
        texts, origin = [], np.repeat(np.arange(len(rows)), each)
        for row in origin:
            words = list(rows[row])
            for _ in range(int(self.max_edits * len(words))):
                at, fresh = int(random.integers(len(words))), random.integers(1, 1 << 63, dtype=np.uint64)
                kind = random.integers(3)  # insert, replace or delete
                words[at:at + (kind != 0)] = [fresh] if kind < 2 else []
            texts.append(np.array(words, np.uint64))
        ends = np.cumsum([len(text) for text in texts])
        return np.concatenate(texts), np.column_stack([ends - [len(text) for text in texts], ends]), origin

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        """Matches in a block: document index, item, first word, end word, edits, item length."""
        plain = _PLAIN[data]
        starts, ends, first = word_spans(plain, offsets)
        words = span_hashes(plain, starts, ends)
        exact = self._exact(words, first)
        if len(starts) < 2 or not len(self.pairs):
            return exact
        pairs = _pairs(words)
        known = np.zeros(len(words) + 1, np.int32)
        known[1:-1] = _turns(pairs)
        turns = np.flatnonzero(known[1:-1])
        known[1 + turns] = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs[turns]), len(self.pairs) - 1)] == pairs[turns]
        joints = first[1:-1]
        known[joints[(joints > 0) & (joints < len(words))]] = 0  # pairs across documents
        known = np.cumsum(known)
        found = exact
        for length, (names, rows) in self.items.items():
            edits = int(self.max_edits * length)
            last = np.minimum(np.arange(len(words)) + length - 1, len(words) - 1)
            open_ = np.flatnonzero(known[last] - known[:-1] >= self.least[length])
            if len(open_):
                found += self._verified(words, first, open_, length, edits, names, rows)
        return found

    def _exact(self, words: np.ndarray, first: np.ndarray) -> list[tuple]:
        """Matches of the short items, which must be there word for word."""
        found = []
        for length, items in self.short.items():
            if len(words) < length:
                continue
            keys = np.array([key for key, _ in items], np.uint64)
            windows = shingle_hashes(words, length)
            for place in np.flatnonzero(np.isin(windows, keys)).tolist():
                document = int(np.searchsorted(first, place, "right")) - 1
                if place + length <= first[document + 1]:
                    at = place - int(first[document])
                    low, high = np.searchsorted(keys, windows[place], "left"), np.searchsorted(keys, windows[place], "right")
                    found += [(document, item, at, at + length, 0, length) for _, item in items[low:high]]
        return found

    def _verified(self, words, first, open_, length, edits, names, rows) -> list[tuple]:
        document = np.searchsorted(first, open_, "right") - 1
        end = first[document + 1]
        hits = []
        for own, keys, order in zip(self.walks.first(self.repeats[length]).keys(words, open_, end, length), *self.keys[length]):
            low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
            hits += [(row, order[k]) for row in np.flatnonzero(high > low) for k in range(low[row], high[row])]
        if not hits:
            return []
        hits = np.unique(np.array(hits), axis=0)
        begin, stop = open_[hits[:, 0]], end[hits[:, 0]]
        at = begin[:, None] + np.arange(length + edits)
        text = np.where(at < stop[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))
        distance, size = edit_distances(rows[hits[:, 1]], text)
        size = np.minimum(size, stop - begin)
        origin = first[document[hits[:, 0]]]
        good = np.flatnonzero(distance <= edits)
        return [(int(document[hits[k, 0]]), names[hits[k, 1]], int(begin[k] - origin[k]),
                 int(begin[k] - origin[k] + size[k]), int(distance[k]), length) for k in good]


def best_matches(found: list[tuple]) -> list[tuple]:
    """Of overlapping finds of one item in one document keep the one with the fewest edits."""
    kept = []
    for match in sorted(found, key=lambda m: (m[0], m[1] is None, m[1] or 0, m[4], m[2])):
        if not any(match[2] < other[3] and other[2] < match[3] for other in kept
                   if other[:2] == match[:2]):
            kept.append(match)
    return kept


def find_contamination(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 8,
                       recall: float = 0.95, block_bytes: int = 4 << 20) -> DataFrame:
    """Passages of ``benchmark`` (``item_id, text``) in the documents.

    Returns ``doc_id, item_id, start_word, end_word, edits, similarity``, one row per
    passage.  Words are compared in lower case and without punctuation; a passage may
    differ from its item in up to ``max_edits`` of the item's words.  Items shorter than
    ``min_words`` words must be there word for word; those under four words, or without text,
    prove nothing and are left out.  Of the copies with the most edits allowed at least
    ``recall`` are found, for items of every length, and all exact copies.

    The items are sent to the tasks in blocks of at most about ``block_bytes``; the
    documents are read once for each block.  Null and empty texts match nothing,
    repeated rows are reported one by one, other columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.filter("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // block_bytes)
    schema = "doc_id long, item_id long, start_word int, end_word int, edits int, similarity double"
    result = spark.createDataFrame([], schema)
    for block in range(count):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex(
            part["item_id"].to_pylist(), part["text"].to_pylist(), max_edits, min_words, recall))

        def matches(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            names = ["doc_id", "item_id", "start_word", "end_word", "edits", "similarity"]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            for batch in batches:
                for start, _, data, offsets in blocks(batch.column(1), BLOCK_BYTES):
                    if found := best_matches(index.value.find(data, offsets)):
                        ids = batch.column(0)
                        rows = [(ids[start + m[0]].as_py(), *m[1:5], 1 - m[4] / m[5]) for m in found]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

        found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(matches, schema)
        result = found if block == 0 else result.unionByName(found)
    return result
