"""Remove passages that repeat earlier ones, byte for byte, within and across documents.

Every string of the least length belongs to an anchor chosen by its content, so equal
strings meet wherever they stand.  Anchors seen once cannot repeat and are left out.
For the others the text around them is gathered by anchor: identical surroundings
count as one text, and the Burrows-Wheeler transform of what differs tells by its
common prefixes which strings occur again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.arrow_text import blocks
from rewardlens.llm.common_prefixes import ANCHOR_BYTES, anchor_runs, repeated_starts

#: Transforms of this size stay in a core's cache.
TRANSFORM_BYTES = 512 << 10
#: Surroundings that a task holds to leave out copies before the shuffle.
HELD_BYTES = 48 << 20


def _anchors(size: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, _, data, offsets in blocks(batch.column(1)):
                start, _, anchor, _ = anchor_runs(data, offsets, size)
                owner = np.searchsorted(offsets, start, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor.view(np.int64)), pa.array(keys[first + owner]),
                    pa.array((start - offsets[owner]).astype(np.int32))], ["anchor", "row", "start"])

    return anchors


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, those whose anchor stands in the row before or after."""
    last, shared = None, False
    for batch in batches:
        rows = batch if last is None else pa.concat_batches([last, batch])
        anchor = rows.column(0).to_numpy()
        same = anchor[1:] == anchor[:-1]
        keep = np.append(shared, same) | np.append(same, False)
        if len(rows):
            # The last row waits for the one after it.
            yield rows.slice(0, len(rows) - 1).filter(pa.array(keep[:-1]))
            last, shared = rows.slice(len(rows) - 1), bool(len(same) and same[-1]) or (len(rows) == 1 and shared)
    if last is not None and shared:
        yield last


def joined_spans(spans: list[tuple]) -> list[tuple]:
    """``row, start, end`` with overlapping and touching spans of a row made one."""
    joined: list[list] = []
    for row, start, end in sorted(spans):
        if joined and joined[-1][0] == row and start <= joined[-1][2]:
            joined[-1][2] = max(joined[-1][2], end)
        else:
            joined.append([row, start, end])
    return [tuple(span) for span in joined]


def _surroundings(size: int):
    names = ["anchor", "place", "rank", "row", "start", "strings", "text"]

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each different text; of copies met here the later ones are known repeats.

        A known repeat has no ``text`` but its length in ``strings``; its ``anchor`` only deals it out.
        """
        first_with: dict[bytes, tuple] = {}
        repeats: list[tuple] = []

        def rows(found: list[tuple]) -> Iterator[pa.RecordBatch]:
            for low in range(0, len(found), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*found[low:low + 20_000]), kinds)], names)

        held = 0
        for batch in batches:
            keys, ranks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, last, data, offsets in blocks(batch.column(2)):
                start, strings, anchor, place = anchor_runs(data, offsets, size)
                wanted = batch.column(3).slice(first, last - first)
                owner = np.repeat(np.arange(last - first), np.diff(wanted.offsets.to_numpy()))
                chosen = np.searchsorted(start, np.unique(offsets[owner] + wanted.flatten().to_numpy()))
                start, strings, anchor, place = start[chosen], strings[chosen], anchor[chosen], place[chosen]
                owner = np.searchsorted(offsets, start, "right") - 1
                text = data.tobytes()
                for begin, *row in zip(start.tolist(), anchor.view(np.int64).tolist(), (place - start).tolist(),
                                       ranks[first + owner].tolist(), keys[first + owner].tolist(),
                                       (start - offsets[owner]).tolist(), strings.tolist()):
                    around = text[begin:begin + row[5] + size - 1]
                    other = first_with.get(around)
                    if other is None:
                        first_with[around] = row
                        held += len(around)
                        continue
                    if row[3:5] == other[3:5]:
                        continue  # the same document once more
                    if row[2:5] < other[2:5]:
                        first_with[around], row = row, other
                    repeats.append((row[3], row[4], row[4] + len(around)))
                yield from rows([(key ^ first, 0, 0, key, first, end - first, None)
                                 for key, first, end in joined_spans(repeats)])
                repeats.clear()
                if held > HELD_BYTES:
                    yield from rows([(*row, around) for around, row in first_with.items()])
                    first_with, held = {}, 0
        yield from rows([(*row, around) for around, row in first_with.items()])

    return surroundings


def likely_repeats(rows: list[tuple], size: int) -> list[tuple]:
    """Of different surroundings of one anchor, those that can share a string of ``size`` bytes.

    Such a string reaches at least half of what it has besides the anchor to one side of it.
    """
    reach = (size - ANCHOR_BYTES + 1) // 2
    sides = []
    for _, _, _, place, text in rows:
        left = text[place - reach:place] if place >= reach else None
        right = text[place + ANCHOR_BYTES:place + ANCHOR_BYTES + reach]
        sides.append((left, right if len(right) == reach else None))
    lefts, rights = Counter(x[0] for x in sides), Counter(x[1] for x in sides)
    return [row for row, (left, right) in zip(rows, sides)
            if left is not None and lefts[left] > 1 or right is not None and rights[right] > 1]


def _repeats(size: int):
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``row, start, end`` of repeated passages, from surroundings sorted by anchor and order of documents."""
        found: list[tuple] = []
        waiting: list[tuple] = []
        held = 0

        def transform() -> None:
            text = b"".join(row[4] for row in waiting)
            strings = np.array([row[2] for row in waiting])
            begin = np.cumsum([0] + [len(row[4]) for row in waiting[:-1]])
            first = np.cumsum(np.append(0, strings))
            starts = np.repeat(begin - first[:-1], strings) + np.arange(first[-1])
            again = repeated_starts(np.frombuffer(text, np.uint8), starts, size)
            for k in np.flatnonzero(np.logical_or.reduceat(again, first[:-1])):
                key, start, count, _, _ = waiting[k]
                own = np.concatenate([[False], again[first[k]:first[k] + count], [False]])
                turns = np.flatnonzero(own[1:] != own[:-1])
                found.extend((key, start + int(a), start + int(b) + size - 1) for a, b in zip(turns[::2], turns[1::2]))

        def batch() -> pa.RecordBatch:
            columns = list(zip(*found)) or [(), (), ()]
            kinds = [pa.int64(), pa.int32(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["row", "start", "end"])

        anchor, seen, fresh, previous = None, set(), [], None
        for rows in batches:
            columns = [rows.column(k).to_pylist() for k in (0, 3, 4, 5, 1, 6)]
            for name, key, start, strings, place, text in zip(*columns):
                if text is None:
                    found.append((key, start, start + strings))
                    continue
                if name != anchor:
                    if len(fresh) > 1:
                        waiting += likely_repeats(fresh, size)
                        held = sum(len(row[4]) for row in waiting)
                        if held > TRANSFORM_BYTES:
                            transform()
                            waiting = []
                    anchor, seen, fresh, previous = name, set(), [], None
                if (key, start) == previous:
                    continue  # the same document once more
                previous = key, start
                if text in seen:
                    found.append((key, start, start + len(text)))
                else:
                    seen.add(text)
                    fresh.append((key, start, strings, place, text))
            yield batch()
            found.clear()
        if len(fresh) > 1:
            waiting += likely_repeats(fresh, size)
        if waiting:
            transform()
        yield batch()

    return repeats


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            text, merged = (text.as_py() or "").encode(), []
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append([*span])
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, len(text), len(text) - len(kept), len(merged)))
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)]],
            ["doc_id", "kept_text", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(documents: DataFrame, size: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that also starts earlier.

    Returns ``doc_id, kept_text, n_bytes, n_removed, n_spans``.  Earlier means in a document
    with a smaller ``doc_id`` or further ahead in the same one; documents without an id come
    last.  All strings are judged on the texts as given.  ``kept_text`` is binary, as a cut
    may fall inside a character.  Null texts are empty.  Rows that repeat both id and text
    are one document and get the same result; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text").select(
        F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    shared = (
        rows.select("row", "text").mapInArrow(_anchors(size), "anchor long, row long, start int")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_shared_anchors, "anchor long, row long, start int")
        .groupBy("row").agg(F.collect_list("start").alias("starts")))
    spans = (
        # Both joins need the same columns of ``rows``, so Spark shuffles the texts once for both.
        rows.join(shared, "row").select("row", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("rank"), "text", "starts")
        .mapInArrow(_surroundings(size), "anchor long, place int, rank long, row long, start int, strings int, text binary")
        .repartition("anchor").sortWithinPartitions("anchor", "rank", "row", "start")
        .mapInArrow(_repeats(size), "row long, start int, end int")
        .groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return rows.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, kept_text binary, n_bytes long, n_removed long, n_spans long")
