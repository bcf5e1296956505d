"""Find and collapse periodic runs: stretches of a text that repeat the same few words again and again.

A run of period ``q`` and length ``n`` is a maximal pair: the text equals itself ``q``
words further on for ``n - q`` words, and no neighbouring word continues that.  So the
pairs no further apart than they are equal are the runs, and none has to be extended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.arrow_text import blocks, mix, span_hashes, word_spans
from rewardlens.llm.maximal_pairs import close_clusters, common_prefixes, near_pairs, suffix_rows

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(words: np.ndarray, min_words: int) -> np.ndarray:
    """``start, length, period`` of every run in a sequence of word numbers, by start, then period.

    Equal words have equal numbers from 0 to below 2^31; a run has at least ``min_words``
    words and two periods.
    """
    if len(words) < min_words:
        return np.zeros((0, 3), np.int64)
    order = suffix_rows(words)
    left = np.append(-1, words[:-1])
    periods = {}
    for starts, shared in close_clusters(order, common_prefixes(words, order), -(-min_words // 2)):
        for start, distance, common in near_pairs(starts, shared, left):
            if common + distance >= min_words:
                # The same stretch also pairs up at multiples of its period.
                stretch = start, common + distance
                periods[stretch] = min(distance, periods.get(stretch, distance))
    return np.array(sorted((start, length, period) for (start, length), period in periods.items()),
                    np.int64).reshape(-1, 3)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given words, a space after each, and where each word starts there."""
    sizes = ends - starts
    at = np.append(0, np.cumsum(sizes + 1))
    text = np.full(at[-1], 0x20, np.uint8)
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text[np.repeat(at[:-1], sizes) + inner] = data[np.repeat(starts, sizes) + inner]
    return text, at


def _collapse(min_words: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch.column(1)):
                starts, ends, of_text = word_spans(data, offsets)
                # Words of different documents get different numbers, so no repeat crosses documents.
                text = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(of_text))
                names = mix(span_hashes(data, starts, ends) + text * np.uint64(0x9E3779B97F4A7C15))
                runs = periodic_runs(np.unique(names, return_inverse=True)[1], min_words)
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(change[:-1]) == 0
                collapsed, at = _joined(data, starts[kept], ends[kept])
                edges = at[np.append(0, np.cumsum(kept))[of_text]]
                texts = [collapsed[a:max(a, b - 1)].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                of_runs = np.searchsorted(runs[:, 0], of_text)
                runs[:, 0] -= np.repeat(of_text[:-1], np.diff(of_runs))
                columns = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(_RUNS.value_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(np.diff(of_text)),
                     pa.ListArray.from_arrays(pa.array(of_runs, pa.int32()), columns, type=_RUNS),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return collapse


def collapse_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut down to its first period.

    Returns ``doc_id, n_words, runs, collapsed``.  ``runs`` holds ``start`` (word number from
    0), ``length`` and ``period`` in words, by start, then period: the longest stretches of at
    least ``min_words`` words and two periods, each with its smallest period.  ``collapsed``
    joins the remaining words by single spaces.  Words end at ASCII white space and are
    compared as they are.  Null, empty and wordless texts have no words and collapse to ''.
    Every row is judged by itself, so repeated rows and missing ids are no trouble; other
    columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _collapse(min_words),
        "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
