"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad.  A line's evidence comes from its own
shape and that of the lines before and after it (shares of capitals, digits and
symbols, word lengths, repeats); a coupling between neighbouring labels carries
evidence along the document.  The forward-backward algorithm gives each line's
probability of being good, and a document's score is their mean weighted by line
length.

With two labels a chain's messages are single log-odds, so forward and backward
passes run over all documents of a block at once, one line position at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.arrow_text import blocks, mix, span_hashes, word_spans

_CLASS = np.full(256, 6, np.uint8)
_CLASS[97:123] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 3
_CLASS[[ord(c) for c in ".,;:'\"?()-"]] = 4
_CLASS[[ord(c) for c in "!#*$%&|<>@=+/\\_~^{}[]`"]] = 5
N_SHAPES = 14


def line_shapes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shape features of all lines of a block, their lengths, and each document's first line."""
    breaks = np.flatnonzero(data == 10)
    # A document's lines start at its first byte and after each of its line feeds.
    starts = np.concatenate([offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    first = np.searchsorted(owner, np.arange(len(offsets)))
    ends = np.append(starts[1:] - 1, len(data))
    ends[first[1:] - 1] = offsets[1:]
    length = ends - starts

    kind = _CLASS[data]
    shares = []
    for k in range(7):
        if k != 3:
            sums = np.concatenate([[0], np.cumsum(kind == k, dtype=np.int64)])
            shares.append((sums[ends] - sums[starts]) / np.maximum(length, 1))
    word_starts, word_ends, _ = word_spans(data, offsets)
    words = span_hashes(data, word_starts, word_ends)
    begin, end = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    n_words = end - begin
    # Words equal to the one before them in the same line.
    echoes = np.zeros(len(words) + 1, np.int64)
    echoes[2:] = np.cumsum(words[1:] == words[:-1])
    echoed = np.where(n_words > 1, echoes[end] - echoes[np.minimum(begin + 1, len(words))], 0) / np.maximum(n_words, 1)
    symbols, capitals = shares[4], shares[1]
    seen = mix(span_hashes(data, starts, ends) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, earliest = np.unique(seen, return_index=True)
    repeated = np.ones(len(starts))
    repeated[earliest] = 0
    shapes = np.column_stack([
        *shares, np.log1p(length) / 5, np.minimum(length / np.maximum(n_words, 1) / 10, 3), n_words == 0,
        repeated * (length > 0), symbols > 0.05, capitals > 0.3, echoed, echoed > 0.3]).astype(np.float32)
    return shapes, length, first


def with_neighbours(shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's shape, those of the lines before and after it in its document, and a constant."""
    before, after = np.zeros_like(shapes), np.zeros_like(shapes)
    before[1:], after[:-1] = shapes[:-1], shapes[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([shapes, before, after, np.ones((len(shapes), 1), np.float32)])


def _message(odds: np.ndarray, coupling: float) -> np.ndarray:
    return np.logaddexp(odds + coupling, 0) - np.logaddexp(odds, coupling)


def chain_odds(evidence: np.ndarray, first: np.ndarray, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward log-odds with, and backward log-odds without, each line's own evidence."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    start, last, count = first[:-1][order], first[1:][order] - 1, count[order]
    forward, backward = evidence.copy(), np.zeros_like(evidence)
    for step in range(1, int(count[0]) if len(count) else 0):
        open_ = int(np.searchsorted(-count, -step, "left"))  # documents with more than ``step`` lines
        at = start[:open_] + step
        forward[at] += _message(forward[at - 1], coupling)
        at = last[:open_] - step
        backward[at] = _message(evidence[at + 1] + backward[at + 1], coupling)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass(frozen=True)
class LineModel:
    """Weights of a line's evidence for being good, and the pull between neighbouring labels."""

    weights: np.ndarray
    coupling: float

    def document_scores(self, shapes: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        evidence = with_neighbours(shapes, first).astype(np.float64) @ self.weights
        forward, backward = chain_odds(evidence, first, self.coupling)
        good = _sigmoid(forward + backward)
        weight = length + 1.0
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def fit_lines(shapes: np.ndarray, first: np.ndarray, good: np.ndarray, steps: int = 250,
              rate: float = 0.08, ridge: float = 1e-4) -> LineModel:
    """Fit the field by gradient ascent; every line takes the label of its document.

    Each document counts once, whatever its number of lines.
    """
    x = with_neighbours(shapes, first).astype(np.float64)
    count = np.diff(first)
    label = np.repeat(good.astype(np.float64), count)
    share = np.repeat(1 / count, count)
    inner = np.ones(len(x), bool)
    inner[first[:-1]] = False  # lines with a line before them
    inner = np.flatnonzero(inner)
    params, speed, scale = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    for step in range(1, steps + 1):
        coupling = params[-1]
        evidence = x @ params[:-1]
        forward, backward = chain_odds(evidence, first, coupling)
        slope = x.T @ ((label - _sigmoid(forward + backward)) * share)
        # Probability that a line and the one before it agree.
        left, right = forward[inner - 1], evidence[inner] + backward[inner]
        alike = np.logaddexp(left + right, 0) + coupling
        agree = _sigmoid(alike - np.logaddexp(left, right))
        slope = np.append(slope, ((1 - agree) * share[inner]).sum()) / len(good) - ridge * params
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        params = params + rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(params[:-1], float(params[-1]))


def train_line_model(labelled: DataFrame, max_documents: int = 4000) -> LineModel:
    """Fit on at most ``max_documents`` rows of ``(doc_id, text, good)``, chosen by a hash of the id.

    Rows without a label are left out.  Only line shapes reach the driver.
    """
    spark = labelled.sparkSession
    labelled = labelled.filter("good IS NOT NULL")
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", F.col("good").cast("int"))

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(0)):
                found, _, first = line_shapes(data, offsets)
                yield pa.RecordBatch.from_arrays([
                    pa.array([found[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                    batch.column(1).slice(start, end - start)], ["shapes", "good"])

    sample = rows.mapInArrow(shapes, "shapes binary, good int").toArrow()
    if sample.num_rows == 0:
        return LineModel(np.zeros(3 * N_SHAPES + 1), 0.0)
    found = [np.frombuffer(x, np.float32).reshape(-1, N_SHAPES) for x in sample["shapes"].to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(x) for x in found])])
    return fit_lines(np.concatenate(found), first, np.array(sample["good"].to_pylist()))


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Quality of every document as ``doc_id, score`` (0 to 1).

    A null or empty text is one empty line.  Repeated rows are scored one by one;
    other columns of the input are ignored.  Without labels to learn from, every
    score is 0.5.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start),
                    pa.array(model.document_scores(*line_shapes(data, offsets)), pa.float64())],
                    ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")
