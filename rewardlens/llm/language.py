"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its hashed two- to four-byte pieces, and
a linear softmax over that mean names the language.  The embeddings and the
softmax are trained together by stochastic gradient descent.  Afterwards a
temperature makes the probabilities honest, and a threshold marks predictions
too unsure to rely on, both set on documents that the training did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.llm.arrow_text import IS_SPACE, LOWER, blocks

BUCKET_BITS = 16
PIECES = (2, 3, 4)
UNDETERMINED = "und"

_FOLD = np.where(IS_SPACE, 32, LOWER).astype(np.uint32)
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def piece_buckets(data: np.ndarray, size: int) -> np.ndarray:
    """Hash buckets of all pieces of ``size`` bytes, lower-cased and with plain spaces."""
    folded = _FOLD[data]
    packed = folded[:len(folded) - size + 1].copy()
    for k in range(1, size):
        packed = (packed << np.uint32(8)) | folded[k:len(folded) - size + 1 + k]
    return ((packed * np.uint32(2654435761) + np.uint32(size * 40503)) * np.uint32(2246822519)) >> np.uint32(
        32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Per bucket and language the part it adds to the mean; softmax offset, temperature, threshold."""

    languages: list[str]
    parts: np.ndarray
    offset: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def odds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-odds of every document of a block for every language, before the temperature."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        pieces = np.zeros(len(offsets) - 1)
        for size in PIECES:
            if len(data) < size:
                continue
            buckets = piece_buckets(data, size)
            start = np.minimum(offsets[:-1], len(buckets))
            end = np.clip(offsets[1:] - size + 1, start, len(buckets))  # pieces within the document
            pieces += end - start
            for k in range(len(self.languages)):
                sums = np.concatenate([[0.0], np.cumsum(self.parts[k][buckets], dtype=np.float64)])
                total[:, k] += sums[end] - sums[start]
        return total / np.maximum(pieces, 1)[:, None] + self.offset

    def probabilities(self, odds: np.ndarray) -> np.ndarray:
        scaled = odds / self.temperature
        scaled = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return scaled / scaled.sum(axis=1, keepdims=True)


def fit_language(passages: list[list[bytes]], labels: list[str], dimensions: int = 12, batch: int = 32,
                 rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Train on passages of texts, one of every text in each epoch.

    Passages are cut short at random, so that the model also learns how short texts look.
    """
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    train = np.arange(len(passages))
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, dimensions))
    softmax, offset = np.zeros((dimensions, len(languages))), np.zeros(len(languages))

    def pieces(passage: bytes) -> np.ndarray:
        data = np.frombuffer(passage, np.uint8)[:int(random.integers(12, max(13, len(passage) + 1)))]
        found = [piece_buckets(data, size) for size in PIECES if len(data) >= size]
        return np.concatenate(found) if found else np.zeros(0, np.uint32)

    epochs = max(map(len, passages), default=0)
    steps = epochs * -(-len(train) // batch)
    done = 0
    for epoch in range(epochs):
        random.shuffle(train)
        for low in range(0, len(train), batch):
            chosen = [(pieces(passages[i][epoch]), target[i]) for i in train[low:low + batch]]
            chosen = [x for x in chosen if len(x[0])]
            pace = rate * (1 - done / steps)
            done += 1
            if not chosen:
                continue
            sizes = np.array([len(x[0]) for x in chosen])
            buckets = np.concatenate([x[0] for x in chosen])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            means = np.add.reduceat(vectors[buckets], starts) / sizes[:, None]
            odds = means @ softmax + offset
            error = np.exp(odds - odds.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), [x[1] for x in chosen]] -= 1
            back = error @ softmax.T
            softmax -= pace * means.T @ error / 4
            offset -= pace * error.mean(axis=0) / 4
            np.subtract.at(vectors, buckets, np.repeat(pace * back / sizes[:, None] * 20, sizes, axis=0))
    return LanguageModel(languages, np.ascontiguousarray((vectors @ softmax).T.astype(np.float32)), offset)


def calibrate(model: LanguageModel, odds: np.ndarray, labels: list[str], precision: float = 0.99) -> LanguageModel:
    """Set the temperature of least log loss, and the lowest threshold whose accepted texts reach ``precision``.

    ``odds`` are those of whole texts that the training did not see; other languages than the
    model's are left out.
    """
    known = np.isin(labels, model.languages)
    odds, target = odds[known], np.searchsorted(model.languages, np.array(labels, object)[known])
    if not len(target):
        return model
    rows = np.arange(len(target))

    def at(temperature: float) -> LanguageModel:
        return LanguageModel(model.languages, model.parts, model.offset, temperature)

    def loss(temperature: float) -> float:
        return -np.log(np.maximum(at(temperature).probabilities(odds)[rows, target], 1e-12)).mean()

    best = at(min(np.geomspace(0.05, 20, 60), key=loss))
    found = best.probabilities(odds)
    order = np.argsort(-found.max(axis=1), kind="stable")
    right = np.cumsum((found.argmax(axis=1) == target)[order]) / (rows + 1)
    good = np.flatnonzero(right >= precision)
    threshold = float(found.max(axis=1)[order[good[-1]]]) if len(good) and good[-1] < len(rows) - 1 else 0.0
    return LanguageModel(model.languages, model.parts, model.offset, best.temperature, threshold)


def _whole_text_odds(labelled: DataFrame, model: LanguageModel) -> pa.Table:
    """``lang`` and the model's log-odds for every whole text."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array(list(model.odds(data, offsets)), pa.list_(pa.float64()))],
                    ["lang", "odds"])

    return labelled.select("lang", "text").mapInArrow(scored, "lang string, odds array<double>").toArrow()


def train_language_model(labelled: DataFrame, max_documents: int = 6000, epochs: int = 4,
                         example_bytes: int = 200) -> LanguageModel:
    """Fit on ``(doc_id, text, lang)``: at most ``max_documents`` rows, chosen by a hash of the id.

    Four fifths of them train the model, each with ``epochs`` passages of ``example_bytes``
    from anywhere in its text.  The others calibrate it by the scores of their whole texts.
    Rows without a text or language are left out.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = labelled.join(F.broadcast(chosen), "doc_id", "left_semi")
    tune = F.pmod(F.xxhash64("doc_id", F.lit("tune")), F.lit(5)) == 0
    room = F.greatest(F.octet_length("text") - example_bytes + 1, F.lit(1))
    passages = F.array(*[F.substring(
        F.col("text").cast("binary"), (F.pmod(F.xxhash64("doc_id", F.lit(epoch)), room) + 1).cast("int"), F.lit(example_bytes))
        for epoch in range(epochs)])
    train = sample.filter(~tune).select(passages.alias("passages"), "lang").toArrow()
    if train.num_rows == 0:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS), np.float32), np.zeros(0))
    model = fit_language(train["passages"].to_pylist(), train["lang"].to_pylist())
    scored = _whole_text_odds(sample.filter(tune), model)
    return calibrate(model, np.array(scored["odds"].to_pylist()).reshape(-1, len(model.languages)), scored["lang"].to_pylist())


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each document of a block has a letter of any script."""
    sums = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data], dtype=np.int64)])
    found = sums[offsets[1:]] > sums[offsets[:-1]]
    for row in np.flatnonzero(~found):
        found[row] = any(map(str.isalpha, data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "replace")))
    return found


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text as ``doc_id, lang_pred, score, accepted``.

    ``score`` is the calibrated probability of the language; ``accepted`` is false
    where it is below the model's threshold.  Null texts, texts without a letter
    and every text of a model without languages are ``und`` with score 0 and not
    accepted.  Repeated rows are predicted one by one; other columns are ignored.
    """

    def predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(1)):
                known = has_letter(data, offsets) if model.languages else np.zeros(end - start, bool)
                names, score = np.full(end - start, UNDETERMINED, object), np.zeros(end - start)
                if known.any():
                    found = model.probabilities(model.odds(data, offsets)[known])
                    names[known] = np.array(model.languages, object)[found.argmax(axis=1)]
                    score[known] = found.max(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array(names, pa.string()), pa.array(score),
                    pa.array(known & (score >= model.threshold))], ["doc_id", "lang_pred", "score", "accepted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predictions, "doc_id long, lang_pred string, score double, accepted boolean")
