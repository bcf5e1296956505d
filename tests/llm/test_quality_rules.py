"""Quality rules: learned references and distances against brute force, on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from rewardlens.llm.divergence import (COMMON_WORDS_PER_LANGUAGE, MIN_REFERENCE_DOCUMENTS, MIN_WORDS_FOR_COMMON_WORDS,
                                       judge_quality)

VOCABULARY = {"en": "the of and to a in is that river stone window garden paper light travel morning number".split(),
              "ru": "и в не на что он как это по но река камень окно сад бумага свет утро число".split()}
COLUMNS = "doc_id long, text string, lang string"


def prose(seed: int, n: int, lang: str) -> str:
    """Words by falling frequency, so that a language has common ones."""
    own = VOCABULARY[lang]
    return " ".join(random.Random(seed).choices(own, [1 / k for k in range(1, len(own) + 1)], k=n))


def characters(text: str) -> list[int]:
    groups = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?()\"'-", "#*$%&|<>", " \t\n\v\f\r"]
    counts = [sum(c in group for c in text) for group in groups]
    return [*counts, len(text.encode()) - len(text), len(text) - sum(counts)]


def distance(p, q) -> float:
    middle = (np.array(p) + np.array(q)) / 2
    return math.sqrt(sum(a * math.log2(a / m) for x in (p, q) for a, m in zip(x, middle) if a > 0) / 2)


def shares(counts) -> np.ndarray:
    return np.array(counts) / sum(counts)


def test_distances(spark):
    texts = {k: (prose(k, 60 + 5 * k, "en"), "en") for k in range(41)}
    texts |= {100 + k: (prose(k, 150, "ru"), "ru") for k in range(41)}
    frame = spark.createDataFrame([(k, *row) for k, row in texts.items()], COLUMNS)

    common = set()
    for lang in VOCABULARY:
        found = Counter(w for text, own in texts.values() if own == lang for w in set(text.split()))
        frequent = [w for w, n in found.items() if n >= MIN_REFERENCE_DOCUMENTS]
        common |= set(sorted(frequent, key=lambda w: (-found[w], w))[:COMMON_WORDS_PER_LANGUAGE])
    common = sorted(common)

    def words(text):
        own = Counter(text.split())
        return [*(own[w] for w in common), sum(n for w, n in own.items() if w not in common)]

    def reference(lang, histogram, least):
        rows = np.sort([shares(histogram(t)) for t, own in texts.values() if own == lang and len(t.split()) >= least], axis=0)
        return shares(rows[(len(rows) + 1) // 2 - 1])

    near = {lang: (reference(lang, characters, 20), reference(lang, words, MIN_WORDS_FOR_COMMON_WORDS)) for lang in VOCABULARY}
    for row in judge_quality(frame).collect():
        text = texts[row.doc_id][0]
        assert row.character_distance == pytest.approx(
            min(distance(shares(characters(text)), own) for own, _ in near.values()), abs=1e-6)
        if row.n_words < MIN_WORDS_FOR_COMMON_WORDS:
            assert row.word_distance is None
        else:
            assert row.word_distance == pytest.approx(
                min(distance(shares(words(text)), own) for _, own in near.values()), abs=1e-6)


def test_only_languages_with_a_reference_are_judged(spark):
    """English has a reference; a few Russian texts and one in an unknown language do not."""
    rows = [(k, prose(k, 150, "en"), "en") for k in range(30)]
    junk = " ".join(f"#{k}$$%" for k in range(120))
    rows += [(100, prose(1, 150, "ru"), "ru"), (101, prose(2, 150, "ru"), None), (102, prose(3, 150, "en"), None),
             (103, junk, "en"), (104, junk, None), (105, None, "en"), (106, "", None)]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert {k for k, r in found.items() if not r.kept} == {103, 104, 105, 106}
    assert found[100].character_distance is None and found[101].word_distance is None
    assert found[102].character_distance is not None
