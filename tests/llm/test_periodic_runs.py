"""Periodic runs against a brute-force search, on sequences and on whole documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rewardlens.llm.periodic_runs import collapse_runs, periodic_runs


def brute_force(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period and cannot be extended, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= least:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("seed", range(40))
def test_runs_of_random_sequences(seed):
    draw = random.Random(seed)
    words = [draw.randrange(1 + seed % 4) for _ in range(draw.randrange(120))]
    for _ in range(seed % 5):
        piece = words[-draw.randrange(1, 9):]
        words += piece * draw.randrange(1, 12) + piece[:draw.randrange(9)]
    assert periodic_runs(np.array(words, np.int64), 6).tolist() == [list(r) for r in brute_force(words, 6)]


def test_one_word_many_times_takes_one_run():
    assert periodic_runs(np.zeros(200_000, np.int64), 12).tolist() == [[0, 200_000, 1]]


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def check(frame):
    texts = sorted(((r.doc_id is None, r.doc_id, r.text is None, r.text) for r in frame.collect()), key=str)
    want = []
    for _, key, _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words, 12)
        want.append((key, len(words), runs, collapsed(words, runs)))
    found = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(frame).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    return found


def test_documents(documents, awkward, no_documents):
    assert any(runs for _, _, runs, _ in check(documents))
    check(awkward)
    assert collapse_runs(no_documents).collect() == []


def test_copies_in_other_documents_are_no_runs(spark):
    # Made-up texts: the end of one and the start of the next would continue a run.
    beat = " ".join(["left right"] * 6)
    rows = [(1, f"first {beat}"), (2, beat), (3, f"{beat} left"), (4, beat.replace("left", "up", 1))]
    found = {r.doc_id: [tuple(run) for run in r.runs]
             for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert found == {1: [(1, 12, 2)], 2: [(0, 12, 2)], 3: [(0, 13, 2)], 4: []}
