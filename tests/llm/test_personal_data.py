"""Strict spans against plain regular expressions, and what the labelers add; all personal data is made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from rewardlens.llm import jobs
from rewardlens.llm.personal_data import KINDS, estimate_reliability, find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, pattern in PLAIN.items()
                  for m in re.finditer(pattern, text or "") if valid(kind, m.group()))


def check(frame):
    found = sorted(((r.doc_id, [(s.start, KINDS.index(s.kind), s.end) for s in r.spans if s.strict])
                    for r in find_personal_data(frame).collect()), key=str)
    want = sorted(((r.doc_id, plain_spans(r.text)) for r in frame.select("doc_id", "text").collect()), key=str)
    assert found == want
    return found


def test_strict_spans_of_random_texts(spark):
    draw = random.Random(3)
    pieces = ["a", "Z9", "@", "@", ".", ".", "-", " ", "+1", "(", ")", "é", "漢", "😀", "_%", "256", "4111 1111 1111 1111",
              "10.0.0.1", "a.b@c.de", "b@c.d.e_", "+49 30 1234567", "\n", "0", "12", "7"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(60))) for _ in range(1500)]
    found = check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {kind for _, spans in found for _, kind, _ in spans} == {0, 1, 2, 3}


def test_long_and_odd_texts(spark, documents, awkward, no_documents):
    long = ["a" * 9_000, "a@b.c " * 9_000, "1 " * 9_000, "1.2.3.4," * 9_000, "+1" * 9_000, "4" * 9_000, "a@" * 9_000]
    check(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string"))
    # Plain patterns would take quadratic time here.
    longer = spark.createDataFrame([(k, c * 1_000_000) for k, c in enumerate(["a", "1 ", "4", "Aa "])], "doc_id long, text string")
    assert not any(row.spans for row in find_personal_data(longer).collect())
    check(documents)
    check(awkward)
    assert find_personal_data(no_documents).collect() == []


def test_labelers_add_looser_forms(spark):
    rows = [f"Please call {200 + k} 555 {1000 + k} or write to user{k} (at) mail (dot) example (dot) com soon." for k in range(60)]
    rows += [f"Dear Dr. Maria Winter{chr(97 + k % 26)}, regards from John Hill." for k in range(60)]
    rows += [f"Release build version 3-{100 + k}-2000 of Apache License, section {k}." for k in range(60)]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [rows[r.doc_id][s.start:s.end] for s in r.spans] for r in find_personal_data(frame).collect()}
    assert all(found[k] == [f"{200 + k} 555 {1000 + k}", f"user{k} (at) mail (dot) example (dot) com"] for k in range(60))
    assert all("John Hill" in found[k] for k in range(60, 120))
    assert not any(found[k] for k in range(120, 180))


def test_reliability_of_labelers():
    draw = random.Random(1)
    right = [0.95, 0.8, 0.6]
    counts = {}
    for _ in range(60_000):
        personal = 1 if draw.random() < 0.3 else -1
        votes = tuple(personal * (1 if draw.random() < p else -1) if draw.random() < 0.8 else 0 for p in right)
        counts[votes] = counts.get(votes, 0) + 1
    common, found = estimate_reliability([("phone", votes, n) for votes, n in counts.items()], rounds=300)
    assert found == pytest.approx(right, abs=0.03) and common["phone"] == pytest.approx(0.3, abs=0.03)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_lists_strict_spans(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, tables_dir).collect()}
    for doc in spark.read.parquet(f"{tables_dir}/documents.parquet").collect():
        spans, row = plain_spans(doc.text), found[doc.doc_id]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(k == kind for _, k, _ in spans) for kind in range(4))
        listed = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}
