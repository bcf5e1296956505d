"""Small document tables that the tests build themselves; all texts are made up."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, size int, start int, tile string, shard string, row int"
WORDS = {"en": "the of and to a in is that river stone window garden paper light travel morning number".split(),
         "de": "der die und in den von zu das wasser stein fenster garten papier licht reise morgen zahl".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    chance = random.Random(seed)
    text = [chance.choice(WORDS[lang]) + chance.choice(["", "", "s", "er", "ing"]) for _ in range(words)]
    return " ".join(w + (".\n" if k % 12 == 11 else "") for k, w in enumerate(text))


def odd_texts() -> list[tuple]:
    base, long = prose(1, 120), prose(2, 4000)
    edited = base.split(" ")
    edited[60] = "changed"
    texts = [base, base, " ".join(edited), base.upper(), long, long + " more", None, "", " \n\t ", "word", "one two three four",
             "!!! ### $$$", "same same " * 200, base + "\n" + base, "é ü ñ 漢字 " * 30, base.replace(" ", "\r\n")]
    texts += [prose(10 + k, 30 + 7 * k, "en" if k % 3 else "de") for k in range(30)]
    return [(k, text, [None, "en", "de"][k % 3], None if k % 5 == 0 else f"s{k % 3 % 2}") for k, text in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark):
    """Odd and ordinary documents, with extra columns whose names the operators use themselves."""
    rows = [(*row, 1, 2, "x", "y", 3) for row in odd_texts()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def awkward(spark):
    """The same with repeated rows and rows without an id."""
    rows = [(*row, 1, 2, "x", "y", 3) for row in odd_texts()]
    return spark.createDataFrame(rows + rows[:20] + [(None, *row[1:]) for row in rows[:9]], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
