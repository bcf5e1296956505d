"""Quality rules: how far a document's letters and common words are from ordinary language.

Each document gets two histograms, of character classes and of common words.  Both
are compared with references by their Jensen-Shannon distance (0 for equal, 1 for
disjoint histograms).  The common words and the references are learned per language
over all documents; a language with few documents has no reference, and nobody is
judged by those of other languages.  A document fails if even its nearest reference is
too far away.  Short documents have noisy histograms, so each comparison needs a least
number of words.

A few plain rules come first: a least length, and a limit on repeated passages.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.context import shared_root

SYMBOLS = "#*$%&|<>"
SPACES = r"[\x20\x09-\x0D]+"

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_WORDS_FOR_CHARACTERS = 20
MIN_WORDS_FOR_COMMON_WORDS = 100
#: A language needs so many documents for a reference of its own.
MIN_REFERENCE_DOCUMENTS = 20
COMMON_WORDS_PER_LANGUAGE = 25
#: From this share of further bytes in letters on, a text is written in another script than Latin.
OTHER_SCRIPT_SHARE = 0.2
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.28


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside runs of eight words that occur twice or more, the first occurrence included."""
    size = 8

    def covered(starts: Column) -> Column:
        # Each run covers ``size`` words, less those that the next run covers as well.
        return F.aggregate(
            F.transform(starts, lambda at, i: F.when(i + 1 < F.size(starts), F.least(
                F.lit(size), F.get(starts, i + 1) - at)).otherwise(size)),
            F.lit(0).cast("long"), lambda total, n: total + n)

    def repeats(runs: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["run"] == b["run"], F.lit(False))

        marked = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        starts = _let(marked, lambda s: F.transform(
            F.filter(s, lambda x, i: same(F.get(s, i - 1), x) | same(F.get(s, i + 1), x)), lambda x: x["at"]))
        return _let(F.array_sort(starts), covered)

    def joined(parts: Column, step: int) -> Column:
        # A hash of each element with the one ``step`` places on.
        return _let(parts, lambda p: F.zip_with(p, F.slice(p, step + 1, F.size(p)), lambda a, b: F.xxhash64(a, b)))

    runs = F.slice(joined(joined(joined(words, 1), 2), 4), 1, F.size(words) - size + 1)
    found = _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), repeats(r)).otherwise(0))
    return F.when(F.size(words) > size, found).otherwise(0).cast("long")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def common_words(documents: DataFrame) -> list[str]:
    """The words that stand in most documents of each language, of all languages together, in order."""
    own = documents.filter("lang IS NOT NULL").select("lang", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("documents"), "word"))
    top = own.groupBy("lang", "word").agg(F.count("*").alias("documents")).filter(
        (F.col("documents") >= MIN_REFERENCE_DOCUMENTS) & F.col("word").rlike(r"^\p{L}+$")).withColumn("rank", rank).filter(
        F.col("rank") <= COMMON_WORDS_PER_LANGUAGE)
    return sorted(row["word"] for row in top.select("word").distinct().collect())


def text_measures(text: Column, common: Sequence[str]) -> Column:
    """Counts of one text as a struct; ``characters`` and ``common`` are its histograms.

    The character classes are capitals, digits, punctuation, symbols, white space, the bytes
    beyond the first of other scripts' letters, and small letters with all the rest.  The last
    bin of ``common`` holds the words that are not in that list.
    """

    def without_symbols(text: Column) -> Column:
        for symbol in SYMBOLS:
            text = F.replace(text, F.lit(symbol), F.lit(""))
        return text

    def measures(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        counts = F.struct(F.length(text).alias("all"), F.length(without_symbols(text)).alias("plain"))
        return _let(_words(text), lambda w: _let(F.length(F.array_join(w, "")), lambda inked: _let(counts, lambda n: F.struct(
            F.size(w).cast("long").alias("n_words"),
            inked.cast("long").alias("word_chars"),
            (n["all"] - n["plain"]).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
            _let(F.array(F.regexp_count(text, F.lit("[A-Z]")), F.regexp_count(text, F.lit("[0-9]")),
                         F.regexp_count(text, F.lit("[.,;:!?()\"'-]")), n["all"] - n["plain"], n["all"] - inked,
                         F.octet_length(text) - n["all"]),
                 lambda c: F.concat(c, F.array(n["all"] - F.aggregate(F.slice(c, 1, 5), F.lit(0), lambda a, b: a + b)))
                 ).alias("characters"),
            _let(F.filter(w, lambda x: x.isin(*common)), lambda found: F.concat(
                F.transform(F.array(*map(F.lit, common)).cast("array<string>"),
                            lambda x: F.size(found) - F.size(F.array_remove(found, x))),
                F.array(F.size(w) - F.size(found)))).alias("common")))))

    return _let(F.coalesce(text, F.lit("")), measures)


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return _let(total, lambda t: F.transform(counts, lambda n: F.when(t > 0, n / t).otherwise(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, with binary logarithms, of two histograms of shares."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total, F.lit(0.0)) / 2)


@dataclass(frozen=True)
class Reference:
    """Ordinary shares of a language's character classes and common words; either adds up to 1, or is None."""

    characters: list[float] | None
    common: list[float] | None


def language_references(measured: DataFrame, n_common: int) -> dict[str, Reference]:
    """The reference of each language with enough documents of enough words.

    A share is the median over the language's documents, which keeps unusual documents out,
    scaled so that all add up to 1.
    """
    parts = {"characters": (7, MIN_WORDS_FOR_CHARACTERS), "common": (n_common + 1, MIN_WORDS_FOR_COMMON_WORDS)}
    medians = measured.filter(F.col("lang").isNotNull() & (F.col("n_words") >= MIN_WORDS_FOR_CHARACTERS)).select(
        "lang", *[F.when(F.col("n_words") >= least, _shares(F.col(c))).alias(c) for c, (_, least) in parts.items()]
    ).groupBy("lang").agg(
        *[F.when(F.count(c) >= MIN_REFERENCE_DOCUMENTS, F.array(
            *[F.percentile_approx(F.get(F.col(c), F.lit(i)), 0.5, 200) for i in range(n)])).alias(c)
          for c, (n, _) in parts.items()])
    return {row["lang"]: Reference(row["characters"], row["common"]) for row in medians.select(
        "lang", *[_shares(F.col(c)).alias(c) for c in parts]).filter("characters IS NOT NULL").collect()}


def judge_quality(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every document, beside its ``doc_id``.

    Returns ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    character_distance, word_distance, kept``.  Null and empty texts have no words and
    fail for their length.  Distances are null below their least number of words, for a
    language without a reference, and for a text of unknown language in a script that no
    reference has; a null distance fails nobody.  Repeated rows are judged one by one;
    columns other than ``doc_id, text, lang`` are ignored.
    """
    shared_root(documents.sparkSession)
    common = common_words(documents)
    measured = documents.select("doc_id", "lang", text_measures(F.col("text"), common).alias("m")).select(
        "doc_id", "lang", "m.*").checkpoint()
    references = language_references(measured, len(common))
    scripts = sorted({r.characters[5] >= OTHER_SCRIPT_SHARE for r in references.values()})
    script = F.get(_shares(F.col("characters")), F.lit(5)) >= OTHER_SCRIPT_SHARE

    def nearest(column: str, least: int) -> Column:
        known = {lang: getattr(r, column) for lang, r in sorted(references.items()) if getattr(r, column)}
        if not known:
            return F.lit(None).cast("double")
        judged = F.when(F.col("lang").isNull(), script.isin(*scripts)).otherwise(F.col("lang").isin(*known))
        distances = _let(_shares(F.col(column)), lambda own: F.array_min(F.array(
            *[jensen_shannon(own, F.array(*map(F.lit, shares))) for shares in known.values()])))
        return F.when((F.col("n_words") >= least) & judged, distances)

    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        nearest("characters", MIN_WORDS_FOR_CHARACTERS).alias("character_distance"),
        nearest("common", MIN_WORDS_FOR_COMMON_WORDS).alias("word_distance"),
    ).withColumn("kept", ~F.col("base_failed")
                 & (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
                 & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE))
