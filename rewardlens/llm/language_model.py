"""Score texts by a context-tree language model and by a word-frequency baseline.

One pass counts the words and byte runs of the training documents, none left out.  The
context tree is built in parts: tasks weigh the long contexts, each with all runs that
share its nearest bytes, and the few short contexts above them are weighed at once.
That gives every run in the documents its probability.  Frequent runs and words go to
every task, so both tables are bounded whatever the corpus; rare ones are looked up by
a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.context import shared_root
from rewardlens.llm.arrow_text import LOWER, blocks, span_hashes, word_spans
from rewardlens.llm.context_tree import ContextTree, Lookup, byte_runs, symbol_stream

DEPTH = 5
#: Contexts of at least so many bytes are weighed in tasks, shorter ones at once.
NEAR = 3
#: Byte runs seen less often than once in so many bytes are joined instead of sent to the tasks.
MAX_RUNS = 16_000_000
#: Words seen less often than once in so many training words are joined instead of sent to the tasks.
MAX_WORDS = 1_000_000
WORD, RUN = 0, 1
_FLUSH = 2_000_000
_TREE_RUNS = 250_000
#: The end of a text, counted as a word.
END = np.array([0x5BD1E995], np.int64)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends).view(np.int64), first


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``kind, item, n, uses`` of a partition's words and byte runs, added up as far as memory allows.

    ``n`` counts the training texts, ``uses`` of runs all texts.
    """
    held = {WORD: [], RUN: []}

    def merged(kind: int) -> list[np.ndarray]:
        items, *counts = (np.concatenate(x) for x in zip(*held[kind]))
        items, inverse = np.unique(items, return_inverse=True)
        return [items, *(np.bincount(inverse, x, len(items)).astype(np.int64) for x in counts)]

    def batch(kind: int, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        for low in range(0, len(columns[0]), 100_000):
            part = [pa.array(x[low:low + 100_000]) for x in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part[0]), kind, np.int32)), *part], ["kind", "item", "n", "uses"])

    for rows in batches:
        training = rows.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for start, end, data, offsets in blocks(rows.column(0)):
            learn = training[start:end]
            words, first = _word_hashes(data, offsets)
            words, n = np.unique(words[np.repeat(learn, np.diff(first))], return_counts=True)
            ends = np.array([learn.sum()])
            held[WORD] += [(words, n, n)] + [(END, ends, ends)] * bool(ends[0])
            text, first = symbol_stream(data, offsets)
            runs, learn = byte_runs(text, first, DEPTH).view(np.int64), np.repeat(learn, np.diff(first))
            for own, learned in ((runs[learn], 1), (runs[~learn], 0)):
                own, n = np.unique(own, return_counts=True)
                held[RUN].append((own, n * learned, n))
            for kind in held:
                if sum(len(x[0]) for x in held[kind]) > _FLUSH:
                    columns = merged(kind)
                    held[kind] = [tuple(columns)]
                    if len(columns[0]) > _FLUSH // 2:
                        yield from batch(kind, *columns)
                        held[kind] = []
    for kind in held:
        if held[kind]:
            yield from batch(kind, *merged(kind))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[ContextTree, np.ndarray, np.ndarray]]:
    """Trees of the long contexts, with the runs and uses they stand for, from rows ``item, n, uses`` in order of ``_near``."""
    held = []

    def tree(columns: list[np.ndarray]) -> tuple[ContextTree, np.ndarray, np.ndarray]:
        runs, n, uses = columns
        return ContextTree(runs[n > 0], n[n > 0], DEPTH, NEAR), runs, uses

    for batch in batches:
        item, n, uses = (column.to_numpy() for column in batch.columns)
        held.append((item.view(np.uint64), n, uses))
        if sum(len(x[0]) for x in held) >= _TREE_RUNS:
            columns = [np.concatenate(x) for x in zip(*held)]
            near = (columns[0] >> np.uint64(8)) & np.uint64((1 << 8 * NEAR) - 1)
            # The last context may go on in the next batch.
            whole = int(np.flatnonzero(near == near[-1])[0])
            held = [tuple(x[whole:] for x in columns)]
            if whole:
                yield tree([x[:whole] for x in columns])
    if held:
        yield tree([np.concatenate(x) for x in zip(*held)])


def _near() -> Column:
    """The context bytes next to a run's last byte."""
    return F.shiftright("item", 8).bitwiseAND(F.lit((1 << 8 * NEAR) - 1))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tree, _, _ in _subtrees(batches):
        for bit, (names, total) in tree.summary().items():
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(names), bit, np.int32)), pa.array(names.view(np.int64)), pa.array(total)],
                ["bit", "name", "total"])


def _run_probabilities(runs: DataFrame) -> DataFrame:
    """``item, uses, value``: the log10 probability of every run's last byte, from ``item, n, uses``."""
    runs = runs.repartition(_near()).sortWithinPartitions(_near()).checkpoint()
    short = runs.filter("n > 0").groupBy(F.col("item").bitwiseAND(F.lit((1 << 8 * NEAR) - 1)).alias("item")).agg(
        F.sum("n").alias("n")).toArrow()
    below = runs.mapInArrow(_summaries, "bit int, name long, total double").groupBy("bit", "name").agg(
        F.sum("total").alias("total")).toArrow()
    bits, names, total = (below[k].to_numpy() for k in ("bit", "name", "total"))
    top = ContextTree(short["item"].to_numpy().view(np.uint64), short["n"].to_numpy(), NEAR - 1, longer={
        bit: (names[bits == bit].view(np.uint64), total[bits == bit]) for bit in range(8)})
    shared = runs.sparkSession.sparkContext.broadcast(top.nodes)

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, items, uses in _subtrees(batches):
            tree.nodes |= shared.value
            for low in range(0, len(items), 100_000):
                part = items[low:low + 100_000]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part.view(np.int64)), pa.array(uses[low:low + 100_000]),
                    pa.array(tree.log_probabilities(part))], ["item", "uses", "value"])

    return runs.mapInArrow(chances, "item long, uses long, value double").checkpoint()


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of all texts, learned from the documents where ``training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.
    Tokens are the words in lower case (A to Z) and one end for each text.  ``base_score``
    adds up their add-one-smoothed frequencies; ``score`` is the context tree's probability
    of the same tokens, byte by byte, and ``bits_per_byte`` its code length.

    Null texts are empty, and empty texts consist of their end.  Rows that repeat a
    ``doc_id`` are scored one by one.  Without training documents every decision is even.
    """
    spark = documents.sparkSession
    shared_root(spark)
    counts = documents.select("text", F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(
        _counts, "kind int, item long, n long, uses long").groupBy("kind", "item").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses")).checkpoint()
    totals = {row["kind"]: row for row in counts.groupBy("kind").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses"), F.count("*").alias("v")).collect()}
    tokens, distinct = (totals[WORD]["n"], totals[WORD]["v"]) if WORD in totals else (0, 0)
    size = totals[RUN]["uses"] if RUN in totals else 0
    words = counts.filter(F.col("kind") == WORD).select("item", "uses", F.log10(F.col("n") + 1).alias("value"))
    runs = _run_probabilities(counts.filter(F.col("kind") == RUN).select("item", "n", "uses"))
    often = {WORD: F.col("uses") >= -(-tokens // MAX_WORDS), RUN: F.col("uses") >= -(-size // MAX_RUNS)}

    def frequent(kind: int, values: DataFrame) -> Lookup:
        rows = values.filter(often[kind]).select("item", "value").toArrow()
        return Lookup(rows["item"].to_numpy().view(np.uint64), rows["value"].to_numpy())

    model = spark.sparkContext.broadcast((frequent(RUN, runs), frequent(WORD, words)))
    floor = float(np.log10(tokens + distinct + 1))

    def sums(values: np.ndarray, first: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Each text's sum of the values found, how many were not, and the items of those."""
        missing = np.isnan(values)
        before = np.concatenate([[0], np.cumsum(missing)])[first]
        return (np.add.reduceat(np.where(missing, 0, values), first[:-1]), np.diff(before),
                pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(items[missing].view(np.int64))))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = model.value
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(1)):
                text, first = symbol_stream(data, offsets)
                runs = byte_runs(text, first, DEPTH)
                score, _, rare_runs = sums(seen.get(runs), first, runs)
                hashes, first_word = _word_hashes(data, offsets)
                # Each text's words and, after them, its end.
                hashes = np.insert(hashes, first_word[1:], END[0]).view(np.uint64)
                first_word = first_word + np.arange(len(first_word))
                base, rare, rare_words = sums(counts.get(hashes), first_word, hashes)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array(np.diff(first_word)),
                    pa.array(np.diff(first_word) - rare), pa.array(base), pa.array(score), pa.array(np.diff(first)),
                    rare_words, rare_runs],
                    ["doc_id", "n_tokens", "common", "base", "score", "n_bytes", "rare_words", "rare_runs"])

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scores, "doc_id long, n_tokens long, common long, base double, score double, n_bytes long, "
                "rare_words array<long>, rare_runs array<long>").withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    asked = F.concat(F.transform("rare_words", lambda x: F.struct(F.lit(WORD).alias("kind"), x.alias("item"))),
                     F.transform("rare_runs", lambda x: F.struct(F.lit(RUN).alias("kind"), x.alias("item"))))
    values = words.filter(~often[WORD]).select(F.lit(WORD).alias("kind"), "item", "value").union(
        runs.filter(~often[RUN]).select(F.lit(RUN).alias("kind"), "item", "value"))
    is_word = F.col("kind") == WORD
    rare = scored.select("row", F.explode(asked).alias("asked")).select("row", "asked.*").join(
        values, ["kind", "item"]).groupBy("row").agg(
        F.count_if(is_word).alias("rare_known"), F.sum(F.when(is_word, F.col("value"))).alias("rare_base"),
        F.sum(F.when(~is_word, F.col("value"))).alias("rare_score"))
    score = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.drop("rare_words", "rare_runs").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * floor).alias("base_score"),
        score.alias("score"), (-score / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"))
