"""Operators with one right answer, against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rewardlens.context import new_work_dir
from rewardlens.llm import language_model, near_duplicates
from rewardlens.llm.arrow_text import blocks
from rewardlens.llm.common_prefixes import repeated_starts
from rewardlens.llm.components import connected_components
from rewardlens.llm.context_tree import ContextTree, byte_runs, symbol_stream
from rewardlens.llm.decontamination import ItemIndex, find_contamination
from rewardlens.llm.divergence import judge_quality
from rewardlens.llm.language_model import score_texts
from rewardlens.llm.near_duplicates import near_duplicate_classes
from rewardlens.llm.repeated_passages import remove_repeats
from rewardlens.llm.resharding import min_cost_flow, number_slots, plan_reshard, reshard, stored_size
from rewardlens.llm.shingle_profiles import ROWS, bands_for

SPACE = "\x20\x09-\x0D"


def words(text):
    return re.findall(f"[^{SPACE}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def near_classes(texts):
    """``(n_shingles, component_id, kept)`` of every document, by comparing all pairs."""
    texts = {k: words(text) for k, text in texts.items()}
    sets = {k: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()} for k, w in texts.items()}
    name = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((name[a], name[b]))
            name = {k: low if v == high else v for k, v in name.items()}
    return {k: (len(sets[k]), name[k], name[k] == k) for k in sets}


def found_classes(documents):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_classes(documents).collect()}


def test_near_duplicate_classes(documents):
    assert found_classes(documents) == near_classes({row.doc_id: row.text for row in documents.collect()})


@pytest.mark.parametrize("tile_members", [3, 16])
def test_large_buckets_lose_no_link(spark, monkeypatch, tile_members):
    """Made-up copies with one changed word, and a chain that drifts away from the first text step by step."""
    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", tile_members)
    base = [f"w{k}" for k in range(200)]
    texts = {k: [*base[:k], "new", *base[k + 1:]] for k in range(60)}
    texts |= {100 + k: [f"x{i}" if i % 40 in range(k // 5 * 2, 0, -1) and i < 40 * (k % 5 + 1) else w
                        for i, w in enumerate(base)] for k in range(40)}
    texts = {k: " ".join(own) for k, own in texts.items()}
    assert found_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == near_classes(texts)


def test_corpus_keeps_one_of_copies_at_80_percent(spark):
    # Made-up texts: the first two share 32 of 40 shingles, the others 22 of 28.
    texts = [(k, " ".join(f"{letter}{n}" for n in range(length)))
             for k, letter, length in ((1, "a", 44), (2, "a", 36), (3, "b", 32), (4, "b", 26))]
    left = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]


def test_corpus_keeps_one_of_repeated_rows(spark):
    # Made-up rows: one repeated, one id with two texts, two rows without an id.
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "g h i j k l"), (2, None), (3, ""), (None, "m"), (None, "m")]
    left = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, left.collect())) == Counter(rows[1:])


def test_bands_find_pairs_at_the_threshold():
    assert bands_for(0.85) == 20
    for similarity in (0.8, 0.85, 0.9):
        assert (1 - similarity ** ROWS) ** bands_for(similarity) <= 1e-4


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}}


def test_components_after_many_rounds(spark):
    links = spark.range(20_000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links)
    assert found.agg(F.count("*"), F.max("component")).first() == (20_001, 0)


def test_remove_repeats(documents):
    seen, expected = set(), {}
    for row in sorted(documents.collect()):
        data = (row.text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                covered[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(x for x, c in zip(data, covered) if not c)
        expected[row.doc_id] = (kept, len(data), sum(covered), len(re.findall(b"\1+", covered)))
    found = {r.doc_id: (bytes(r.kept_text), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(documents).collect()}
    assert found == expected


@pytest.mark.parametrize("letters, least", [(1, 5), (2, 3), (2, 12), (4, 7)])
def test_repeated_starts(letters, least):
    text = np.random.default_rng(letters).integers(97, 97 + letters, 300).astype(np.uint8)
    starts, seen = np.arange(0, 300 - least + 1), set()
    for start, again in zip(starts, repeated_starts(text, starts, least)):
        assert again == (text[start:start + least].tobytes() in seen)
        seen.add(text[start:start + least].tobytes())


def test_word_frequencies(documents, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_WORDS", 50)  # so that rare words take the join
    texts = {row.doc_id: [*words(row.text), ""] for row in documents.collect()}
    counts = Counter(w for k, own in texts.items() if k % 4 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for row in score_texts(documents, F.col("doc_id") % 4 != 0).collect():
        own = texts[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own), rel_tol=1e-9)
        assert row.score < 0


def test_rare_runs_count_in_full(documents, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_RUNS", 50)  # so that nearly all runs take the join
    monkeypatch.setattr(language_model, "_TREE_RUNS", 100)
    rows = {row.doc_id: row.text or "" for row in documents.collect()}

    def runs(texts):
        return np.concatenate([byte_runs(*symbol_stream(data, offsets), language_model.DEPTH)
                               for _, _, data, offsets in blocks(pa.array(texts))])

    tree = ContextTree(*np.unique(runs([t for k, t in rows.items() if k % 4]), return_counts=True), language_model.DEPTH)
    for row in score_texts(documents, F.col("doc_id") % 4 != 0).collect():
        own = runs([rows[row.doc_id]])
        assert math.isclose(row.score, tree.log_probabilities(own).sum(), rel_tol=1e-5)
        assert math.isclose(row.bits_per_byte, -row.score / math.log10(2) / len(own), rel_tol=1e-9)


def test_context_tree_is_a_distribution():
    runs = np.array([0x616162, 0x616163, 0x626162, 0x636261], np.uint64)
    tree = ContextTree(runs, np.array([5, 2, 1, 4]), 2)
    for context in (0x6161, 0x6261, 0x7a7a):
        every = np.arange(256, dtype=np.uint64) | np.uint64(context << 8)
        assert math.isclose((10 ** tree.log_probabilities(every)).sum(), 1, rel_tol=1e-6)


def test_quality_measures(documents):
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    for row in judge_quality(documents).collect():
        text = texts[row.doc_id]
        own = re.findall(f"[^{SPACE}]+", text)
        runs = Counter(tuple(own[k:k + 8]) for k in range(len(own) - 7))
        repeated = {i for k in range(len(own) - 7) if runs[tuple(own[k:k + 8])] > 1 for i in range(k, k + 8)}
        lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))


def test_contamination_of_exact_and_edited_copies(spark):
    item = " ".join(f"word{k}" for k in range(40))
    edited = item.replace("word20 ", "").replace("word30", "other")
    far = " ".join(f"word{k}" if k % 3 else "x" for k in range(40))
    rows = [(1, f"Before it. {item.upper()}! And after."), (2, f"x y z {edited} z"), (3, far), (4, None), (5, ""), (6, "a b c " * 99)]
    items = spark.createDataFrame([(9, item), (8, "too short"), (7, None)], "item_id long, text string")
    found = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.edits) for r in found) == [(1, 9, 2, 0), (2, 9, 3, 2)]


def test_flow_moves_least(spark):
    cost = [[0, 1, 1], [1, 0, 1], [1, 1, 1]]
    sent = min_cost_flow([10, 2, 6], [6, 6, 6], cost)
    assert [sum(row) for row in sent] == [10, 2, 6] and [sum(c) for c in zip(*sent)] == [6, 6, 6]
    assert sum(c * s for a, b in zip(cost, sent) for c, s in zip(a, b)) == 10


def test_reshard_keeps_every_row_and_whole_files(spark, awkward):
    first = reshard(awkward, 4, new_work_dir(spark, "shards"))
    rows = first.select("doc_id", stored_size(F.col("text")).alias("size"), "shard").toPandas()
    assert len(rows) == awkward.count() and set(rows["shard"]) == {0, 1, 2, 3}
    assert first.drop("shard").exceptAll(awkward.drop("shard")).isEmpty()
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= rows["size"].max()
    for _, part in number_slots(first.select("doc_id", "shard")).toPandas().groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))


def test_reshard_returns_the_rows_it_was_given(spark, tmp_path):
    """Filtered, changed and partitioned tables over 51 files of about one size."""
    rows = spark.range(5100).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), F.lit(40)).alias("text"),
                                    (F.col("id") % 3).cast("string").alias("lang"))
    rows.repartitionByRange(51, "doc_id").write.parquet(f"{tmp_path}/files")
    files = spark.read.parquet(f"{tmp_path}/files")
    plan = plan_reshard(files, 24)
    assert 0 < plan.moved_bytes < 0.15 * 5100 * 128 and len(plan.kept) == 48
    rows.write.partitionBy("lang").parquet(f"{tmp_path}/parts")
    parts = spark.read.parquet(f"{tmp_path}/parts")
    for number, table in enumerate([files, files.filter("doc_id % 5 > 1"), files.withColumn("text", F.upper("text")), parts,
                                    files.repartition(7), files.limit(1), files.limit(0)]):
        found = reshard(table, 24, f"{tmp_path}/new-{number}")
        assert found.drop("shard").exceptAll(table).isEmpty() and table.exceptAll(found.drop("shard")).isEmpty()
        if number < 5:
            counts = [row["count"] for row in found.groupBy("shard").count().collect()]
            assert len(counts) == 24 and max(counts) - min(counts) <= 1


def test_few_large_files_keep_what_fits(spark, tmp_path):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x" * 92).alias("text"))
    rows.repartitionByRange(2, "doc_id").write.parquet(f"{tmp_path}/files")
    plan = plan_reshard(spark.read.parquet(f"{tmp_path}/files"), 8)
    assert plan.moved_bytes == pytest.approx(6 / 8 * 4000 * 100, rel=0.02)


def test_short_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "what is the capital town?"), (2, "What is the capital town"), (3, "two words")], "item_id long, text string")
    rows = [(1, "So: what is the capital, town of"), (2, "what is the"), (3, "capital town"), (4, "what is the capital city"), (5, "two words")]
    found = find_contamination(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), items).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.end_word, r.edits) for r in found) == [(1, 1, 1, 6, 0), (1, 2, 1, 6, 0)]


def test_edited_copies_of_items_of_every_length():
    random = np.random.default_rng(3)
    lengths = [20] * 100 + [100, 200, 400]
    texts = [" ".join(f"w{random.integers(1 << 40)}" for _ in range(n)) for n in lengths]
    index = ItemIndex(list(range(len(texts))), texts, 0.2, 8, 0.95)
    for item, tries in ((0, 60), (100, 60), (101, 60), (102, 60)):
        caught = 0
        for _ in range(tries):
            words = texts[item].split()
            for at in random.choice(len(words), len(words) // 5, replace=False):
                words[at] = f"new{random.integers(1 << 40)}"
            data = np.frombuffer(" ".join(["before it", *words, "after it"]).encode(), np.uint8)
            caught += any(match[1] == item for match in index.find(data, np.array([0, len(data)])))
        assert caught >= 0.88 * tries  # 0.95 less what chance may take


def test_stages_of_the_corpus(spark, tmp_path):
    """Made-up documents: each stage drops what it should and leaves the others alone."""
    def prose(seed):
        draw = np.random.default_rng(seed)
        return " ".join(draw.choice("the of and to in is that it was for on are with as his they at be this from stone river light".split(), 80))

    item = " ".join(f"question{k}" for k in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = {1: prose(1), 2: prose(1), 3: prose(3), 4: f"{prose(4)} {item}", 5: "too short"}
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in texts.items()], "doc_id long, text string, lang string, source string")

    def left(stage, rows):
        found = stage(spark, rows, str(tmp_path))
        assert found.columns[:4] == docs.columns
        return sorted(r.doc_id for r in found.collect())

    assert 5 not in left(corpus_pipeline.quality_rules, docs)
    assert left(corpus_pipeline.near_duplicates, docs) == [1, 3, 4, 5]
    assert left(corpus_pipeline.decontamination, docs) == [1, 2, 3, 5]
    assert set(left(corpus_pipeline.source_mixture, docs)) <= set(texts)
    assert left(corpus_pipeline.sharding, docs) == sorted(texts)
