"""Document and conversation jobs ``job(spark, tables_dir) -> DataFrame`` with production settings.

Tables are read from ``<tables_dir>/<name>.parquet``: ``documents`` (``doc_id, text, lang,
source``), ``labels`` (``doc_id, quality``), ``benchmark`` (``item_id, text``) and
``conversations`` (``conv_id, turn, role, text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.context import new_work_dir
from rewardlens.llm.decontamination import find_contamination
from rewardlens.llm.divergence import judge_quality
from rewardlens.llm.language import predict_language, train_language_model
from rewardlens.llm.language_model import score_texts
from rewardlens.llm.line_quality import score_quality, train_line_model
from rewardlens.llm.merkle import build_manifest, fold, row_digest, siblings
from rewardlens.llm.mixing import mix_sources
from rewardlens.llm.near_duplicates import near_duplicate_classes
from rewardlens.llm.periodic_runs import collapse_runs
from rewardlens.llm.personal_data import STRICT, find_personal_data
from rewardlens.llm.perspectives import rotate_perspectives
from rewardlens.llm.repeated_passages import remove_repeats
from rewardlens.llm.resharding import number_slots, reshard, stored_size
from rewardlens.llm.tables import held_out, table

SHARDS = 24


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out quarter."""
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").filter(~held_out(4)).select("doc_id", (F.col("quality") == 1).alias("good"))
    model = train_line_model(documents.select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(documents, model).select(
        "doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def resharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes and list each one's shard and slot."""
    sharded = reshard(table(spark, tables_dir, "documents"), SHARDS, new_work_dir(spark, "reshard"))
    rows = sharded.select("doc_id", stored_size(F.col("text")).alias("size"),
                          F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), "shard")
    return number_slots(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with sources weighted by the square root of their size, shuffled over all files."""
    return mix_sources(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the languages outside the held-out quarter."""
    documents = table(spark, tables_dir, "documents")
    model = train_language_model(documents.filter(~held_out(4)))
    return predict_language(documents, model).select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "accepted")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return judge_quality(table(spark, tables_dir, "documents"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, tables_dir, "documents"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once for each participant."""
    return rotate_perspectives(table(spark, tables_dir, "conversations"))


def contaminated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of benchmark items in the documents, edited copies included."""
    return find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every text by the language model, learned outside the held-out seventh."""
    scored = score_texts(table(spark, tables_dir, "documents"), ~held_out(7))
    return scored.withColumn("held_out", held_out(7))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once passages of 100 bytes that stand earlier are removed."""
    return remove_repeats(table(spark, tables_dir, "documents")).withColumn(
        "kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def collapsed_documents(documents: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests of all runs and of the collapsed text."""
    order = F.transform("runs", lambda run: F.struct(
        run["length"], (-run["start"]).alias("start"), (-run["period"]).alias("period")))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return collapse_runs(documents).withColumn("longest", F.array_max(order)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def verified_documents(documents: DataFrame) -> DataFrame:
    """The manifest of ``documents``, and whether each text as it is found now (``found_text``) still proves right.

    The root is over ``doc_id, source, lang, n_chars, text``, by source.
    """
    recorded = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    manifest = build_manifest(documents, row_digest(*recorded, F.col("text")), "source", "doc_id",
                              keep={"found": row_digest(*recorded, F.col("found_text"))})
    return manifest.withColumn("folded_root", fold(F.col("found"), F.col("path"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts of the strict forms, and all spans as ``kind:start:end``."""
    found = find_personal_data(table(spark, tables_dir, "documents"))
    strict = F.filter("spans", lambda span: span["strict"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind):
        return F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, STRICT), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
