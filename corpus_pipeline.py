"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it
left.  ``run`` writes every stage's result as Parquet and reads it back, so a later
failure never repeats earlier stages and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardlens.context import new_work_dir, shared_root
from rewardlens.llm.decontamination import find_contamination
from rewardlens.llm.divergence import judge_quality
from rewardlens.llm.jobs import SHARDS
from rewardlens.llm.mixing import mix_sources
from rewardlens.llm.near_duplicates import near_duplicate_classes
from rewardlens.llm.resharding import reshard
from rewardlens.llm.tables import table


#: Documents whose shingle sets are at least so alike count as copies in a training corpus.
NEAR_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rejected = judge_quality(docs).filter("NOT kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class.

    Rows that repeat both ``doc_id`` and text are copies, too; rows without a ``doc_id`` all stay.
    """
    shared_root(spark)
    repeated = docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id").checkpoint()
    if not repeated.isEmpty():
        docs = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
            docs.join(repeated, "doc_id", "left_semi").drop_duplicates(["doc_id", "text"]).select(*docs.columns))
    dropped = near_duplicate_classes(docs, NEAR_PERCENT).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    leaks = find_contamination(docs, table(spark, tables_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def source_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights, and shuffle them."""
    return mix_sources(docs).select(*docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Spread the mixture over shards of nearly equal bytes."""
    return reshard(docs, SHARDS, new_work_dir(spark, "shards"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mixture", source_mixture),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the sharded result."""
    docs = table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{step}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
