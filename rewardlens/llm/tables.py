"""Readers and row splits shared by the document jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(folds: int, fold: int = 2, doc_id: str = "doc_id") -> Column:
    """True for documents kept away from learning: crc32 of the id's text falls into ``fold``."""
    part = F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
    return F.coalesce(part == fold, F.lit(False))
