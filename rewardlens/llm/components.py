"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.context import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``); a component is named by its smallest id.

    In each round every id merges into the neighbour that comes first in an order hashed
    anew, so chains shrink as fast as stars.  Rounds are checkpointed, and the links left
    after each are written and read again: a checkpoint keeps the planner's size estimate,
    whose digits joins would triple every round.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def written(edges: DataFrame, step: int) -> DataFrame:
        edges.write.parquet(f"{folder}/{step}")
        return spark.read.schema(edges.schema).parquet(f"{folder}/{step}")

    edges = written(links.select("a", "b").distinct(), 0)
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("label", F.col("id"))
    step = 0
    while not edges.isEmpty():
        step += 1

        def rank(name: str, step: int = step):
            return F.struct(F.xxhash64(F.col(name), F.lit(step)).alias("rank"), F.col(name).alias("id"))

        ends = edges.select("a", "b").union(edges.select("b", "a")).toDF("a", "b")
        first = ends.groupBy("a").agg(F.min(F.least(rank("a"), rank("b"))).alias("first")).select(
            F.col("a").alias("from"), F.col("first.id").alias("to")).checkpoint()
        left, right = first.toDF("a", "new_a"), first.toDF("b", "new_b")
        edges = written(edges.join(left, "a").join(right, "b").filter("new_a <> new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), step)
        labels = labels.join(first.toDF("label", "new"), "label", "left").select(
            "id", F.coalesce("new", "label").alias("label")).checkpoint()
    names = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(names, "label").select("id", "component")
