"""Load tables so that their declared rules hold, and set every offending row aside with its reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.context import shared_root

REPEATED, NOT_NULL, PRIMARY_KEY, FOREIGN_KEY, LOADED = "repeated", "not_null", "primary_key", "foreign_key", "loaded"
OUTCOMES = [REPEATED, NOT_NULL, PRIMARY_KEY, FOREIGN_KEY, LOADED]


@dataclass(frozen=True)
class TableRules:
    """A table's required columns, the order in which the last version of an id is found, and its parent."""

    required: list[str]
    latest_by: list[str]
    parent: str | None = None
    reference: str | None = None


#: In loading order: a parent comes before the tables that refer to it.
RULES = {
    "campaign": TableRules(["id"], ["name", "status"]),
    "reward_campaign": TableRules(["id", "reward_name", "updated_at"], ["updated_at", "reward_name", "campaign_id"],
                                  "campaign", "campaign_id"),
    "reward_transaction": TableRules(["id", "status", "updated_at"], ["updated_at", "status", "reward_campaign_id"],
                                     "reward_campaign", "reward_campaign_id"),
}


def judge_rows(table: DataFrame, rules: TableRules, parents: DataFrame | None = None) -> DataFrame:
    """Distinct rows of ``table`` with their ``outcome``, and ``copies``, how often each was there.

    Of several rows with one id the latest stays.  A reference that is not null must be an
    ``id`` of ``parents``.  Copies of a row are counted before anything is joined, so neither a
    much repeated row nor an id with many versions gathers in one task.
    """
    distinct = table.groupBy(*table.columns).agg(F.count("*").alias("copies"))
    complete = F.lit(True)
    for column in rules.required:
        complete &= F.col(column).isNotNull()
    version = F.struct(*rules.latest_by)
    latest = distinct.where(complete).groupBy("id").agg(F.max(version).alias("latest"))
    rows = distinct.join(latest, "id", "left")
    known = F.lit(True)
    if parents is not None:
        ids = parents.select(F.col("id").alias(rules.reference), F.lit(True).alias("known")).distinct()
        rows = rows.join(ids, rules.reference, "left")
        known = F.col(rules.reference).isNull() | F.col("known").isNotNull()
    outcome = (F.when(~complete, NOT_NULL).when(~version.eqNullSafe(F.col("latest")), PRIMARY_KEY)
               .when(~known, FOREIGN_KEY).otherwise(LOADED))
    return rows.select(*table.columns, "copies", outcome.alias("outcome"))


def enforce_rules(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the rows that keep the rules and those that do not; returns ``table_name, outcome, row_count``.

    ``<folder>/<name>`` holds the loaded rows and ``<folder>/<name>_set_aside`` the others with
    their ``reason``, one row for each input row.  ``folder`` must be new.
    """
    counts, parents = None, {}
    for name, rules in RULES.items():
        table = tables[name]
        spark = table.sparkSession
        shared_root(spark)
        judged = judge_rows(table, rules, parents.get(rules.parent)).checkpoint()
        judged.where(F.col("outcome") == LOADED).select(*table.columns).write.parquet(f"{folder}/{name}")
        parents[name] = spark.read.parquet(f"{folder}/{name}")
        repeats = judged.where("copies > 1").withColumn("reason", F.lit(REPEATED)).withColumn(
            "copy", F.explode(F.sequence(F.lit(2).cast("long"), F.col("copies"))))
        aside = judged.where(F.col("outcome") != LOADED).withColumn("reason", F.col("outcome"))
        aside.select(*table.columns, "reason").unionByName(repeats.select(*table.columns, "reason")).write.parquet(
            f"{folder}/{name}_set_aside")
        outcomes = F.array(*[F.struct(F.lit(outcome).alias("outcome"), (
            F.sum(F.col("copies") - 1) if outcome == REPEATED else F.count_if(F.col("outcome") == outcome)
        ).alias("row_count")) for outcome in OUTCOMES])
        own = judged.agg(outcomes.alias("found")).select(F.lit(name).alias("table_name"), F.explode("found").alias("o")).select(
            "table_name", "o.outcome", F.coalesce("o.row_count", F.lit(0)).alias("row_count"))
        counts = own if counts is None else counts.unionByName(own)
    return counts
