"""A Merkle tree over a dataset: one root digest that stands for every row, and proofs for single rows.

The rows of each part (a source, say) are leaves in the order of their key.  Runs of
``fanout`` neighbours are hashed into a parent, level by level, until one digest stands for
the part; the parts' digests form a tree of their own in the same way.  On every level the
first node of each run computes the places of its siblings and joins them by place, so a
large part is spread over all tasks.

Digests are lower-case hexadecimal SHA-256, and a parent is the digest of its children's
digests, joined as text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.context import shared_root

_PATH = "array<struct<slot:int,run:array<string>>>"


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and its text, or '-' if it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """Adds ``place``: the rows of each ``tree`` numbered from 0 in the order of ``key``, then ``digest``.

    Rows are sorted in ranges over the whole table and numbered within them; each part of a
    tree then starts where the ranges before it end.
    """
    ordered = rows.repartitionByRange("tree", key, "digest").sortWithinPartitions("tree", key, "digest")
    ordered = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)).checkpoint()
    pieces = ordered.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("tree").orderBy("range")) - F.col("rows")
    starts = pieces.select("tree", "range", (before - F.col("first")).alias("shift"))
    return ordered.join(starts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The levels above ``nodes`` (``tree, place, digest``), up to one node for every tree.

    Each row also holds the ``run`` of digests below it.  The only node of a level is not
    hashed again: it goes up as it is, and its ``run`` is null.
    """
    levels = []
    last = nodes.agg(F.max("place")).first()[0] or 0
    while last > 0:
        firsts = nodes.filter(F.col("place") % fanout == 0).select(
            "tree", F.expr(f"place div {fanout}").alias("parent"),
            F.explode(F.sequence(F.col("place"), F.col("place") + fanout - 1)).alias("place"))
        runs = firsts.join(nodes.select("tree", "place", "digest"), ["tree", "place"]).groupBy("tree", "parent").agg(
            F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("run"))
        alone = (F.col("parent") == 0) & (F.size("run") == 1)
        nodes = runs.select(
            "tree", F.col("parent").alias("place"), F.when(~alone, F.col("run")).alias("run"),
            F.when(alone, F.col("run")[0]).otherwise(F.sha2(F.array_join("run", ""), 256)).alias("digest")).checkpoint()
        levels.append(nodes)
        last //= fanout
    return levels


def _below(nodes: DataFrame, above: DataFrame, fanout: int) -> DataFrame:
    """Adds to ``nodes`` their ``path`` to the top and what else their parents ``above`` carry for the tree."""
    parents = above.withColumnsRenamed({"place": "parent", "run": "parent_run"})
    step = F.when(F.col("parent_run").isNotNull(), F.array(F.struct(
        (F.col("place") % fanout).cast("int").alias("slot"), F.col("parent_run").alias("run")))).otherwise(F.array())
    return nodes.withColumn("parent", F.expr(f"place div {fanout}")).join(parents, ["tree", "parent"]).withColumn(
        "path", F.concat(step.cast(_PATH), "path")).drop("parent", "parent_run")


def _with_paths(nodes: DataFrame, levels: list[DataFrame], finish: Callable[[DataFrame], DataFrame], fanout: int) -> DataFrame:
    """Adds ``path`` to ``nodes``; ``finish`` adds it to the topmost node of each tree."""
    if not levels:
        return finish(nodes)
    above = finish(levels[-1].drop("digest"))
    for level in reversed(levels[:-1]):
        above = _below(level.drop("digest"), above, fanout)
    return _below(nodes, above, fanout)


def build_manifest(rows: DataFrame, digest: Column, part: str, key: str, keep: dict[str, Column] | None = None,
                   fanout: int = 16) -> DataFrame:
    """Every row's leaf and its proof: ``key, *keep, leaf, subroot, root, path``.

    ``digest`` is the row's own digest (see ``row_digest``).  Parts are ordered by their text,
    a null first; a null key comes first in its part, and rows with equal keys follow their
    digests, so repeated rows are leaves of their own.  ``path`` lists the runs of digests from
    the leaf's own up to the root's and the slot that the row's branch takes in each; a part or
    dataset of one node adds no run.  ``keep`` names further columns to return, such as the
    digest of another copy of the row.  An empty table gives an empty manifest.
    """
    shared_root(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("-"))
    kept = {f"keep_{name}": column.alias(f"keep_{name}") for name, column in (keep or {}).items()}
    leaves = _numbered(rows.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), *kept.values()),
                       "key").checkpoint()
    levels = _levels(leaves, fanout)
    tops = (levels[-1] if levels else leaves).select("digest", F.col("tree").alias("subtree"), F.lit("").alias("tree"))
    tops = _numbered(tops, "subtree").checkpoint()
    upper = _levels(tops, fanout)
    root = (upper[-1] if upper else tops).select("digest").first()
    subroots = _with_paths(tops, upper, lambda top: top.withColumn("path", F.array().cast(_PATH)), fanout).select(
        F.col("subtree").alias("tree"), F.col("digest").alias("subroot"), "path")
    return _with_paths(leaves, levels, lambda top: top.join(subroots, "tree"), fanout).select(
        F.col("key").alias(key), *[F.col(name).alias(name.removeprefix("keep_")) for name in kept],
        F.col("digest").alias("leaf"), "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "path")


def siblings(path: Column) -> Column:
    """The digests that prove a leaf, joined in order: each run's others, from the leaf's run up."""
    return F.array_join(F.transform(path, lambda step: F.concat(
        F.array_join(F.slice(step["run"], F.lit(1), step["slot"]), ""),
        F.array_join(F.slice(step["run"], step["slot"] + 2, F.size(step["run"])), ""))), "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(
        F.array_join(F.slice(step["run"], F.lit(1), step["slot"]), ""), digest,
        F.array_join(F.slice(step["run"], step["slot"] + 2, F.size(step["run"])), "")), 256))
