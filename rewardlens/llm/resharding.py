"""Reshard a document table to new capacities while moving as few bytes as possible.

The old shards are the files the rows come from.  Files are given whole to new shards as
long as they fit.  A minimum-cost flow from what each shard then holds, and from the files
left over, to the new capacities says how much moves where: a byte that stays costs nothing
and a byte that moves costs one.  Files that lose rows are cut into blocks by a hash of the
document, and blocks are picked to match the flow.  Only those files are rewritten.

The driver sees one size for each file and at most ``(shards + 1) * blocks`` for the blocks.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POOL = "pool"


def min_cost_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Units to send from each supply to each capacity at the least total cost.

    Shortest augmenting paths: each step sends along the cheapest path of the
    residual network, which may take back units sent before.  Capacities must hold
    the whole supply.
    """
    n, m = len(supply), len(capacity)
    sent = [[0] * m for _ in range(n)]
    left, free = list(supply), list(capacity)
    while any(left):
        # Bellman-Ford over sources 0..n-1 and sinks n..n+m-1 from all sources with units left.
        distance = [0 if left[i] else None for i in range(n)] + [None] * m
        parent = [None] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if distance[i] is not None and (distance[n + j] is None or distance[i] + cost[i][j] < distance[n + j]):
                        distance[n + j], parent[n + j], changed = distance[i] + cost[i][j], i, True
                    if sent[i][j] and distance[n + j] is not None and (
                            distance[i] is None or distance[n + j] - cost[i][j] < distance[i]):
                        distance[i], parent[i], changed = distance[n + j] - cost[i][j], n + j, True
        end = min((n + j for j in range(m) if free[j] and distance[n + j] is not None), key=lambda v: distance[v])
        path = [end]
        while parent[path[-1]] is not None:
            path.append(parent[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        units = min([left[path[0]], free[end - n]] + [sent[b][a - n] for a, b in steps if a >= n])
        for a, b in steps:
            if a < n:
                sent[a][b - n] += units
            else:
                sent[b][a - n] -= units
        left[path[0]] -= units
        free[end - n] -= units
    return sent


def choose_blocks(sizes: dict[tuple[str, int], int], wanted: dict[int, int]) -> dict[tuple[str, int], int]:
    """Give each block to a shard, largest block first to the shard that still wants the most."""
    heap = [(-units, shard) for shard, units in wanted.items()]
    heapq.heapify(heap)
    chosen = {}
    for block in sorted(sizes, key=lambda b: (-sizes[b], b)):
        need, shard = heapq.heappop(heap)
        chosen[block] = shard
        heapq.heappush(heap, (need + sizes[block], shard))
    return chosen


def stored_size(text: Column) -> Column:
    """Bytes a document takes: its UTF-8 text and an eight-byte id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


@dataclass
class ReshardPlan:
    """Old files that stay whole in a shard, and where the blocks of the others go."""

    kept: dict[str, int] = field(default_factory=dict)
    cut: dict[str, str] = field(default_factory=dict)
    moves: list[tuple[str, int, int]] = field(default_factory=list)
    moved_bytes: int = 0


def place_files(sizes: dict[str, int], capacity: list[int]) -> tuple[dict[str, int], dict[str, int]]:
    """Give whole files to shards, largest first to the shard with the most room.

    Returns the shard of each file that fits, and of each file too large for any shard that
    has a shard to itself; the remaining files find no room as a whole.
    """
    room = [(-units, shard) for shard, units in enumerate(capacity)]
    heapq.heapify(room)
    whole, larger = {}, {}
    for file in sorted(sizes, key=lambda f: (-sizes[f], f)):
        free, shard = room[0]
        if file and sizes[file] <= -free:
            whole[file] = shard
            heapq.heapreplace(room, (free + sizes[file], shard))
        elif file and -free == capacity[shard]:
            larger[file] = shard
            heapq.heapreplace(room, (0, shard))
    return whole, larger


def _blocks(documents: DataFrame, cut: dict[str, str], blocks: int) -> DataFrame:
    """``row`` (all columns), ``old`` and ``block`` of the documents in files that are cut."""
    names = documents.sparkSession.createDataFrame(list(cut.items()), "file string, old string")
    rows = documents.select(F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row"), F.input_file_name().alias("file"))
    # The driver lists the table's files anyway, so their names fit into every task.
    return rows.join(F.broadcast(names), "file").select(
        "row", "old", F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(blocks)).cast("int").alias("block"))


def plan_reshard(documents: DataFrame, shards: int, blocks: int = 2048) -> ReshardPlan:
    """Solve the transfers that make ``shards`` shards of nearly equal bytes out of the table's files."""
    files = documents.select(F.input_file_name().alias("file"), stored_size(F.col("text")).alias("size"))
    sizes = {row["file"]: row["size"] for row in files.groupBy("file").agg(F.sum("size").alias("size")).collect()}
    total = sum(sizes.values())
    capacity = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    whole, larger = place_files(sizes, capacity)
    plan = ReshardPlan(kept=whole, cut={file: file if file in larger else POOL for file in sizes if file not in whole})
    if not plan.cut:
        return plan

    # What a shard holds already may stay for nothing; every other byte costs one to move.
    supply = [sum(sizes[f] for f, s in [*whole.items(), *larger.items()] if s == shard) for shard in range(shards)]
    supply.append(total - sum(supply))
    flow = min_cost_flow(supply, capacity, [[int(old != new) for new in range(shards)] for old in range(shards + 1)])
    parts = {(row["old"], row["block"]): row["size"] for row in _blocks(documents.select("doc_id", "text"), plan.cut, blocks).groupBy(
        "old", "block").agg(F.sum(stored_size(F.col("row.text"))).alias("size")).collect()}
    wanted = dict(enumerate(capacity))
    for file, shard in whole.items():
        wanted[shard] -= sizes[file]
    for file, shard in larger.items():
        # The blocks that the flow leaves in place; the others join the pool.
        for block in sorted((b for b in parts if b[0] == file), key=lambda b: -parts[b]):
            if parts[block] <= min(flow[shard][shard], wanted[shard]):
                wanted[shard] -= parts[block]
                plan.moves.append((*block, shard))
                del parts[block]
    for block, shard in choose_blocks(parts, wanted).items():
        plan.moves.append((*block, shard))
        plan.moved_bytes += parts[block]
    return plan


def reshard(documents: DataFrame, shards: int, folder: str, blocks: int = 2048, task_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite what has to move under ``folder`` and return the resharded table.

    The result has exactly the rows and columns of ``documents`` and ``shard`` (0 to
    ``shards - 1``, in place of any column of that name).  Rows of files that stay whole are
    read through ``documents`` itself, so its filters and computed columns hold for them too;
    these must give the same rows each time.  ``folder`` must not exist yet.  A null text
    counts eight bytes.  Repeated rows of a file stay together.  Rows that come from no file,
    such as those behind a shuffle, are all rewritten.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    documents = documents.drop("shard")
    plan = plan_reshard(documents, shards, blocks)
    # At most (shards + 1) * blocks short rows, whatever the size of the table.
    moves = spark.createDataFrame(plan.moves, "old string, block int, shard int")
    moved = _blocks(documents, plan.cut, blocks).join(F.broadcast(moves), ["old", "block"])
    # A shard is written by as many tasks as its size calls for.
    tasks = -(-max(plan.moved_bytes, 1) // (shards * task_bytes))
    moved.repartition("shard", F.pmod("block", F.lit(tasks))).select("row.*", "shard").write.partitionBy("shard").parquet(folder)
    result = spark.read.schema(documents.withColumn("shard", F.lit(0)).schema).parquet(folder)
    if plan.kept:
        homes = spark.createDataFrame(list(plan.kept.items()), "file string, shard int")
        rows = documents.select(F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row"), F.input_file_name().alias("file"))
        result = result.unionByName(rows.join(F.broadcast(homes), "file").select("row.*", "shard"))
    return result


def number_slots(sharded: DataFrame, buckets: int = 2048) -> DataFrame:
    """Add ``slot``: the rows of every ``shard`` numbered from 0 without gaps.

    Rows are numbered within small hash buckets, and each bucket starts where the ones
    before it end, so no task has to sort a whole shard.
    """
    rows = sharded.withColumn("slot_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int"))
    counts = rows.groupBy("shard", "slot_bucket").agg(F.count("*").alias("slot_count"))
    before = Window.partitionBy("shard").orderBy("slot_bucket")
    starts = counts.withColumn("slot_start", F.sum("slot_count").over(before) - F.col("slot_count")).drop("slot_count")
    within = Window.partitionBy("shard", "slot_bucket").orderBy("doc_id")
    return rows.withColumn("slot", F.row_number().over(within) - 1).join(starts, ["shard", "slot_bucket"]).withColumn(
        "slot", F.col("slot") + F.col("slot_start")).drop("slot_bucket", "slot_start")
