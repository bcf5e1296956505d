"""Mix sources to target weights by Poisson replication.

A source that should make up a given share of the mixture repeats each of its
documents a Poisson-distributed number of times with the fitting mean.  The
number comes from inverting the Poisson distribution at a uniform value hashed
from the document, so the same seed always gives the same mixture, and every
document is decided on its own, wherever its source's other rows are.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.operators.joins import broadcast_if_small

#: Means above this are drawn as a sum of several draws, so that exp(-mean) stays far from zero.
MAX_MEAN = 16.0


def poisson_count(mean: Column, uniform: Column) -> Column:
    """The Poisson quantile at ``uniform``: the number of terms whose running sum stays at or below it."""
    start = F.struct(F.lit(0).alias("n"), F.exp(-mean).alias("term"), F.exp(-mean).alias("total"))

    def step(state: Column, _: Column) -> Column:
        term = state["term"] * mean / (state["n"] + 1)
        return F.when(uniform < state["total"], state).otherwise(
            F.struct((state["n"] + 1).alias("n"), term.alias("term"), (state["total"] + term).alias("total")))

    # Beyond this many terms the rest of the distribution is below the resolution of a double.
    most = (mean + 12 * F.sqrt(mean) + 40).cast("int")
    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["n"])


def source_rates(documents: DataFrame, power: float, epochs: float, weights: dict[str, float] | None) -> DataFrame:
    """``source, rate``: the mean number of copies of a source's documents.

    Target shares are ``weights``, or each source's row count raised to ``power``;
    the mixture has ``epochs`` times as many rows as the input, on average.
    """
    counts = documents.groupBy(F.coalesce("source", F.lit("")).alias("mix_source")).agg(F.count("*").alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.pow("n", F.lit(power)))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        counts = counts.withColumn("weight", F.coalesce(named[F.col("mix_source")], F.lit(0.0)))
    total = counts.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    if not total["weight"]:
        return counts.select("mix_source", F.lit(0.0).alias("rate"))
    return counts.select("mix_source", (
        F.col("weight") / F.lit(float(total["weight"])) * F.lit(epochs * total["n"]) / F.col("n")).alias("rate"))


def mix_sources(documents: DataFrame, power: float = 0.5, epochs: float = 1.0,
                weights: dict[str, float] | None = None, seed: int = 17) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in an order shuffled over all files.

    Returns the input's columns, ``mix_copy`` (1 upward) and ``mix_key``, in place of any
    columns of these two names; rows are dealt over the files by hash and sorted by
    ``mix_key`` within each.  Documents drawn zero times are absent, as the method demands.
    A null source counts as one source, weighted under the name ``''``.  The draw depends on
    ``doc_id`` and the text, so repeated rows are drawn alike.  Sources missing from given
    ``weights`` get none.
    """
    base = documents.drop("mix_copy", "mix_key")
    # One short row for each source: the documents need no shuffle to find their rate.
    rates = broadcast_if_small(source_rates(base, power, epochs, weights))
    # Chunks of a large mean are drawn and exploded one by one.
    chunks = F.greatest(F.ceil(F.col("rate") / MAX_MEAN), F.lit(1)).cast("int")
    bits = F.shiftrightunsigned(F.xxhash64("identity", "chunk"), 11)
    drawn = (
        base.select(F.struct(*[F.col(f"`{name}`") for name in base.columns]).alias("row"),
                    F.coalesce("source", F.lit("")).alias("mix_source"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("identity"))
        .join(rates, "mix_source").withColumn("chunks", chunks)
        .withColumn("chunk", F.explode(F.sequence(F.lit(1), F.col("chunks"))))
        .withColumn("copies", poisson_count(F.col("rate") / F.col("chunks"), bits * F.lit(2.0 ** -53)))
        .filter("copies > 0").withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    # A chunk's copies are numbered after those that the chunks before it could hold.
    copy = (F.col("chunk") - 1).cast("long") * 1000 + F.col("repeat")
    return (
        drawn.withColumn("mix_copy", copy).select("row.*", "mix_copy", F.xxhash64("identity", "mix_copy", F.lit(seed + 1)).alias("mix_key"))
        .repartition(F.xxhash64("mix_key")).sortWithinPartitions("mix_key"))
