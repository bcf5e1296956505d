"""Reward recommendations with Spark ML's alternating least squares (ALS).

ALS needs integer user ids, and user ids here are text.  ``dense_ids``
numbers distinct values 0..n-1 without collecting them: values are hashed
into a fixed number of buckets, numbered within each bucket by a window,
and shifted by the bucket's offset (a running total over the bucket sizes,
one row per bucket).

Top-k of unseen rewards is exact: users and rewards are dealt into groups,
and each pair of groups is scored by matrix products in one task, without
the rewards a user has seen.  Rewards with long factors come first, so a
user's list is soon good enough to rule out the rest by their length alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.context import default_parallelism, shared_root
from rewardlens.operators.joins import broadcast_if_small

ID_BUCKETS = 256


def dense_ids(values: DataFrame, column: str, id_column: str, buckets: int = ID_BUCKETS) -> DataFrame:
    """Distinct non-NULL values of ``column`` with dense INT ids ``id_column`` from 0."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = (distinct.withColumn("_b", F.pmod(F.xxhash64(column), F.lit(buckets)))
              .withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(column))))
    sizes = ranked.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the running total runs over at most ``buckets`` rows.
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (ranked.join(F.broadcast(offsets.select("_b", "_off")), "_b")
            .select(column, (F.col("_off") + F.col("_rn") - 1).cast("int").alias(id_column)))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, reward_id): the latest rating (greatest rated_at, then greatest rating)."""
    latest = ratings.groupBy("user_id", "reward_id").agg(F.max(F.struct("rated_at", "rating")).alias("_v"))
    return latest.select("user_id", "reward_id", F.col("_v.rated_at").alias("rated_at"),
                         F.col("_v.rating").alias("rating"))


def fit_als(data: DataFrame, rating_col: str, implicit: bool = False, rank: int = 10, max_iter: int = 15,
            reg_param: float = 0.1, alpha: float = 10.0, seed: int = 7) -> ALSModel:
    """Fit ALS on ``(user, item, rating_col)`` with integer ``user`` and ``item``."""
    # Factor blocks follow the cluster's parallelism, so each task holds a slice.  Every iteration sends a
    # user's factors to each item block with an item of theirs: fewer of these blocks mean fewer copies.
    # Implicit models need them all, as finding non-negative factors takes each task much longer.
    blocks = max(1, default_parallelism(data.sparkSession))
    item_blocks = blocks if implicit else min(blocks, max(2, blocks // 4))
    als = ALS(userCol="user", itemCol="item", ratingCol=rating_col, rank=rank, maxIter=max_iter, regParam=reg_param,
              implicitPrefs=implicit, alpha=alpha, coldStartStrategy="drop", nonnegative=implicit, seed=seed,
              numUserBlocks=blocks, numItemBlocks=item_blocks)
    return als.fit(data)


# Users or items that one task holds at most, on average.
GROUP_ROWS = 1 << 18
# Users and items of one matrix product: small enough for a processor's cache.
PRODUCT_USERS, PRODUCT_ITEMS = 2048, 256


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def best_items(factors: np.ndarray, lengths: np.ndarray, seen: tuple[np.ndarray, np.ndarray], items: np.ndarray,
               item_lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of each user's k best items; items come longest first, missing ones score -inf.

    ``seen`` lists user and item positions to leave out, in the order of the items.
    """
    best = np.full((len(factors), k), -np.inf, np.float32)
    place = np.zeros((len(factors), k), np.int64)
    seen_users, seen_items = seen
    row_of, live = np.empty(len(factors), np.int64), np.arange(len(factors))
    for start in range(0, len(items), PRODUCT_ITEMS):
        # No product exceeds that of the lengths, so a user whose list beats it is done; the margin covers rounding.
        live = live[lengths[live] * item_lengths[start] * 1.0001 >= best[live, k - 1]]
        if not len(live):
            break
        scores = factors[live] @ items[start:start + PRODUCT_ITEMS].T
        row_of[:] = -1
        row_of[live] = np.arange(len(live))
        lo, hi = np.searchsorted(seen_items, [start, start + PRODUCT_ITEMS])
        known = row_of[seen_users[lo:hi]]
        scores[known[known >= 0], seen_items[lo:hi][known >= 0] - start] = -np.inf
        user, item = np.nonzero(scores > best[live, k - 1][:, None])
        if len(user):
            rows, first, count = np.unique(user, return_index=True, return_counts=True)
            better = live[rows]
            # The few that beat a user's list stand beside it, from column k on.
            row = np.repeat(np.arange(len(better)), count)
            column = k + np.arange(len(user)) - np.repeat(first, count)
            both = np.full((len(better), k + count.max()), -np.inf, np.float32)
            places = np.zeros(both.shape, np.int64)
            both[:, :k], places[:, :k] = best[better], place[better]
            both[row, column], places[row, column] = scores[user, item], item + start
            top = np.argpartition(-both, k - 1, axis=1)[:, :k]  # the least of them comes last
            best[better], place[better] = np.take_along_axis(both, top, 1), np.take_along_axis(places, top, 1)
    return place, best


def score_groups(k: int):
    """For ``cogroup``: the k best unseen items of a group of items for each user of a group of users."""
    def score(users: pa.Table, items: pa.Table) -> pa.Table:
        found = []
        if len(users) and len(items):
            item_factors, ids = _matrix(items["features"]), items["item"].to_numpy()
            item_lengths = np.linalg.norm(item_factors, axis=1)
            order = np.argsort(-item_lengths, kind="stable")
            item_factors, item_lengths, ids = item_factors[order], item_lengths[order], ids[order]
            by_id = np.argsort(ids)
            factors = _matrix(users["features"])
            lengths = np.linalg.norm(factors, axis=1)
            for start in range(0, len(users), PRODUCT_USERS):
                part = users.slice(start, PRODUCT_USERS)
                rows = slice(start, start + PRODUCT_USERS)
                lists = part["seen"].combine_chunks()
                who = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy(zero_copy_only=False))
                what = lists.flatten().to_numpy(zero_copy_only=False)
                at = by_id[np.minimum(np.searchsorted(ids, what, sorter=by_id), len(ids) - 1)]
                here = ids[at] == what
                who, at = who[here], at[here]
                by_item = np.argsort(at)
                place, best = best_items(factors[rows], lengths[rows], (who[by_item], at[by_item]),
                                         item_factors, item_lengths, k)
                user, column = np.nonzero(best > -np.inf)
                found.append((part["user"].to_numpy()[user], ids[place[user, column]], best[user, column]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table({"user": pa.array(columns[0], pa.int32()), "item": pa.array(columns[1], pa.int32()),
                         "score": pa.array(columns[2], pa.float32())})
    return score


def top_unseen(model: ALSModel, seen: DataFrame, k: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``user, item, rank, score``: each user's k best items not in ``seen`` (``user, item``).

    Every group of users meets every group of items in a task of its own, so
    memory stays bounded by ``group_rows`` however many there are.
    """
    histories = seen.groupBy("user").agg(F.collect_set("item").alias("seen"))
    users = model.userFactors.withColumnRenamed("id", "user").join(histories, "user")
    items = model.itemFactors.withColumnRenamed("id", "item")
    item_groups = -(-items.count() // group_rows) or 1
    user_groups = max(4 * default_parallelism(seen.sparkSession), -(-model.userFactors.count() // group_rows))

    def dealt(rows: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        # Each row goes to one group of its own kind and meets all groups of the other.
        met = (rows.withColumn(own, F.pmod(F.xxhash64(rows.columns[0]), F.lit(groups)).cast("int"))
               .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))
        return met.repartition(user_groups * item_groups, "user_group", "item_group")

    met_users = dealt(users, "user_group", user_groups, "item_group", item_groups)
    met_items = dealt(items, "item_group", item_groups, "user_group", user_groups)
    keys = ["user_group", "item_group"]
    found = (met_users.groupBy(*keys).cogroup(met_items.groupBy(*keys))
             .applyInArrow(score_groups(k), "user int, item int, score float"))
    ranked = found.withColumn("score", F.col("score").cast("double")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))))
    return ranked.where(F.col("rank") <= k).select("user", "item", F.col("rank").cast("int").alias("rank"), "score")


def with_user_ids(df: DataFrame, users: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(users), "user_id")


# Shrinkage of the per-user bias toward 0, in pseudo-ratings.
USER_BIAS_SHRINKAGE = 5.0


@dataclass
class RatingModel:
    """Prediction = global mean + shrunk user bias + ALS on the remaining residual."""
    als: ALSModel
    mean: float
    user_bias: DataFrame  # user, bias

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Adds ``prediction`` to ``user, item`` pairs of known users and items."""
        scored = self.als.transform(pairs).join(self.user_bias, "user")
        return scored.withColumn("prediction", F.col("prediction") + F.lit(self.mean) + F.col("bias"))

    def predict_all(self, pairs: DataFrame) -> DataFrame:
        """As ``predict``, but pairs with an unknown user or item stay and get the mean rating."""
        als = self.als.copy().setColdStartStrategy("nan")
        scored = als.transform(pairs).join(self.user_bias, "user", "left")
        known = F.nanvl(F.col("prediction") + F.col("bias"), F.lit(0.0))
        return scored.withColumn("prediction", F.coalesce(known, F.lit(0.0)) + F.lit(self.mean)).drop("bias")

    def save(self, path: str) -> None:
        """Write the model to a new folder ``path``."""
        self.als.write().save(f"{path}/als")
        self.user_bias.withColumn("mean", F.lit(self.mean)).write.parquet(f"{path}/users")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        users = spark.read.parquet(f"{path}/users")
        return cls(ALSModel.load(f"{path}/als"), users.first()["mean"], users.select("user", "bias"))


def fit_rating_model(data: DataFrame, rank: int = 10, reg_param: float = 0.3, max_iter: int = 15,
                     seed: int = 7) -> RatingModel:
    """Fit on ``user, item, rating``: a user-bias baseline, then ALS on what it leaves."""
    mean = data.agg(F.avg("rating")).first()[0]
    bias = data.groupBy("user").agg(
        (F.sum(F.col("rating") - F.lit(mean)) / (F.count(F.lit(1)) + F.lit(USER_BIAS_SHRINKAGE))).alias("bias"))
    residual = data.join(bias, "user").withColumn("residual", F.col("rating") - F.lit(mean) - F.col("bias"))
    als = fit_als(residual, "residual", rank=rank, reg_param=reg_param, max_iter=max_iter, seed=seed)
    return RatingModel(als, mean, bias)


def _rated(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest ratings with dense user ids, and the id table; all checkpointed, as several steps read them."""
    shared_root(ratings.sparkSession)
    latest = latest_ratings(ratings).checkpoint()
    users = dense_ids(latest, "user_id", "user").checkpoint()
    data = with_user_ids(latest, users).select("user", F.col("reward_id").alias("item"),
                                               F.col("rating").cast("double").alias("rating"), "rated_at")
    return data.checkpoint(), users


def recommend_from_ratings(ratings: DataFrame, k: int = 10, **params) -> DataFrame:
    """``user_id, reward_id, rank, score``: top k unrated rewards per rating user from explicit ratings.

    The score is the predicted rating.  The user bias is the same for all of
    a user's candidates, so ranking by the ALS part alone is exact.
    """
    data, users = _rated(ratings)
    model = fit_rating_model(data, **params)
    recs = top_unseen(model.als, data.select("user", "item"), k)
    scored = (recs.join(model.user_bias, "user")
              .withColumn("score", F.col("score") + F.lit(model.mean) + F.col("bias")))
    return (scored.join(broadcast_if_small(users), "user")
            .select("user_id", F.col("item").alias("reward_id"), "rank", "score"))


def recommend_from_strengths(strengths: DataFrame, k: int = 10, **als_params) -> DataFrame:
    """Top k unseen rewards per user from implicit ``user_id, reward_id, strength`` (strength > 0)."""
    shared_root(strengths.sparkSession)
    strengths = strengths.checkpoint()  # several steps read them, and they may come from a long log
    users = dense_ids(strengths, "user_id", "user").checkpoint()
    data = with_user_ids(strengths, users).select("user", F.col("reward_id").alias("item"),
                                                  F.col("strength").cast("float").alias("strength")).checkpoint()
    model = fit_als(data, "strength", implicit=True, **als_params)
    recs = top_unseen(model, data.select("user", "item"), k)
    return (recs.join(broadcast_if_small(users), "user")
            .select("user_id", F.col("item").alias("reward_id"), "rank", "score"))


def holdout_error(ratings: DataFrame, cutoff, **params) -> DataFrame:
    """``n_test, baseline_rmse, rmse`` of the rating model fit on ratings before ``cutoff``.

    Only later pairs whose user and reward both occur in training are
    scored.  The baseline predicts the mean training rating.
    """
    data, _ = _rated(ratings)
    train = data.where(F.col("rated_at") < F.lit(cutoff))
    test = (data.where(F.col("rated_at") >= F.lit(cutoff))
            .join(train.select("user").distinct(), "user", "left_semi")
            .join(train.select("item").distinct(), "item", "left_semi"))
    model = fit_rating_model(train, **params)
    scored = model.predict(test)
    err = scored.select((F.col("prediction") - F.col("rating")).alias("e"),
                        (F.lit(model.mean) - F.col("rating")).alias("b"))
    return err.agg(F.count(F.lit(1)).alias("n_test"),
                   F.sqrt(F.avg(F.col("b") * F.col("b"))).alias("baseline_rmse"),
                   F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))


def rmse(predicted: DataFrame) -> float:
    """Root mean squared difference of ``prediction`` and ``rating``."""
    error = F.col("prediction") - F.col("rating")
    return predicted.agg(F.sqrt(F.avg(error * error))).first()[0]


def latest_by_month(rated: DataFrame) -> DataFrame:
    """``user, item, month, rating, until``: the latest rating of each pair in every month that has one.

    ``until`` is the pair's next month with a rating, or NULL.  Up to that
    month's start the row is the pair's latest rating of all.
    """
    latest = (rated.groupBy("user", "item", F.trunc("rated_at", "month").alias("month"))
              .agg(F.max(F.struct("rated_at", "rating")).alias("_v")))
    return latest.select("user", "item", "month", F.col("_v.rating").cast("double").alias("rating"),
                         F.lead("month").over(Window.partitionBy("user", "item").orderBy("month")).alias("until"))


def retrain_monthly(ratings: DataFrame, store: str, **params) -> DataFrame:
    """Refit the rating model every UTC month and publish it when it predicts that month no worse.

    Each month with ratings, except the first, tests a candidate fit to all
    earlier ratings against the model published last, which is read back from
    ``store`` (a new folder; every published model stays there under its
    month).  Returns ``month, n_train, n_test, baseline_rmse, candidate_rmse,
    current_rmse, published``.  Ratings without a user, reward, rating or time
    are left out.
    """
    spark = ratings.sparkSession
    shared_root(spark)
    rated = ratings.dropna(subset=["user_id", "reward_id", "rating", "rated_at"])
    users = dense_ids(rated, "user_id", "user").checkpoint()
    pairs = latest_by_month(rated.join(users, "user_id").withColumnRenamed("reward_id", "item")).checkpoint()

    # One step per calendar month; each works on the cluster.
    months = [r["month"] for r in pairs.select("month").distinct().orderBy("month").collect()]
    runs, current = [], None
    for month in months[1:]:
        known = (F.col("month") < F.lit(month)) & (F.col("until").isNull() | (F.col("until") >= F.lit(month)))
        train, test = (pairs.where(rows).select("user", "item", "rating") for rows in (known, F.col("month") == F.lit(month)))
        candidate = fit_rating_model(train, **params)
        candidate_rmse = rmse(candidate.predict_all(test))
        current_rmse = rmse(RatingModel.load(spark, current).predict_all(test)) if current else None
        published = current_rmse is None or candidate_rmse <= current_rmse
        if published:
            current = f"{store}/{month:%Y-%m}"
            candidate.save(current)
        baseline = rmse(test.withColumn("prediction", F.lit(candidate.mean)))
        runs.append((month, train.count(), test.count(), baseline, candidate_rmse, current_rmse, published))
    return spark.createDataFrame(
        runs, "month date, n_train long, n_test long, baseline_rmse double, candidate_rmse double, "
              "current_rmse double, published boolean")
