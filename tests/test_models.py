"""Recommendation outputs: shape rules on the tables, and held-out accuracy."""

from __future__ import annotations

import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from rewardlens.operators import recommend
from rewardlens.plans import models
from rewardlens.sources import tables


def _check_top_k(recs, seen, candidates, k):
    """Ranks 1..n without gaps, n = min(k, unseen candidates), scores non-increasing, nothing seen."""
    assert recs.join(seen, ["user_id", "reward_id"]).count() == 0
    assert recs.groupBy("user_id", "reward_id").count().where("count > 1").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("top"),
                                           F.min("rank").alias("low"))
    expected = (seen.groupBy("user_id").agg(F.count("*").alias("s"))
                .select("user_id", F.least(F.lit(k), F.lit(candidates) - F.col("s")).alias("want")))
    check = expected.join(per_user, "user_id", "left").where(
        (F.coalesce("n", F.lit(0)) != F.col("want")) | ((F.col("n") > 0) & ((F.col("top") != F.col("n"))
                                                                             | (F.col("low") != 1))))
    assert check.count() == 0
    w = Window.partitionBy("user_id").orderBy("rank")
    rising = recs.withColumn("_prev", F.lag("score").over(w)).where(F.col("score") > F.col("_prev") + 1e-9)
    assert rising.count() == 0


def test_recommend_rewards_shape(spark, sf0001):
    recs = models.recommend_rewards(spark, sf0001, k=10)
    rated = recommend.latest_ratings(tables.ratings(spark, sf0001)).select("user_id", "reward_id")
    candidates = rated.select("reward_id").distinct().count()
    _check_top_k(recs, rated, candidates, 10)


def test_recommend_implicit_shape(spark, sf0001):
    recs = models.recommend_rewards_implicit(spark, sf0001, k=10)
    strengths = models.issue_strengths(tables.http_log(spark, sf0001), tables.rewards(spark, sf0001))
    seen = strengths.select("user_id", "reward_id")
    candidates = seen.select("reward_id").distinct().count()
    _check_top_k(recs, seen, candidates, 10)


def test_holdout_model_beats_the_mean(spark, data_root):
    sf01 = os.path.join(data_root, "sf0.1")
    r = models.rating_model_holdout_error(spark, sf01).first()
    assert r.n_test >= 1000
    assert r.rmse < r.baseline_rmse


def test_dense_ids_are_dense_and_unique(spark):
    values = spark.createDataFrame([(f"u{i % 37}",) for i in range(500)] + [(None,)], "u STRING")
    ids = recommend.dense_ids(values, "u", "i", buckets=8).collect()
    assert sorted(r.i for r in ids) == list(range(37))
    assert len({r.u for r in ids}) == 37


@pytest.mark.parametrize("group_rows", [7, 1000])
def test_top_unseen_equals_brute_force(spark, group_rows):
    made = np.random.default_rng(3)
    users, items = made.normal(size=(40, 3)).astype("f4"), made.normal(size=(600, 3)).astype("f4")
    items[300:] *= 0.01
    seen = {(int(u), int(i)) for u, i in zip(made.integers(0, 40, 900), made.integers(0, 600, 900))}
    seen |= {(u, 5) for u in range(40)} | {(0, i) for i in range(596)}  # user 0 has four left
    factors = [spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(rows)], "id INT, features ARRAY<FLOAT>")
               for rows in (users, items)]
    found = recommend.top_unseen(SimpleNamespace(userFactors=factors[0], itemFactors=factors[1]),
                                 spark.createDataFrame(sorted(seen), "user INT, item INT"), 5, group_rows)
    scores = users @ items.T
    for user, item in seen:
        scores[user, item] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :5]
    want = {(u, n + 1, int(i)) for u, row in enumerate(best) for n, i in enumerate(row) if scores[u, i] > -np.inf}
    assert {(r.user, r["rank"], r.item) for r in found.collect()} == want


def test_scoring_leaves_out_items_too_short_to_matter():
    users = np.ones((3, 2), "f4")
    items = np.vstack([np.full((recommend.PRODUCT_ITEMS, 2), 1.0), np.full((recommend.PRODUCT_ITEMS, 2), 0.1)]).astype("f4")
    lengths = np.linalg.norm(items, axis=1)
    items[recommend.PRODUCT_ITEMS:] = 9.0  # would win if it were scored
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    place, best = recommend.best_items(users, np.linalg.norm(users, axis=1), nothing, items, lengths, 4)
    assert (place < recommend.PRODUCT_ITEMS).all() and np.allclose(best, 2)


def test_users_without_any_score_still_get_their_list(spark):
    users, items = [spark.createDataFrame([(n, [0.0, float(n % 2)]) for n in range(20)], "id INT, features ARRAY<FLOAT>")
                    for _ in range(2)]
    seen = spark.createDataFrame([(n, n) for n in range(20)], "user INT, item INT")
    found = recommend.top_unseen(SimpleNamespace(userFactors=users, itemFactors=items), seen, 12)
    rows = [(r.user, r.item) for r in found.collect()]
    assert len(set(rows)) == len(rows) == 20 * 12
    assert all(user != item for user, item in rows)


def test_user_factors_go_to_few_item_blocks(spark):
    data = spark.createDataFrame([(u, i, 1.0) for u in range(20) for i in range(20)], "user INT, item INT, rating FLOAT")
    model = recommend.fit_als(data, "rating", max_iter=1)
    blocks = [factors.rdd.getNumPartitions() for factors in (model.userFactors, model.itemFactors)]
    assert blocks == [spark.sparkContext.defaultParallelism, 2]


def test_latest_rating_holds_until_the_next_month_that_has_one(spark):
    rated = spark.createDataFrame(
        [(1, 1, 2, "2024-01-05"), (1, 1, 4, "2024-01-05"), (1, 1, 5, "2024-01-02"), (1, 1, 3, "2024-04-01"), (1, 2, 1, "2024-02-29")],
        "user INT, item INT, rating INT, rated_at STRING").withColumn("rated_at", F.to_timestamp("rated_at"))
    found = {(r.item, f"{r.month:%m}", r.rating, r.until and f"{r.until:%m}") for r in recommend.latest_by_month(rated).collect()}
    assert found == {(1, "01", 4.0, "04"), (1, "04", 3.0, None), (2, "02", 1.0, None)}


def test_issue_counts_are_worked_out_once(spark):
    worked = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def user(n):
        worked.add(1)
        return f"u{n % 7}"

    counts = (spark.range(100).select(user("id").alias("user_id"), (F.col("id") % 11).cast("int").alias("reward_id"))
              .groupBy("user_id", "reward_id").agg(F.count("*").alias("strength")))
    recommend.recommend_from_strengths(counts, 3, max_iter=1).collect()
    assert worked.value == 100
