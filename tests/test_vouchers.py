"""As-of lookups, paired rewards of a busy user, user segments and monthly retraining."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rewardlens.operators import attribution, recommend
from rewardlens.operators.latest import with_latest_event
from rewardlens.plans import models

START = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("bucket_seconds", [7, 86_400])
def test_latest_event_equals_brute_force(spark, strict, bucket_seconds):
    draw = random.Random(5)

    def rows(n, **extra):
        return [dict(key=draw.choice(["a", "b", None]), at=START + dt.timedelta(seconds=draw.randrange(60)), **extra)
                for _ in range(n)]

    moments = [r | {"n": n} for n, r in enumerate(rows(60))]
    events = rows(25)
    found = with_latest_event(spark.createDataFrame(moments, "key string, at timestamp, n int"),
                              spark.createDataFrame(events, "key string, at timestamp"),
                              ["key"], "at", "latest", strict, bucket_seconds).collect()
    assert len(found) == len(moments)
    for row in found:
        before = [e["at"] for e in events if e["key"] == row["key"] and row["key"] is not None
                  and (e["at"] < row["at"] or not strict and e["at"] == row["at"])]
        if row["key"] is not None:
            assert row["latest"] == max(before, default=None)


def test_retraining_publishes_only_models_that_are_no_worse(spark, sf0001):
    runs = models.retrain_rating_model(spark, sf0001).orderBy("month").collect()
    assert runs[0]["current_rmse"] is None and runs[0]["published"]
    for run in runs[1:]:
        assert run["published"] == (run["candidate_rmse"] <= run["current_rmse"])


def test_saved_model_predicts_as_before_and_gives_strangers_the_mean(spark, tmp_path):
    ratings = spark.createDataFrame(
        [(u, i, float(1 + (u + i) % 5)) for u in range(12) for i in range(8) if (u * i) % 3], "user int, item int, rating double")
    model = recommend.fit_rating_model(ratings)
    model.save(f"{tmp_path}/model")
    pairs = spark.createDataFrame([(1, 1), (5, 2), (99, 1), (1, 99)], "user int, item int")
    before, after = ({(r["user"], r["item"]): r["prediction"] for r in m.predict_all(pairs).collect()}
                     for m in (model, recommend.RatingModel.load(spark, f"{tmp_path}/model")))
    assert before == pytest.approx(after)
    assert before[99, 1] == before[1, 99] == pytest.approx(model.mean)


@pytest.mark.parametrize("paired", [0, 2, 64])
def test_sessions_offered_count_once_without_a_row_per_offer(spark, paired):
    draw = random.Random(8)
    views = {(f"u{draw.randrange(9)}", draw.randrange(4), draw.randrange(7)) for _ in range(90)}
    links = {(draw.randrange(9), draw.randrange(12)) for _ in range(40)}
    found = attribution.sessions_offered(
        spark.createDataFrame(sorted(views), "user_id string, session_id int, campaign int"),
        spark.createDataFrame(sorted(links), "campaign_id int, reward_id int"), paired).collect()
    sessions = {(reward, user, session) for user, session, viewed in views for campaign, reward in links if viewed == campaign}
    assert {r["reward_id"]: r["sessions_viewed"] for r in found} == Counter(reward for reward, _, _ in sessions)


def test_popular_campaign_makes_no_row_per_session_and_reward(spark):
    # 20,000 sessions of a campaign with 20,000 rewards would give 400,000,000 rows.
    sessions = spark.range(20_000).select(F.lit("u").alias("user_id"), F.col("id").cast("int").alias("session_id"))
    views = sessions.withColumn("campaign", F.lit(1)).unionByName(sessions.where("session_id < 50").withColumn("campaign", F.lit(2)))
    links = spark.range(20_000).select(F.lit(1).alias("campaign_id"), F.col("id").cast("int").alias("reward_id")).unionByName(
        spark.createDataFrame([(2, 0), (2, -1)], "campaign_id int, reward_id int"))
    found = {r["reward_id"]: r["sessions_viewed"] for r in attribution.sessions_offered(views, links).collect()}
    assert (len(found), found[0], found[1], found[-1]) == (20_001, 20_000, 20_000, 50)
