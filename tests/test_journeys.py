"""Campaign credit and paths to a reward against brute force over small made-up logs."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import groupby

import numpy as np
import pytest

from rewardlens.operators import journeys

START = dt.datetime(2024, 1, 1)


def brute_credit(views, redemptions):
    """Walks of every user, and the chance to redeem with each campaign taken away."""
    events = sorted({(u, at, 1, c) for u, c, at in views} | {(u, at, 0, -1) for u, at in redemptions})
    walks = []
    for _, own in groupby(events, key=lambda e: e[0]):
        walk = []
        for *_, kind, campaign in own:
            if kind:
                walk.append(campaign)
            elif walk:
                walks.append((walk, True))
                walk = []
        if walk:
            walks.append((walk, False))
    names = sorted({c for walk, _ in walks for c in walk})
    counts = np.zeros((len(names) + 1, len(names) + 2))
    for walk, won in walks:
        places = [len(names)] + [names.index(c) for c in walk] + [len(names) + (not won)]
        for a, b in zip(places, places[1:]):
            counts[a, b] += 1
    shares = counts / counts.sum(1, keepdims=True)

    def chance(without=None):
        value = np.zeros(len(names) + 1)
        for _ in range(3000):
            value = shares[:, :-2] @ value[:-1] + shares[:, -2]
            if without is not None:
                value[without] = 0
        return value[-1]

    whole = chance()
    lost = np.array([1 - chance(k) / whole for k in range(len(names))])
    won = sum(won for _, won in walks)
    return {c: (sum(c in walk for walk, _ in walks), pytest.approx(x, abs=1e-9), pytest.approx(x / lost.sum() * won, abs=1e-7))
            for c, x in zip(names, lost)}


def at(draw, span):
    return START + dt.timedelta(seconds=draw.randrange(span))


@pytest.mark.parametrize("seed,span", [(1, 40), (2, 900_000), (3, 900_000)])
def test_credit(spark, seed, span):
    draw = random.Random(seed)
    views = [(draw.choice("abcd"), draw.randrange(6), at(draw, span)) for _ in range(120)]
    redemptions = [(draw.choice("abce"), at(draw, span)) for _ in range(25)]
    found = journeys.campaign_credit(spark.createDataFrame(views + views[:30], "user_id string, campaign_id int, at timestamp"),
                                     spark.createDataFrame(redemptions, "user_id string, at timestamp")).collect()
    assert {r.campaign_id: (r.journeys, r.removal_effect, r.credit) for r in found} == brute_credit(views, redemptions)


def test_no_redemption_gives_no_credit(spark):
    views = spark.createDataFrame([("a", 1, START)], "user_id string, campaign_id int, at timestamp")
    none = spark.createDataFrame([], "user_id string, at timestamp")
    assert journeys.campaign_credit(views, none).collect() == []
    assert journeys.campaign_credit(views.limit(0), none).collect() == []


def step_of(method, path):
    if method is None or path is None:
        return None
    path = path.split("?")[0]
    return f"{method} {'/'.join(path.split('/')[:2])}"


def brute_paths(rows, percent):
    sessions = []
    for user, own in groupby(sorted({r for r in rows if r[0] and r[1]}, key=lambda r: (r[0], r[1], r[2] or "", r[3] or "")), key=lambda r: r[0]):
        last = None
        for _, when, method, path in own:
            whole = when.replace(microsecond=0)
            if last is None or (whole - last).total_seconds() > 300:
                sessions.append([[], False])
            last = whole
            if method == "POST" and (path or "").startswith("/rewards/"):
                sessions[-1][1] = True
            if not sessions[-1][1] and step_of(method, path):
                sessions[-1][0].append(step_of(method, path))
    issued = sum(won for _, won in sessions)
    names = sorted({s for steps, _ in sessions for s in steps})

    def contains(steps, pattern):
        rest = iter(steps)
        return all(step in rest for step in pattern)

    found, level = {}, [()]
    while level:
        grown = [p + (s,) for p in level for s in names]
        level = []
        for pattern in grown:
            own = [won for steps, won in sessions if contains(steps, pattern)]
            if sum(own) and 100 * sum(own) >= percent * issued:
                found[" > ".join(pattern)] = (len(own), sum(own), sum(own) / len(own))
                level.append(pattern)
    return found


@pytest.mark.parametrize("seed,percent", [(1, 5), (2, 30), (3, 101)])
def test_paths(spark, seed, percent):
    draw = random.Random(seed)
    requests = [("GET", "/campaigns/1"), ("GET", "/campaigns/2?x=/y"), ("GET", "/"), ("GET", "/help?q=a/b"), ("POST", "/rewards/3"),
                ("POST", "/campaigns"), ("GET", "plain/a/b"), (None, "/x"), ("GET", None)]
    rows = [(draw.choice(["a", "b", "c", "d", None]), START + dt.timedelta(milliseconds=draw.randrange(40_000_000)),
             *draw.choice(requests)) for _ in range(400)]
    log = spark.createDataFrame(rows + rows[:50], "user_id string, timestamp timestamp, http_method string, http_path string")
    found = {r.steps: (r.sessions, r.sessions_issued, r.issue_rate) for r in journeys.paths_to_reward(log, percent).collect()}
    assert found == brute_paths(rows, percent)


def test_sessions_that_go_alike_are_one_row(spark):
    # Made-up requests: 40 users do the same before an issue, 5 of them also without one a day later.
    steps = [("GET", "/campaigns/1"), ("GET", "/help"), ("GET", "/campaigns/2"), ("POST", "/rewards/3"), ("GET", "/later")]
    rows = [(f"u{user}", START + dt.timedelta(days=day, minutes=4 * n), *step)
            for user in range(40) for day in range(2 if user < 5 else 1) for n, step in enumerate(steps[:3 if day else 5])]
    log = spark.createDataFrame(rows, "user_id string, timestamp timestamp, http_method string, http_path string")
    texts, letters, least = journeys.session_texts(log, 10)
    view, ask = letters["GET /campaigns"], letters["GET /help"]
    assert [tuple(row) for row in texts.collect()] == [(view + ask + view, 45, 40)]
    assert least == 4


def test_every_step_has_its_own_letter():
    letters = {journeys.step_letter(n) for n in range(60_000)}
    assert len(letters) == 60_000 and journeys.ISSUE not in letters
    assert "".join(letters).encode()


def test_forecast_beats_last_week(spark, data_root):
    from rewardlens.plans import transactions
    rows = transactions.weekly_redemption_forecast(spark, os.path.join(data_root, "sf0.1")).toPandas()
    counts = transactions.weekly_reward_performance(spark, os.path.join(data_root, "sf0.1")).toPandas()
    known = {(r.reward_name, r.week_start): r.reward_redeemed_count for r in counts.itertuples()}
    assert rows.groupby("reward_name").size().eq(9).all() and rows["reward_name"].nunique() == counts["reward_name"].nunique()
    assert (rows["lower"] >= 0).all() and (rows["lower"] <= rows["forecast"]).all() and (rows["forecast"] <= rows["upper"]).all()
    past = rows[rows["actual"].notna()]
    assert all(known.get((r.reward_name, r.week_start), 0) == r.actual for r in past.itertuples())
    last = np.array([known.get((r.reward_name, r.week_start - dt.timedelta(days=7)), 0) for r in past.itertuples()])
    assert (past["forecast"] - past["actual"]).abs().mean() < 0.95 * np.abs(last - past["actual"]).mean()
    large = past[past["forecast"] >= 20]
    inside = large["actual"].between(large["lower"], large["upper"])
    assert len(large) > 50 and 0.65 <= inside.mean() <= 0.92
