"""Journeys of users towards a reward: which campaigns lead to redemptions, which requests to an issue.

Both jobs put a user's or session's events in order.  Events are ordered within slices of
time, and a table with one row per slice links the slices, so a busy account is spread over
tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.context import shared_root
from rewardlens.functions.numbers import floor_div
from rewardlens.functions.times import MICROS_PER_DAY
from rewardlens.operators.sessions import bucket_sessions, clean_requests, in_gap_buckets, with_route_ids

#: Where a journey begins and how it ends; campaign ids are of type INT, so none is below these.
START, REDEEMED, ENDED = -(1 << 40), -(1 << 40) + 1, -(1 << 40) + 2
#: Stands for a reward issue in a session's text; the letters of steps follow it.
ISSUE = "!"


def journey_steps(views: DataFrame, redemptions: DataFrame) -> DataFrame:
    """``user_id, journey, campaign_id, before, after`` of every view on a user's journeys.

    ``views`` (``user_id, campaign_id, at``) and ``redemptions`` (``user_id, at``) are put in
    order of time, redemptions first on a tie, then campaign ids.  A redemption ends a journey.
    ``before`` is the campaign viewed before or START; ``after`` the next one, REDEEMED or ENDED.
    """
    events = views.select("user_id", "at", F.lit(1).alias("kind"), F.col("campaign_id").cast("long").alias("event")).distinct().unionByName(
        redemptions.select("user_id", "at", F.lit(0).alias("kind"), F.lit(REDEEMED).alias("event")))
    events = events.withColumn("day", floor_div(F.unix_micros("at"), MICROS_PER_DAY)).checkpoint()
    order = F.struct("at", "kind", "event")
    days = events.groupBy("user_id", "day").agg(
        F.min(order)["event"].alias("first"), F.max(order)["event"].alias("last"), F.count_if(F.col("kind") == 0).alias("redemptions"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.select(
        "user_id", "day", F.lag("last").over(by_day).alias("day_before"), F.lead("first").over(by_day).alias("day_after"),
        (F.sum("redemptions").over(by_day) - F.col("redemptions")).alias("earlier"))
    in_day = Window.partitionBy("user_id", "day").orderBy("at", "kind", "event")
    steps = events.select(
        "user_id", "day", "event", F.lag("event").over(in_day).alias("before"), F.lead("event").over(in_day).alias("after"),
        F.count_if(F.col("kind") == 0).over(in_day).alias("ended")).where(F.col("event") != REDEEMED)
    before = F.coalesce("before", "day_before", F.lit(REDEEMED))
    return steps.join(days, ["user_id", "day"]).select(
        "user_id", (F.col("earlier") + F.col("ended")).alias("journey"), F.col("event").alias("campaign_id"),
        F.when(before == REDEEMED, START).otherwise(before).alias("before"),
        F.coalesce("after", "day_after", F.lit(ENDED)).alias("after"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """``campaign_id, removal_effect`` from the counts ``n`` of steps ``before -> after``.

    A walk that follows the shares of next steps is lost with a campaign if it reaches the
    campaign and would have redeemed from there.  With the expected visits ``V`` between
    campaigns, the walk reaches one with the chance ``V[start, c] / V[c, c]``.
    """
    campaigns = np.unique(steps["after"][steps["after"] > ENDED])
    size = len(campaigns)
    shares = np.zeros((size + 1, size))
    redeem = np.zeros(size)
    row = np.where(steps["before"] == START, size, np.searchsorted(campaigns, steps["before"]))
    share = (steps["n"] / np.bincount(row, steps["n"], size + 1)[row]).to_numpy()
    viewed, redeemed = (steps["after"] > ENDED).to_numpy(), (steps["after"] == REDEEMED).to_numpy()
    shares[row[viewed], np.searchsorted(campaigns, steps["after"][viewed])] = share[viewed]
    redeem[row[redeemed]] = share[redeemed]
    visits = np.linalg.inv(np.eye(size) - shares[:size])
    chance = visits @ redeem
    total = shares[size] @ chance
    if not total > 0:
        return pd.DataFrame({"campaign_id": [], "removal_effect": []}).astype({"campaign_id": "int64"})
    reached = (shares[size] @ visits) / visits.diagonal()
    return pd.DataFrame({"campaign_id": campaigns, "removal_effect": reached * chance / total})


def campaign_credit(views: DataFrame, redemptions: DataFrame) -> DataFrame:
    """``campaign_id, journeys, removal_effect, credit`` of every viewed campaign.

    The log is reduced to counts of steps between campaigns.  One task solves the walk from
    them, with a matrix of campaigns by campaigns: 10,000 campaigns take about 2 GB there.
    """
    shared_root(views.sparkSession)
    steps = journey_steps(views, redemptions).checkpoint()
    journeys = steps.select("user_id", "journey", "campaign_id").distinct().groupBy("campaign_id").agg(F.count("*").alias("journeys"))
    # Every view is the next step of one before it; the last one of a journey also ends it.
    moves = steps.groupBy("before", F.col("campaign_id").alias("after")).agg(F.count("*").alias("n")).unionByName(
        steps.where(F.col("after") <= ENDED).groupBy(F.col("campaign_id").alias("before"), "after").agg(F.count("*").alias("n")))

    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = list(parts)
        if sum(map(len, counts)):
            yield removal_effects(pd.concat(counts, ignore_index=True))

    effects = moves.coalesce(1).mapInPandas(solve, "campaign_id long, removal_effect double").checkpoint()
    total = effects.agg(F.sum("removal_effect")).first()[0]
    won = steps.where(F.col("after") == REDEEMED).count()
    return journeys.join(effects, "campaign_id").select(
        F.col("campaign_id").cast("int").alias("campaign_id"), "journeys", "removal_effect",
        (F.col("removal_effect") / F.lit(total) * won).alias("credit"))


def request_step(method: str = "http_method", path: str = "http_path") -> Column:
    """A request's method and the first part of its path, such as ``GET /campaigns``; NULL without either."""
    return F.concat(F.col(method), F.lit(" "), F.regexp_extract(path, "^[^/?]*(?:/[^/?]*)?", 0))


def step_letter(n: int) -> str:
    """The character that stands for step ``n`` in a session's text; surrogates are not characters."""
    code = ord(ISSUE) + 1 + n
    return chr(code if code < 0xD800 else code + 0x800)


def session_texts(log: DataFrame, min_percent: float) -> tuple[DataFrame, dict[str, str], int]:
    """Sessions as texts of one letter a step, each step's letter, and the least number of sessions that is often.

    The texts (``rest, sessions, sessions_issued``) end before the first issue; equal ones are
    one row.  Steps with too few requests to be in that many sessions have no letter.
    """
    requests = in_gap_buckets(with_route_ids(clean_requests(log.withColumn("at", F.col("timestamp"))))).select(
        "user_id", "bucket", "timestamp", "at", "http_method", "http_path", request_step().alias("step"),
        F.col("reward_id").isNotNull().alias("issue"))
    buckets = bucket_sessions(requests, F.bool_or("issue").alias("issued")).checkpoint()
    issued = buckets.where("issued").select("user_id", "session_id").distinct().count()
    least = max(1, math.ceil(issued * min_percent / 100))
    # Each such step has a hundredth as many requests as there are sessions with an issue, so there are few.
    steps = requests.where("step IS NOT NULL AND NOT issue").groupBy("step").count().where(F.col("count") >= least)
    letters = {row["step"]: step_letter(n) for n, row in enumerate(steps.orderBy(F.desc("count"), "step").collect())}

    known = log.sparkSession.createDataFrame(list(letters.items()), "step string, letter string")
    marked = requests.join(F.broadcast(known), "step", "left").withColumn("letter", F.when(F.col("issue"), ISSUE).otherwise(F.col("letter")))
    # A set, as equal requests count once.
    in_order = F.sort_array(F.collect_set(F.struct("at", "http_method", "http_path", "letter")))["letter"]
    texts = marked.where("letter IS NOT NULL").groupBy("user_id", "bucket").agg(F.array_join(in_order, "").alias("text"))
    whole = F.array_join(F.sort_array(F.collect_list(F.struct("bucket", "text")))["text"], "")
    sessions = texts.join(buckets.drop("issued"), ["user_id", "bucket"]).groupBy("user_id", "session_id").agg(whole.alias("text"))
    return sessions.groupBy(F.substring_index("text", ISSUE, 1).alias("rest")).agg(
        F.count("*").alias("sessions"), F.count_if(F.contains("text", F.lit(ISSUE))).alias("sessions_issued")), letters, least


def paths_to_reward(log: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """``steps, sessions, sessions_issued, issue_rate`` of the sequences that often precede a reward issue.

    Sequences grow by one step at a time.  Of each session that contains a sequence only what
    comes after its earliest occurrence is kept, and sessions that go on alike are counted
    together.  A session is a text with one letter for each step, so even one of millions of
    requests takes a few megabytes.
    """
    shared_root(log.sparkSession)
    found, letters, least = session_texts(log, min_percent)
    counts = [F.sum(name).alias(name) for name in ("sessions", "sessions_issued")]
    found, frequent = found.withColumn("steps", F.lit("")), None
    while True:
        grown = found.withColumn("step", F.explode(F.array_distinct(F.split("rest", "")))).where("step != ''").select(
            F.concat("steps", "step").alias("steps"), F.expr("substring(rest, instr(rest, step) + 1)").alias("rest"),
            "sessions", "sessions_issued").groupBy("steps", "rest").agg(*counts).checkpoint()
        often = grown.groupBy("steps").agg(*counts).where(F.col("sessions_issued") >= least).checkpoint()
        frequent = often if frequent is None else frequent.unionByName(often)
        if often.isEmpty():
            break
        found = grown.join(often.select("steps"), "steps", "left_semi")
    names = F.map_from_arrays(*[F.array(*map(F.lit, side)).cast("array<string>") for side in (letters.values(), letters)])
    return frequent.select(
        F.array_join(F.transform(F.split("steps", ""), lambda letter: names[letter]), " > ").alias("steps"), "sessions", "sessions_issued",
        (F.col("sessions_issued") / F.col("sessions")).alias("issue_rate"))
