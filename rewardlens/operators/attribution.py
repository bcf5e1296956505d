"""Session attribution: did a campaign the user viewed offer a reward issued in the session?

Plan.  Requests are reduced to one row per ``(user, session, campaign id
text, reward id text)`` with the least and greatest time and a row count
(``routed_sessions``: the log is windowed once and the reduced fragments are
checkpointed).  From that table:

* the session rows: bounds and the sorted distinct id lists;
* the flag: each distinct issued reward is joined to the mapping by reward id (a
  reward sits in few campaigns, so this fans out little), and the offering
  campaigns to the distinct ones viewed in the session (``matched_pairs``).
  Campaign-by-reward pairs without a link are never made, and the work grows in
  proportion to a session's length.

For the ordered reading, a pair counts when the campaign's first view in the
session is strictly earlier than the reward's last issue, which is exactly
"some view precedes some issue".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.context import shared_root
from rewardlens.functions.routes import strict_int
from rewardlens.functions.times import instant
from rewardlens.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from rewardlens.operators.sessions import BUCKET_SECONDS, SESSION_GAP_SECONDS, routed_sessions

SESSION_KEYS = ["user_id", "session_id"]
#: Campaigns of one session, or of one reward, that are still compared pair by pair.
PAIRED_CAMPAIGNS = 64


def distinct_links(mapping: DataFrame) -> DataFrame:
    """Distinct non-NULL (campaign_id, reward_id) links of the mapping."""
    return (mapping.select("campaign_id", "reward_id")
            .where(F.col("campaign_id").isNotNull() & F.col("reward_id").isNotNull())
            .distinct())


def views_and_issues(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Viewed campaign ids and issued reward ids per session, as INT, with first view and last issue."""
    views = (routes.where(F.col("campaign_id").isNotNull())
             .select(*SESSION_KEYS, strict_int("campaign_id").alias("campaign"), "first_time")
             .where(F.col("campaign").isNotNull())
             .groupBy(*SESSION_KEYS, "campaign").agg(F.min("first_time").alias("first_view")))
    issues = (routes.where(F.col("reward_id").isNotNull())
              .select(*SESSION_KEYS, strict_int("reward_id").alias("reward"), "last_time")
              .where(F.col("reward").isNotNull())
              .groupBy(*SESSION_KEYS, "reward").agg(F.max("last_time").alias("last_issue")))
    return views, issues


def matched_pairs(routes: DataFrame, mapping: DataFrame, ordered: bool = False,
                  broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Distinct (user, session, campaign, reward) pairs seen in a session and linked by the mapping."""
    views, issues = views_and_issues(routes)
    links = broadcast_if_small(distinct_links(mapping), broadcast_max_rows)
    offered = issues.join(links, issues["reward"] == links["reward_id"]).select(
        *SESSION_KEYS, F.col("campaign_id").alias("campaign"), "reward", "last_issue")
    pairs = offered.join(views, [*SESSION_KEYS, "campaign"])
    if ordered:
        pairs = pairs.where(F.col("first_view") < F.col("last_issue"))
    return pairs.select(*SESSION_KEYS, "campaign", "reward")


def sessions_offered(views: DataFrame, links: DataFrame, paired: int = PAIRED_CAMPAIGNS) -> DataFrame:
    """``reward_id, sessions_viewed``: sessions that viewed any campaign offering the reward, each once.

    Popular campaigns offer many rewards, so a row per session and offered reward is never
    made.  Views are counted per campaign and summed over the campaigns of a reward; then the
    repeats go, found from pairs of viewed campaigns that share a reward.  Only sessions with
    more than ``paired`` campaigns, and rewards in more than that, are listed one by one.
    """
    shared_root(views.sparkSession)
    degrees = links.groupBy("reward_id").agg(F.count("*").alias("campaigns_offering"))
    links = links.join(degrees, "reward_id").checkpoint()
    rare, common = links.where(F.col("campaigns_offering") <= paired), links.where(F.col("campaigns_offering") > paired)

    # Sessions that viewed the same campaigns are counted together.
    offering = views.join(links.select(F.col("campaign_id").alias("campaign")).distinct(), "campaign", "left_semi")
    sets = (offering.groupBy(*SESSION_KEYS).agg(F.array_sort(F.collect_set("campaign")).alias("campaigns"))
            .groupBy("campaigns").agg(F.count("*").alias("n"))
            .withColumn("viewed", F.monotonically_increasing_id()).checkpoint())
    few, many = sets.where(F.size("campaigns") <= paired), sets.where(F.size("campaigns") > paired)

    once = few.select(F.explode("campaigns").alias("campaign_id"), "n").groupBy("campaign_id").agg(F.sum("n").alias("n"))
    counted = once.join(rare, "campaign_id").select("reward_id", "n")

    shared = rare.select("reward_id", F.col("campaign_id").alias("earlier")).join(
        rare.select("reward_id", F.col("campaign_id").alias("later")), "reward_id").where("earlier < later")
    pairs = few.where(F.size("campaigns") > 1).select(
        "viewed", "n", "campaigns", F.posexplode("campaigns").alias("place", "later")).where("place > 0").select(
        "viewed", "n", "later", F.explode(F.slice("campaigns", F.lit(1), F.col("place"))).alias("earlier"))
    repeats = pairs.join(shared, ["earlier", "later"]).select("viewed", "n", "later", "reward_id").distinct().select(
        "reward_id", (-F.col("n")).alias("n"))

    def listed(some: DataFrame, offers: DataFrame) -> DataFrame:
        viewed = some.select("viewed", "n", F.explode("campaigns").alias("campaign_id"))
        return viewed.join(offers, "campaign_id").select("viewed", "n", "reward_id").distinct().select("reward_id", "n")

    parts = counted.unionByName(repeats).unionByName(listed(few, common)).unionByName(listed(many, links))
    return parts.groupBy("reward_id").agg(F.sum("n").alias("sessions_viewed"))


def attributed_sessions(routes: DataFrame, mapping: DataFrame, ordered: bool = False,
                        broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Distinct (user_id, session_id) whose viewed campaigns offer an issued reward."""
    return matched_pairs(routes, mapping, ordered, broadcast_max_rows).select(*SESSION_KEYS).distinct()


def session_rows(routes: DataFrame) -> DataFrame:
    """Per session: bounds, requests and the sorted distinct id texts."""
    return (routes.groupBy(*SESSION_KEYS)
            .agg(F.min("first_time").alias("session_start"), F.max("last_time").alias("session_end"),
                 F.sum("rows").alias("requests"),
                 F.array_sort(F.collect_set("campaign_id")).alias("campaign_ids"),
                 F.array_sort(F.collect_set("reward_id")).alias("reward_ids")))


def with_attribution(sessions: DataFrame, routes: DataFrame, mapping: DataFrame, ordered: bool = False,
                     broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Adds ``reward_driven_by_campaign_view`` to session rows, from the routes of the same sessions."""
    flagged = attributed_sessions(routes, mapping, ordered, broadcast_max_rows).withColumn("_hit", F.lit(True))
    return sessions.join(flagged, SESSION_KEYS, "left").withColumn(
        "reward_driven_by_campaign_view", F.coalesce("_hit", F.lit(False))).drop("_hit")


def session_report(log: DataFrame, mapping: DataFrame, ordered: bool = False, keep_all: bool = False,
                   start: str | dt.datetime | None = None, end: str | dt.datetime | None = None,
                   gap_seconds: int = SESSION_GAP_SECONDS, split_on_equal: bool = False,
                   bucket_seconds: int | None = BUCKET_SECONDS, broadcast_max_rows: int = BROADCAST_MAX_ROWS,
                   with_session_id: bool = False) -> DataFrame:
    """One row per user session with its campaigns, issued rewards and attribution flag.

    By default only sessions with at least one campaign view and one reward
    issue are kept (``keep_all`` keeps every session, listing '' for a
    missing kind), and the flag ignores order (``ordered`` requires a view
    strictly before the issue).  ``start``/``end`` keep sessions starting in
    that closed UTC range; sessions are formed over the whole log first.
    """
    routes = routed_sessions(log, gap_seconds, split_on_equal, bucket_seconds, merge=False)
    sessions = session_rows(routes)
    if not keep_all:
        sessions = sessions.where((F.size("campaign_ids") > 0) & (F.size("reward_ids") > 0))
    if start is not None:
        sessions = sessions.where(F.col("session_start") >= F.lit(instant(start)))
    if end is not None:
        sessions = sessions.where(F.col("session_start") <= F.lit(instant(end)))
    report = with_attribution(sessions, routes, mapping, ordered, broadcast_max_rows)
    columns = [
        "user_id", "session_start", "session_end",
        F.array_join("campaign_ids", ",").alias("campaigns"),
        F.array_join("reward_ids", ",").alias("rewards_issued"),
        "reward_driven_by_campaign_view",
    ]
    if with_session_id:
        columns.insert(1, "session_id")
    return report.select(*columns)
