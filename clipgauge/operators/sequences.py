"""Order-dependent transformations of user actions. Each splits a user's timeline into time buckets before
sorting, so heavily skewed users are still distributed across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    lag,
    last,
    lead,
    struct,
    when,
)

from clipgauge.functions.periods import minutes_interval, time_bucket
from clipgauge.operators.skew import HotKeys, salted_join

WATCH = "watch"
LIKE = "like"
SESSION_GAP_MINUTES = 30
LIKE_WITHIN_MINUTES = 60


def sessionize(
    actions: DataFrame,
    gap_minutes: int = SESSION_GAP_MINUTES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Group deduplicated, timestamped actions into sessions that end after more than ``gap_minutes`` of inactivity.

    Actions in the same ``gap_minutes`` time bucket always share a session, so session boundaries are computed
    over each user's relatively few buckets and joined back to the actions. ``hot`` optionally supplies
    precomputed ``(user_id, slot)`` hot keys.
    """
    bucketed = actions.withColumn("slot", time_bucket(col("acted_at"), gap_minutes))
    buckets = bucketed.groupBy("user_id", "slot").agg(
        F.min("acted_at").alias("first"), F.max("acted_at").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = col("first") <= lag("last").over(user_window) + minutes_interval(
        gap_minutes
    )
    session_starts = buckets.withColumn(
        "opened_at", when(is_same_session, None).otherwise(col("first"))
    ).select(
        "user_id", "slot", F.max("opened_at").over(user_window).alias("started_at")
    )
    return (
        salted_join(bucketed, session_starts, ["user_id", "slot"], hot=hot)
        .groupBy("user_id", "started_at")
        .agg(
            F.max("acted_at").alias("ended_at"),
            count("*").alias("num_actions"),
            count_if(col("action_type") == WATCH).alias("num_watches"),
            count_distinct("video_id").alias("num_videos"),
        )
    )


def match_watches_to_likes(
    actions: DataFrame, within_minutes: int = LIKE_WITHIN_MINUTES
) -> DataFrame:
    """Match each watch to the user's first like of that video in the next ``within_minutes``, if any.

    Expects deduplicated, timestamped actions. To avoid joining every watch to every like, the nearest like is
    backfilled within each ``within_minutes`` time bucket, starting from the first like of the next bucket.
    """
    keys = ["user_id", "video_id", "slot"]
    bucketed = actions.withColumn("slot", time_bucket(col("acted_at"), within_minutes))
    like = struct(
        col("acted_at").alias("liked_at"), col("action_id").alias("like_id")
    ).alias("like")
    likes = bucketed.filter(col("action_type") == LIKE).select(*keys, like)
    lookahead = (
        likes.groupBy(*keys)
        .agg(F.min("like").alias("like"))
        .withColumn("slot", col("slot") - 1)
    )
    watches = bucketed.filter(col("action_type") == WATCH).select(
        *keys, col("action_id").alias("watch_id"), col("acted_at").alias("watched_at")
    )

    # On timestamp ties, likes sort before watches and by descending id, so last() picks the smallest id.
    backfill_window = (
        Window.partitionBy(*keys)
        .orderBy(
            coalesce("watched_at", "like.liked_at").desc(),
            desc_nulls_last("like.like_id"),
        )
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched_like = when(
        col("next.liked_at") <= col("watched_at") + minutes_interval(within_minutes),
        col("next"),
    )
    return (
        watches.unionByName(likes.union(lookahead), allowMissingColumns=True)
        .withColumn("next", last("like", ignorenulls=True).over(backfill_window))
        .filter(col("watch_id").isNotNull())
        .withColumn("next", matched_like)
        .select(
            "watch_id",
            "user_id",
            "video_id",
            "watched_at",
            "next.like_id",
            "next.liked_at",
        )
    )


def find_watch_transitions(
    watches: DataFrame, within_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return ``(video_id, next_video_id)`` for each user's consecutive watches of different videos.

    Expects deduplicated, timestamped watches. The next watch must occur within ``within_minutes``, so it is either
    in the same time bucket or first in the next. Each bucket's first watch is therefore copied to the previous bucket.
    """
    keys = ["user_id", "slot"]
    bucket = time_bucket(col("acted_at"), within_minutes).alias("slot")
    bucketed = watches.select(
        "user_id", bucket, struct("acted_at", "action_id", "video_id").alias("watch")
    )
    lookahead = (
        bucketed.groupBy(*keys)
        .agg(F.min("watch").alias("watch"))
        .withColumn("slot", col("slot") - 1)
    )
    is_within_gap = col("next.acted_at") <= col("watch.acted_at") + minutes_interval(
        within_minutes
    )
    return (
        bucketed.union(lookahead)
        .withColumn(
            "next", lead("watch").over(Window.partitionBy(*keys).orderBy("watch"))
        )
        .filter(is_within_gap & (col("next.video_id") != col("watch.video_id")))
        .select("watch.video_id", col("next.video_id").alias("next_video_id"))
    )
