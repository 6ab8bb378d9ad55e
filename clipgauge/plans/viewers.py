"""Viewer activity analysis.

Neither table has a primary key. A renamed account has one row per name, and actions are redelivered as exact
duplicates. The two activity joins keep these duplicates; everything else counts each action once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    last,
    lit,
    struct,
)

from clipgauge.functions.parsing import is_non_empty
from clipgauge.functions.periods import week_start
from clipgauge.operators.ranking import rank_within
from clipgauge.operators.sequences import LIKE, WATCH, find_watch_transitions
from clipgauge.operators.skew import find_hot_keys, salted_join
from clipgauge.plans.categories import with_catalogue_name
from clipgauge.plans.readings import load_audience, load_readings
from clipgauge.plans.videos import compute_daily_peaks, get_primary_categories
from clipgauge.sources.tables import load_table


def deduplicate_actions(actions: DataFrame, *columns: str) -> DataFrame:
    """Select ``action_id`` and the given columns, dropping duplicate rows."""
    return actions.select("action_id", *columns).distinct()


def get_viewer_names(viewers: DataFrame) -> DataFrame:
    """Return one row per account, with its lexicographically smallest name."""
    return (
        viewers.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(F.min("user_name").alias("user_name"))
    )


def inner_join_viewer_activity(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """Inner join viewers to actions on ``user_id``. Null ids never match."""
    signed_in_actions = actions.select("user_id", "action_type", "action_date").dropna(
        subset="user_id"
    )
    joined = salted_join(
        signed_in_actions, viewers.select("user_id", "user_name"), "user_id"
    )
    return joined.select("user_id", "user_name", "action_type", "action_date")


def left_join_viewer_activity(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """Left join viewers to actions. ``has_action`` distinguishes unmatched viewers from actions with null fields.

    A left join cannot salt a hot key on its right side, so inactive viewers come from a separate anti join.
    """
    active_user_ids = actions.select("user_id").distinct()
    inactive_viewers = salted_join(
        viewers.select("user_id", "user_name"), active_user_ids, "user_id", "left_anti"
    )
    return (
        inner_join_viewer_activity(viewers, actions)
        .withColumn("has_action", lit(True))
        .unionByName(
            inactive_viewers.withColumn("has_action", lit(False)),
            allowMissingColumns=True,
        )
        .select("user_id", "user_name", "has_action", "action_type", "action_date")
    )


def summarise_viewer_activity(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute activity counts and first and last action times per registered account. Counts default to 0."""
    count_exprs = {
        "num_actions": count("*"),
        "num_watches": count_if(col("action_type") == WATCH),
        "num_likes": count_if(col("action_type") == LIKE),
        "num_videos": count_distinct("video_id"),
    }
    activity = (
        deduplicate_actions(actions, "user_id", "action_type", "video_id", "acted_at")
        .groupBy("user_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("acted_at").alias("first_at"),
            F.max("acted_at").alias("last_at"),
        )
    )
    return (
        get_viewer_names(viewers)
        .join(activity, "user_id", "left")
        .fillna(0, list(count_exprs))
    )


def compute_viewer_category_affinity(
    actions: DataFrame, readings: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute each viewer's share of watches per category. Videos with no known category use category 0."""
    watches = actions.filter(col("action_type") == WATCH).dropna(subset="user_id")
    categorised_watches = salted_join(
        deduplicate_actions(watches, "user_id", "video_id"),
        get_primary_categories(readings),
        "video_id",
        "left",
        find_hot_keys(watches, "video_id"),
    )
    watch_share = col("num_watches") / F.sum("num_watches").over(
        Window.partitionBy("user_id")
    )
    affinity = (
        categorised_watches.fillna({"category_id": 0})
        .groupBy("user_id", "category_id")
        .agg(count("*").alias("num_watches"))
        .withColumn("watch_share", watch_share)
    )
    enriched = with_catalogue_name(affinity, catalogue)
    return enriched.select(
        "user_id", "category_id", "catalogue_name", "num_watches", "watch_share"
    )


def join_action_stats_asof(actions: DataFrame, audience: DataFrame) -> DataFrame:
    """As-of join each action to its video's latest statistics on or before the action date.

    Statistics are forward-filled per video at daily grain, so window size does not grow with a video's
    popularity. Actions are then matched with an equi-join on video and day.
    """
    actions = actions.withColumn("day", col("acted_at").cast("date"))
    join_keys = ["video_id", "day"]
    daily_stats = compute_daily_peaks(audience).select(
        "video_id",
        col("stats_day").alias("day"),
        struct("stats_day", "views", "engagement").alias("stats"),
    )
    action_days = actions.select(*join_keys).dropna().distinct()
    latest_stats = last("stats", ignorenulls=True).over(
        Window.partitionBy("video_id").orderBy("day", col("stats").isNull())
    )
    asof_stats = (
        daily_stats.unionByName(action_days, allowMissingColumns=True)
        .withColumn("latest", latest_stats)
        .filter(col("stats").isNull())
        .select(*join_keys, "latest.*")
    )
    distinct_actions = deduplicate_actions(actions, *join_keys, "acted_at")
    joined = salted_join(
        distinct_actions,
        asof_stats,
        join_keys,
        "left",
        find_hot_keys(actions, join_keys),
    )
    return joined.select(
        "action_id", "video_id", "acted_at", "stats_day", "views", "engagement"
    )


def compute_viewer_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping viewers by the week of their first action."""
    active_weeks = (
        actions.select("user_id", week_start(col("acted_at")).alias("week"))
        .dropna()
        .distinct()
    )
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def build_video_funnel(actions: DataFrame) -> DataFrame:
    """Count the accounts that watched each video and how many of those also liked, commented or shared.

    Counts are of distinct users, not actions, so one very active account cannot inflate a video's engagement.
    """
    reactions = {"likers": LIKE, "commenters": "comment", "sharers": "share"}
    steps = {"watchers": WATCH, **reactions}
    watchers = (
        actions.filter(col("user_id").isNotNull() & is_non_empty("video_id"))
        .groupBy("video_id", "user_id")
        .agg(
            *(
                bool_or(col("action_type") == action_type).alias(step)
                for step, action_type in steps.items()
            )
        )
        .filter("watchers")
    )
    return watchers.groupBy("video_id").agg(
        *(count_if(step).alias(step) for step in steps),
        (count_if(greatest(*reactions)) / count("*")).alias("reaction_rate"),
    )


def count_watch_transitions(actions: DataFrame) -> DataFrame:
    """Count transitions from each video to the next one watched within 30 minutes, ranked by frequency."""
    required_columns = ["user_id", "video_id", "acted_at"]
    watches = deduplicate_actions(
        actions.filter(col("action_type") == WATCH).dropna(subset=required_columns),
        *required_columns,
    )
    transitions = (
        find_watch_transitions(watches)
        .groupBy("video_id", "next_video_id")
        .agg(count("*").alias("num_moves"))
    )
    return rank_within(
        transitions,
        ["video_id"],
        [desc("num_moves"), "next_video_id"],
        total="num_moves",
    ).select(
        "video_id",
        col("place").cast("int"),
        "next_video_id",
        "num_moves",
        (col("num_moves") / col("group_total")).alias("move_share"),
    )


def _load_viewers_and_actions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "viewers"), load_table(
        spark, data_dir, "viewer_actions"
    )


def run_viewer_activity_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join viewer names to their actions."""
    return inner_join_viewer_activity(*_load_viewers_and_actions(spark, data_dir))


def run_viewer_activity_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all viewers with their actions, including viewers who have none."""
    return left_join_viewer_activity(*_load_viewers_and_actions(spark, data_dir))


def run_viewer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each registered viewer's activity."""
    return summarise_viewer_activity(*_load_viewers_and_actions(spark, data_dir))


def run_viewer_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each viewer's share of watches per category."""
    actions = load_table(spark, data_dir, "viewer_actions")
    catalogue = load_table(spark, data_dir, "video_categories")
    return compute_viewer_category_affinity(
        actions, load_readings(spark, data_dir), catalogue
    )


def run_action_stats_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each action to its video's statistics as of the action date."""
    return join_action_stats_asof(
        load_table(spark, data_dir, "viewer_actions"), load_audience(spark, data_dir)
    )


def run_viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly viewer retention by first-action cohort."""
    return compute_viewer_retention(load_table(spark, data_dir, "viewer_actions"))


def run_video_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each video's watchers also like, comment on or share it."""
    return build_video_funnel(load_table(spark, data_dir, "viewer_actions"))


def run_watch_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the videos that viewers watch next after each video."""
    return count_watch_transitions(load_table(spark, data_dir, "viewer_actions"))
