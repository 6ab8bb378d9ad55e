"""Each video's current state and history.

Readings are aggregated to one row per video and day before any per-video window is applied. This bounds
each window partition by the number of days, even when an id or placeholder value is heavily skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    lag,
    lead,
    min_by,
    row_number,
    struct,
)

from clipgauge.functions.measures import engagement_rate
from clipgauge.operators.enrichment import (
    filter_valid_stats_day,
    filter_has_video_id,
    filter_non_empty_titles,
    with_stats_day,
)
from clipgauge.operators.ranking import max_row_per_group, rank_within, top_overall
from clipgauge.operators.skew import lookup_join
from clipgauge.plans.readings import load_audience, load_readings
from clipgauge.sources.reuse import checkpoint

# Ordering used to select the latest reading; the columns after the day break ties between same-day readings.
LATEST_READING_COLUMNS = (
    "last_day",
    "views",
    "likes",
    "comment_count",
    "category_id",
    "title",
    "channel_title",
)
CURRENT_COLUMNS = (
    "last_day",
    "title",
    "channel_title",
    "category_id",
    "views",
    "likes",
    "comment_count",
)


def _video_history_window() -> WindowSpec:
    return Window.partitionBy("video_id").orderBy("stats_day")


def get_latest_video_stats(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each video, with its first-seen day and reading count."""
    dated_readings = with_stats_day(filter_has_video_id(readings)).withColumnRenamed(
        "stats_day", "last_day"
    )
    latest = max_row_per_group(
        dated_readings,
        ["video_id"],
        LATEST_READING_COLUMNS,
        F.min("last_day").alias("first_day"),
        count("*").alias("num_records"),
    )
    return latest.select("video_id", "first_day", *CURRENT_COLUMNS, "num_records")


def get_top_distinct_videos(audience: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` distinct videos by engagement, using each video's highest-engagement reading."""
    peak_readings = max_row_per_group(
        filter_has_video_id(audience),
        ["video_id"],
        ["engagement", "views", "title", "channel_title"],
    )
    rate = engagement_rate(col("engagement"), col("views")).alias("engagement_rate")
    video_metrics = peak_readings.select(
        "video_id", "title", "channel_title", "views", "engagement", rate
    )
    return top_overall(video_metrics, [desc("engagement"), "video_id"], k)


def compute_daily_peaks(audience: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute maximum views and maximum engagement per video and day, overall or per ``by`` group."""
    return (
        filter_valid_stats_day(filter_has_video_id(audience))
        .groupBy(*by, "video_id", "stats_day")
        .agg(F.max("views").alias("views"), F.max("engagement").alias("engagement"))
    )


def daily_view_growth(audience: DataFrame) -> DataFrame:
    """Compute view and engagement deltas since each video's previous day with a reading. Deltas can be negative."""
    deltas = {
        "days_since": datediff(
            "stats_day", lag("stats_day").over(_video_history_window())
        ),
        "views_gained": col("views") - lag("views").over(_video_history_window()),
        "engagement_gained": col("engagement")
        - lag("engagement").over(_video_history_window()),
    }
    views_per_day = col("views_gained") / col("days_since")
    return (
        compute_daily_peaks(audience)
        .withColumns(deltas)
        .withColumn("views_per_day", views_per_day)
    )


def find_trending_streaks(readings: DataFrame) -> DataFrame:
    """Find each video's streaks of consecutive days with a reading (gaps and islands).

    A ``streak_no`` above 1 means the video trended again after a gap.
    """
    daily_views = (
        filter_valid_stats_day(filter_has_video_id(readings))
        .groupBy("video_id", "stats_day")
        .agg(F.max("views").alias("views"))
    )
    is_consecutive = datediff(
        "stats_day", lag("stats_day").over(_video_history_window())
    ).eqNullSafe(1)
    return (
        daily_views.withColumn("is_start", ~is_consecutive)
        .withColumn(
            "streak_no", count_if("is_start").over(_video_history_window()).cast("int")
        )
        .groupBy("video_id", "streak_no")
        .agg(
            F.min("stats_day").alias("first_day"),
            F.max("stats_day").alias("last_day"),
            count("*").cast("int").alias("num_days"),
            F.max("views").alias("peak_views"),
        )
    )


def compute_daily_rank_changes(audience: DataFrame, k: int = 100) -> DataFrame:
    """Return each day's top ``k`` videos by engagement with their previous-day rank, even if outside the top ``k``."""
    daily_engagement = compute_daily_peaks(audience).drop("views")
    daily_ranks = rank_within(
        daily_engagement, ["stats_day"], [desc("engagement"), "video_id"]
    ).select("stats_day", col("place").cast("int"), "video_id", "engagement")
    top_videos = checkpoint(daily_ranks.filter(col("place") <= k))

    join_keys = ["stats_day", "video_id"]
    shifted_ranks = daily_ranks.select(
        date_add("stats_day", 1), "video_id", "place"
    ).toDF(*join_keys, "previous_place")
    previous_ranks = lookup_join(
        shifted_ranks, top_videos.select(*join_keys), join_keys, hot={}
    )
    rank_change = col("previous_place") - col("place")
    return top_videos.join(previous_ranks, join_keys, "left").select(
        *daily_ranks.columns, "previous_place", rank_change.alias("places_gained")
    )


def build_title_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 title history per video. Each version is valid until the first day of the next."""
    valid_readings = filter_non_empty_titles(
        filter_valid_stats_day(filter_has_video_id(readings))
    )
    daily_titles = valid_readings.groupBy("video_id", "stats_day").agg(
        F.max("title").alias("title")
    )
    title_changed = ~col("title").eqNullSafe(lag("title").over(_video_history_window()))
    return (
        daily_titles.withColumn("is_new", title_changed)
        .filter("is_new")
        .select(
            "video_id",
            row_number().over(_video_history_window()).alias("version_no"),
            "title",
            col("stats_day").alias("valid_from"),
            lead("stats_day").over(_video_history_window()).alias("valid_to"),
        )
    )


def get_primary_categories(readings: DataFrame) -> DataFrame:
    """Return each video's most frequent category, breaking ties by lowest id. Id 0 (no category) is excluded."""
    category_counts = (
        filter_has_video_id(readings)
        .filter(col("category_id") != 0)
        .groupBy("video_id", "category_id")
        .count()
    )
    sort_key = struct(-col("count"), "category_id")
    return category_counts.groupBy("video_id").agg(
        min_by("category_id", sort_key).alias("category_id")
    )


def run_latest_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each video."""
    return get_latest_video_stats(load_readings(spark, data_dir))


def run_top_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 distinct videos by engagement."""
    return get_top_distinct_videos(load_audience(spark, data_dir))


def run_daily_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative totals to deltas between a video's readings."""
    return daily_view_growth(load_audience(spark, data_dir))


def run_trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each video's streaks of consecutive trending days."""
    return find_trending_streaks(load_readings(spark, data_dir))


def run_daily_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 100 videos with their day-over-day rank change."""
    return compute_daily_rank_changes(load_audience(spark, data_dir))


def run_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each video's title change history."""
    return build_title_history(load_readings(spark, data_dir))
