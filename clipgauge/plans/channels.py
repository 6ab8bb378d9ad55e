"""Channel performance and identity resolution. Channels are keyed by exact title unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from clipgauge.functions.measures import engagement
from clipgauge.functions.parsing import is_non_empty
from clipgauge.operators.components import connected_components
from clipgauge.operators.enrichment import (
    MIN_VIEWS,
    filter_valid_stats_day,
    filter_min_views,
    has_min_views,
)
from clipgauge.operators.ranking import rank_within, ranked_quantile
from clipgauge.operators.skew import salted_join
from clipgauge.plans.readings import load_audience, load_readings
from clipgauge.plans.videos import get_latest_video_stats
from clipgauge.sources.reuse import checkpoint
from clipgauge.sources.tables import load_table


def channel_scorecard(readings: DataFrame, min_views: int = MIN_VIEWS) -> DataFrame:
    """Compute channel metrics from each video's latest reading, to avoid double-counting running totals."""
    engagement_col = engagement(col("likes"), col("comment_count")).alias("engagement")
    videos = filter_min_views(get_latest_video_stats(readings), min_views)
    ranked = rank_within(
        videos.select("channel_title", "video_id", "views", engagement_col),
        ["channel_title"],
        ["views", "video_id"],
    )
    return ranked.groupBy("channel_title").agg(
        count("*").alias("num_videos"),
        F.sum("views").alias("total_views"),
        F.sum("engagement").alias("total_engagement"),
        try_divide(F.sum("engagement"), F.sum("views")).alias("pooled_rate"),
        avg(try_divide("engagement", "views")).alias("avg_rate"),
        ranked_quantile("views", 0.5).alias("median_views"),
    )


def best_hour_per_channel(audience: DataFrame) -> DataFrame:
    """Return each channel's publish hour with the highest mean rate (earliest on ties) and its overall mean rate."""
    hourly_stats = (
        audience.dropna(subset=["channel_title", "publish_hour"])
        .groupBy("channel_title", "publish_hour")
        .agg(
            avg("engagement_rate").alias("hour_rate"), count("*").alias("hour_records")
        )
    )
    sort_key = struct(F.round("hour_rate", 9), -col("publish_hour"))
    channel_stats = hourly_stats.groupBy("channel_title").agg(
        max_by(struct("publish_hour", "hour_rate", "hour_records"), sort_key).alias(
            "best"
        ),
        (F.sum(col("hour_rate") * col("hour_records")) / F.sum("hour_records")).alias(
            "channel_rate"
        ),
        count("*").cast("int").alias("hours_used"),
    )
    return channel_stats.select("channel_title", "best.*", "channel_rate", "hours_used")


def channel_rolling_engagement(audience: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute rolling metrics over the last ``window_days`` days for each day on which a channel has a reading.

    Distinct videos are counted without collecting sets: each video-day row counts only in windows that end
    before the video's next reading, so a video is counted exactly once per window.
    """
    video_days = (
        filter_valid_stats_day(audience)
        .groupBy("channel_title", "video_id", "stats_day")
        .agg(count("*").alias("readings"), F.sum("engagement_rate").alias("rates"))
    )
    next_day = lead("stats_day").over(
        Window.partitionBy("channel_title", "video_id").orderBy("stats_day")
    )
    with_gaps = video_days.withColumn(
        "stands_for", coalesce(datediff(next_day, "stats_day"), lit(window_days))
    )
    return (
        with_gaps.withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy("channel_title", date_add("stats_day", "age").alias("stats_day"))
        .agg(
            F.sum("readings").alias("num_records"),
            count_if(is_non_empty("video_id") & (col("age") < col("stands_for"))).alias(
                "num_videos"
            ),
            (F.sum("rates") / F.sum("readings")).alias("avg_rate"),
            F.min("age").alias("youngest"),
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def channel_identity_groups(
    readings: DataFrame, video_register: DataFrame, min_views: int = MIN_VIEWS
) -> DataFrame:
    """Group channel titles into connected components, linking titles that share a video.

    Only registered ids link titles, so a placeholder id does not merge unrelated channels.
    """
    valid_readings = readings.filter(is_non_empty("channel_title"))
    video_channels = checkpoint(
        valid_readings.select("video_id", "channel_title").dropna().distinct()
    )

    # Linking a video's channel titles to one representative gives the same components as linking all pairs.
    shared_videos = (
        video_channels.groupBy("video_id")
        .agg(F.min("channel_title").alias("a"), count("*").alias("titles"))
        .filter(col("titles") > 1)
        .join(video_register, "video_id", "left_semi")
    )
    edges = salted_join(video_channels, shared_videos, "video_id").select(
        "a", col("channel_title").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "channel_title")

    eligible_engagement = when(
        has_min_views(min_views), engagement(col("likes"), col("comment_count"))
    ).otherwise(0)
    channel_totals = checkpoint(
        valid_readings.groupBy("channel_title")
        .agg(F.sum(eligible_engagement).alias("engagement"))
        .join(components, "channel_title", "left")
        .withColumn("component", coalesce("component", "channel_title"))
    )
    group_totals = channel_totals.groupBy("component").agg(
        F.min("channel_title").alias("group_title"),
        count("*").alias("group_size"),
        F.sum("engagement").alias("group_engagement"),
    )
    return salted_join(
        channel_totals.drop("engagement"), group_totals, "component"
    ).drop("component")


def run_channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channels, counting every video's totals once."""
    return channel_scorecard(load_readings(spark, data_dir))


def run_best_hour_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's best publish hour by mean engagement rate."""
    return best_hour_per_channel(load_audience(spark, data_dir))


def run_channel_rolling_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's engagement over a rolling 7-day window."""
    return channel_rolling_engagement(load_audience(spark, data_dir))


def run_channel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channel titles that share videos, so that a renamed channel can be reported as one."""
    return channel_identity_groups(
        load_readings(spark, data_dir), load_table(spark, data_dir, "video_register")
    )
