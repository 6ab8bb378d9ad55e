"""Category names, rankings and trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    min_by,
    percentile,
    product,
    struct,
    try_divide,
    when,
)

from clipgauge.functions.measures import OTHER_CATEGORY, category_name
from clipgauge.functions.periods import month_start
from clipgauge.operators.enrichment import filter_valid_stats_day, filter_has_video_id
from clipgauge.operators.ranking import rank_within, top_per_group
from clipgauge.operators.skew import lookup_join
from clipgauge.plans.readings import load_audience, load_readings
from clipgauge.sources.reuse import checkpoint
from clipgauge.sources.tables import load_table


def with_catalogue_name(
    df: DataFrame, catalogue: DataFrame, default: str = OTHER_CATEGORY
) -> DataFrame:
    """Add ``catalogue_name`` by looking up each row's category in the site's catalogue."""
    category_names = catalogue.select(
        col("category_code").try_cast("int").alias("category_id"),
        col("category_name").alias("catalogue_name"),
    )
    return lookup_join(df, category_names, "category_id", "left").fillna(
        {"catalogue_name": default}
    )


def category_labels(readings: DataFrame) -> DataFrame:
    """Return each distinct category id with its name from the built-in mapping."""
    category_ids = readings.select("category_id").distinct()
    return category_ids.withColumn("category_name", category_name(col("category_id")))


def top_videos_per_category(
    audience: DataFrame, catalogue: DataFrame, k: int = 10
) -> DataFrame:
    """Return each category's top ``k`` videos by peak engagement. A video that changed category is ranked in each."""
    peaks = (
        filter_has_video_id(audience)
        .groupBy("category_id", "video_id")
        .agg(F.max("engagement").alias("peak_engagement"))
    )
    top_videos = top_per_group(
        peaks, ["category_id"], [desc("peak_engagement"), "video_id"], k
    )
    with_names = with_catalogue_name(top_videos, catalogue)
    return with_names.select(
        "category_id", "place", "catalogue_name", "video_id", "peak_engagement"
    )


def category_channel_share(audience: DataFrame) -> DataFrame:
    """Rank each category's channels by descending engagement, with their individual and cumulative shares."""
    totals = audience.groupBy("category_id", "channel_title").agg(
        F.sum("engagement").alias("total_engagement")
    )
    order_by = [desc("total_engagement"), "channel_title"]
    return rank_within(
        totals, ["category_id"], order_by, total="total_engagement"
    ).select(
        "category_id",
        "channel_title",
        col("place").cast("int"),
        "total_engagement",
        try_divide("total_engagement", "group_total").alias("engagement_share"),
        try_divide("running_total", "group_total").alias("cumulative_share"),
    )


def category_monthly_trend(audience: DataFrame) -> DataFrame:
    """Aggregate by category and publish month. ``rate_ratio`` is relative to the previous calendar month."""
    monthly = (
        audience.filter(col("publish_time").isNotNull())
        .groupBy("category_id", month_start(col("publish_time")).alias("publish_month"))
        .agg(
            count("*").alias("num_records"),
            F.sum("views").alias("total_views"),
            avg("engagement_rate").alias("avg_rate"),
        )
    )
    window = Window.partitionBy("category_id").orderBy("publish_month")
    is_consecutive = add_months(lag("publish_month").over(window), 1) == col(
        "publish_month"
    )
    return monthly.withColumn(
        "rate_ratio",
        when(is_consecutive, try_divide("avg_rate", lag("avg_rate").over(window))),
    )


def time_to_trend(readings: DataFrame) -> DataFrame:
    """Summarize the days from a video's publication to its first reading, per category.

    Delays are whole days, so exact percentiles need only a small histogram, which is built map-side.
    """
    valid_readings = filter_valid_stats_day(filter_has_video_id(readings)).filter(
        col("publish_time").isNotNull()
    )
    sort_key = struct("stats_day", "publish_time", -col("category_id"))
    category_delay = struct(
        "category_id",
        datediff("stats_day", col("publish_time").cast("date")).alias("wait"),
    )
    delays = (
        valid_readings.groupBy("video_id")
        .agg(min_by(category_delay, sort_key).alias("first"))
        .select("first.*")
    )
    return delays.groupBy("category_id").agg(
        count("*").alias("num_videos"),
        count_if(col("wait") < 0).alias("negative_waits"),
        avg("wait").alias("avg_days"),
        percentile("wait", 0.5).alias("median_days"),
        percentile("wait", 0.9).alias("p90_days"),
    )


def trending_survival(readings: DataFrame) -> DataFrame:
    """Compute each category's Kaplan-Meier curve: the share of videos that trend for more than ``num_days``.

    A video's duration runs from its first day to its last and counts toward its first day's category. Videos with a
    reading on the dataset's last day are right-censored: at risk while observed, but not counted as ended.
    """
    by_video = filter_valid_stats_day(filter_has_video_id(readings)).groupBy("video_id")
    durations = by_video.agg(
        min_by("category_id", struct("stats_day", -col("category_id"))).alias(
            "category_id"
        ),
        (datediff(F.max("stats_day"), F.min("stats_day")) + 1).alias("num_days"),
        F.max("stats_day").alias("last_day"),
    )
    duration_counts = checkpoint(
        durations.groupBy("category_id", "num_days", "last_day").count()
    )
    event_table = (
        duration_counts.withColumn(
            "has_ended",
            col("last_day") < duration_counts.agg(F.max("last_day")).scalar(),
        )
        .groupBy("category_id", "num_days")
        .agg(
            F.sum("count").alias("videos"),
            F.sum(col("count") * col("has_ended").cast("int")).alias("num_ended"),
        )
    )
    window = Window.partitionBy("category_id")
    return event_table.withColumn(
        "at_risk", F.sum("videos").over(window.orderBy(desc("num_days")))
    ).select(
        "category_id",
        "num_days",
        "at_risk",
        "num_ended",
        (col("videos") - col("num_ended")).alias("num_still_trending"),
        product(1 - col("num_ended") / col("at_risk"))
        .over(window.orderBy("num_days"))
        .alias("survival"),
    )


def run_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name of every category id in use, in both the built-in mapping and the site's catalogue."""
    labels = category_labels(load_readings(spark, data_dir))
    return with_catalogue_name(labels, load_table(spark, data_dir, "video_categories"))


def run_top_videos_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten videos by engagement in each category."""
    return top_videos_per_category(
        load_audience(spark, data_dir), load_table(spark, data_dir, "video_categories")
    )


def run_category_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of engagement per category."""
    return category_channel_share(load_audience(spark, data_dir))


def run_category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's engagement trend by publish month."""
    return category_monthly_trend(load_audience(spark, data_dir))


def run_time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from publication to trending per category."""
    return time_to_trend(load_readings(spark, data_dir))


def run_trending_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trending duration per category, accounting for videos that are still trending."""
    return trending_survival(load_readings(spark, data_dir))
