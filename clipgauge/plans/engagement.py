"""Engagement analyses: posting times, disabled features, outliers and metric correlations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    grouping_id,
    inline,
    lit,
    spark_partition_id,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from clipgauge.functions.parsing import parse_boolean
from clipgauge.operators.cleaning import COUNT_COLUMNS
from clipgauge.operators.ranking import rank_within, ranked_quantile
from clipgauge.operators.skew import lookup_join
from clipgauge.plans.readings import load_audience
from clipgauge.sources.reuse import checkpoint

# Prevents floating-point error from flagging a rate that equals the upper IQR fence.
_FENCE_TOLERANCE = 1e-12


def build_posting_time_cube(audience: DataFrame) -> DataFrame:
    """Aggregate engagement by category, publish weekday and hour, with all subtotals.

    ``rolled_up`` is a bitmask of the omitted dimensions (4, 2 and 1 respectively), which distinguishes subtotals
    from null times. Readings are pre-aggregated so that the cube does not replicate each one eight times.
    """
    dimensions = ["category_id", "publish_day", "publish_hour"]
    pre_aggregated = audience.groupBy(*dimensions).agg(
        count("*").alias("readings"),
        F.sum("views").alias("views"),
        F.sum("engagement_rate").alias("rates"),
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("readings").alias("num_records"),
        F.sum("views").alias("total_views"),
        (F.sum("rates") / F.sum("readings")).alias("avg_rate"),
    )
    return cube.select(
        "rolled_up", *dimensions, "num_records", "total_views", "avg_rate"
    )


def compute_flag_impact(audience: DataFrame) -> DataFrame:
    """Aggregate engagement and dislikes by the comments-disabled, ratings-disabled and removed flags."""
    return audience.groupBy(
        parse_boolean(col("comments_disabled")).alias("comments_off"),
        parse_boolean(col("ratings_disabled")).alias("ratings_off"),
        parse_boolean(col("video_error_or_removed")).alias("removed"),
    ).agg(
        count("*").alias("num_records"),
        F.sum("views").alias("total_views"),
        avg("engagement_rate").alias("avg_rate"),
        try_divide(F.sum("dislikes"), F.sum("likes") + F.sum("dislikes")).alias(
            "dislike_share"
        ),
    )


def find_engagement_outliers(
    audience: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return readings whose engagement rate exceeds ``Q3 + iqr_multiplier * IQR`` for their category."""
    # Break ties by source partition id, so that a very common rate can still be split across tasks.
    rates = audience.select(
        "category_id", "engagement_rate", spark_partition_id().alias("origin")
    )
    q1, q3 = (ranked_quantile("engagement_rate", fraction) for fraction in (0.25, 0.75))
    upper_fences = checkpoint(
        rank_within(rates, ["category_id"], ["engagement_rate", "origin"])
        .groupBy("category_id")
        .agg((q3 + iqr_multiplier * (q3 - q1)).alias("upper_fence"))
    )
    projected = audience.select(
        "video_id", "trending_date", "channel_title", "category_id", "engagement_rate"
    )
    return (
        lookup_join(projected, upper_fences, "category_id")
        .filter(col("engagement_rate") - col("upper_fence") > _FENCE_TOLERANCE)
        .select(*projected.columns, "upper_fence")
    )


def _safe_corr(a: str, b: str) -> Column:
    """Return Pearson's r, or null if either column is constant and ``corr`` would divide by zero."""
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return when(both_vary, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)))


def compute_metric_correlations(audience: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the four count columns per category."""
    correlations = (
        struct(
            lit(a).alias("metric_a"),
            lit(b).alias("metric_b"),
            count("*").alias("num_records"),
            _safe_corr(a, b).alias("correlation"),
        )
        for a, b in combinations(sorted(COUNT_COLUMNS), 2)
    )
    category_stats = audience.groupBy("category_id").agg(
        array(*correlations).alias("correlations")
    )
    return category_stats.select("category_id", inline("correlations"))


def run_posting_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break engagement down by category, publish weekday and hour, with all subtotals."""
    return build_posting_time_cube(load_audience(spark, data_dir))


def run_flag_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare videos that were removed, or have comments or ratings disabled, with the rest."""
    return compute_flag_impact(load_audience(spark, data_dir))


def run_engagement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings with an unusually high engagement rate for their category."""
    return find_engagement_outliers(load_audience(spark, data_dir))


def run_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between views, likes, dislikes and comments in each category."""
    return compute_metric_correlations(load_audience(spark, data_dir))
