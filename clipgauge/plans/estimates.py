"""Approximate analyses that use sketches and sampling to trade a small error for a smaller shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    sqrt,
    stddev_samp,
    struct,
)

from clipgauge.functions.parsing import is_non_empty
from clipgauge.functions.periods import month_start
from clipgauge.operators.enrichment import filter_has_video_id
from clipgauge.operators.sampling import SAMPLE_FRACTION, sample_rows
from clipgauge.operators.skew import find_hot_keys, salted_join
from clipgauge.plans.readings import load_audience
from clipgauge.plans.titles import explode_title_words
from clipgauge.sources.tables import load_table

# Word sketches are first merged in this many buckets, so that no task receives a sketch from every partition.
_MERGE_BUCKETS = 256


def approx_channel_audience(
    actions: DataFrame, readings: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate each channel's distinct viewers per month and overall (the row with a null month).

    Builds one HyperLogLog sketch per video and month with ``2 ** precision`` registers, for a standard error
    under 1% by default. Only sketches are joined and rolled up, so popular videos cost no more than others.
    """
    sketches = (
        actions.dropna(subset=["user_id", "video_id", "acted_at"])
        .groupBy("video_id", month_start(col("acted_at")).alias("action_month"))
        .agg(hll_sketch_agg("user_id", precision).alias("viewers"))
    )
    video_channels = (
        filter_has_video_id(readings)
        .filter(is_non_empty("channel_title"))
        .select("video_id", "channel_title")
    )
    return (
        salted_join(
            video_channels.distinct(),
            sketches,
            "video_id",
            hot=find_hot_keys(video_channels, "video_id"),
        )
        .groupingSets(
            [["channel_title", "action_month"], ["channel_title"]],
            "channel_title",
            "action_month",
        )
        .agg(hll_sketch_estimate(hll_union_agg("viewers")).alias("audience"))
    )


def approx_category_quantiles(
    audience: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of views and engagement rate per category, with a rank error of ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = (
        struct(
            lit(metric).alias("metric"),
            lit(percentile).alias("pct"),
            "num_records",
            col(metric)[index].cast("double").alias("estimate"),
        )
        for metric in ("views", "rate")
        for index, percentile in enumerate(percentiles)
    )
    category_stats = audience.groupBy("category_id").agg(
        count("*").alias("num_records"),
        percentile_approx("views", fractions, accuracy).alias("views"),
        percentile_approx("engagement_rate", fractions, accuracy).alias("rate"),
    )
    return category_stats.select("category_id", inline(array(*estimates)))


def approx_frequent_words(df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find all title words with a relative frequency of at least ``min_support``, and none below half of it.

    A frequent-items sketch avoids shuffling the vocabulary. With ``m`` counters, it overestimates by at most
    ``3.5 / m`` of all occurrences. It is sized to keep that below 25% of ``min_support``, with the threshold at 75%.
    """
    num_counters = math.ceil(3.5 * 4 / min_support)
    threshold = 0.75 * min_support
    partial_sketches = (
        explode_title_words(df)
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
            count("*").alias("words"),
        )
    )
    # Group by a constant, because an ungrouped merge fails on a task that receives no sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    return (
        merged.select(
            inline(
                expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
            ),
            "total_words",
        )
        .filter(col("count") >= threshold * col("total_words"))
        .toDF("word", "estimated_freq", "total_words")
    )


def build_sampled_category_report(
    audience: DataFrame, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Estimate category sizes and mean rates from a random sample, with the rate's standard error."""
    sample = sample_rows(audience.select("category_id", "engagement_rate"), fraction)
    return sample.groupBy("category_id").agg(
        count("*").alias("sample_rows"),
        F.round(count("*") / fraction).cast("bigint").alias("estimated_records"),
        avg("engagement_rate").alias("estimated_rate"),
        (stddev_samp("engagement_rate") / sqrt(count("*"))).alias("standard_error"),
    )


def run_approx_channel_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every channel's distinct viewers per month and overall."""
    actions = load_table(spark, data_dir, "viewer_actions")
    return approx_channel_audience(actions, load_table(spark, data_dir, "video_stats"))


def run_approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 of views and engagement rate per category."""
    return approx_category_quantiles(load_audience(spark, data_dir))


def run_approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent title words in one pass with bounded memory."""
    return approx_frequent_words(load_table(spark, data_dir, "video_stats"))


def run_sampled_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview category sizes and engagement from a 1% sample."""
    return build_sampled_category_report(load_audience(spark, data_dir))
