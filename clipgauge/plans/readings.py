"""Row-level views of ``video_stats`` used by downstream analyses.

Each row is a reading: a snapshot of a video's running totals. A video has many, and exact duplicates occur.
"""

from pyspark.sql import DataFrame, SparkSession

from clipgauge.operators.cleaning import clean
from clipgauge.operators.enrichment import DERIVED_COLUMNS, filter_and_enrich, enrich
from clipgauge.operators.sampling import sample_rows
from clipgauge.sources.folders import join_path, new_scratch_path
from clipgauge.sources.sinks import write_snapshot
from clipgauge.sources.tables import load_table

SNAPSHOT_NAME = "cleaned.parquet"


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean all rows of ``video_stats``."""
    return clean(load_table(spark, data_dir, "video_stats"))


def load_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and enrich the cleaned readings that meet the minimum view count for reporting."""
    return filter_and_enrich(load_readings(spark, data_dir))


def run_clean_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw statistics into typed columns with safe defaults, without dropping any rows."""
    return load_readings(spark, data_dir)


def run_engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive engagement, rate, posting time and category name for every reading, regardless of view count."""
    return enrich(load_readings(spark, data_dir)).select(
        "video_id", "trending_date", "views", *DERIVED_COLUMNS
    )


def run_enriched_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the filtered, enriched readings to Parquet, so that downstream analyses can skip parsing."""
    audience = load_audience(spark, data_dir)
    return write_snapshot(
        audience,
        join_path(out_dir or new_scratch_path(spark, "snapshot"), SNAPSHOT_NAME),
    )


def run_random_row_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 1% sample of the cleaned readings for inspection."""
    return sample_rows(load_readings(spark, data_dir))


def run_keyed_video_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of videos, each with its full history."""
    return sample_rows(load_readings(spark, data_dir), keys=["video_id"])
