"""Filters and derived columns for cleaned readings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour

from clipgauge.functions.measures import (
    CATEGORY_NAMES,
    category_name,
    engagement,
    engagement_rate,
)
from clipgauge.functions.parsing import parse_date, is_non_empty
from clipgauge.functions.periods import weekday_name

MIN_VIEWS = 1000
DERIVED_COLUMNS = (
    "engagement",
    "engagement_rate",
    "publish_hour",
    "publish_day",
    "category_name",
)


def has_min_views(min_views: int = MIN_VIEWS) -> Column:
    """Return a predicate for readings with enough views to give a meaningful engagement rate."""
    return col("views") >= min_views


def filter_min_views(readings: DataFrame, min_views: int = MIN_VIEWS) -> DataFrame:
    """Keep readings with at least ``min_views`` views. Unparseable counts were set to 0 during cleaning."""
    return readings.filter(has_min_views(min_views))


def enrich(
    readings: DataFrame, categories: Mapping[int, str] = CATEGORY_NAMES
) -> DataFrame:
    """Add engagement, engagement rate, publish hour, publish weekday and category name columns."""
    engagement_count = engagement(col("likes"), col("comment_count"))
    return readings.withColumns(
        {
            "engagement": engagement_count,
            "engagement_rate": engagement_rate(engagement_count, col("views")),
            "publish_hour": hour("publish_time"),
            "publish_day": weekday_name(col("publish_time")),
            "category_name": category_name(col("category_id"), categories),
        }
    )


def filter_and_enrich(readings: DataFrame, min_views: int = MIN_VIEWS) -> DataFrame:
    """Keep readings with at least ``min_views`` views and enrich them for reporting."""
    return enrich(filter_min_views(readings, min_views))


def filter_has_video_id(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-empty ``video_id``."""
    return readings.filter(is_non_empty("video_id"))


def filter_non_empty_titles(df: DataFrame) -> DataFrame:
    """Keep rows with a non-empty ``title``, including whitespace-only titles."""
    return df.filter(is_non_empty("title"))


def with_stats_day(readings: DataFrame) -> DataFrame:
    """Add ``stats_day``, the date parsed from ``trending_date``, or null if it cannot be parsed."""
    return readings.withColumn("stats_day", parse_date(col("trending_date")))


def filter_valid_stats_day(readings: DataFrame) -> DataFrame:
    """Add ``stats_day`` and drop readings where it is null."""
    return with_stats_day(readings).filter(col("stats_day").isNotNull())
