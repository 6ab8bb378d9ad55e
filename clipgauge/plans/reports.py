"""The five ranked reports: categories, posting hours, videos, channels and title keywords.

Reports operate on readings (stats snapshots), not distinct videos, so a video that trends for a week is
counted seven times. Average rates are means of per-reading rates, not ratios of sums. Every sort order
includes tie-breakers, so results are deterministic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, explode

from clipgauge.functions.text import keywords
from clipgauge.plans.readings import load_audience
from clipgauge.sources.folders import join_path, new_scratch_path
from clipgauge.sources.sinks import write_report


@dataclass(frozen=True)
class Report:
    """A ranked report that sorts the output of ``measure`` by ``metric`` descending, then by ``tie_break``.

    Call an instance on audience readings to get the ranked rows. Use ``dataclasses.replace`` to override ``limit``.
    """

    file_name: str
    measure: Callable[[DataFrame], DataFrame]
    metric: str
    tie_break: Sequence[str]
    limit: int | None = None

    def order(self) -> list[Column]:
        """Return the sort expressions. Tie-breaker columns sort nulls first."""
        return [desc(self.metric), *map(asc, self.tie_break)]

    def __call__(self, audience: DataFrame) -> DataFrame:
        ranked = self.measure(audience).orderBy(*self.order())
        return ranked if self.limit is None else ranked.limit(self.limit)

    def write(
        self, ranked: DataFrame, out_dir: str, single_file: bool = True
    ) -> DataFrame:
        """Overwrite this report's directory under ``out_dir`` and return the rows written."""
        return write_report(
            ranked, join_path(out_dir, self.file_name), self.order(), single_file
        )


def category_totals(audience: DataFrame) -> DataFrame:
    """Compute the mean engagement rate, total views and reading count per category name."""
    return audience.groupBy("category_name").agg(
        avg("engagement_rate").alias("avg_engagement_rate"),
        F.sum("views").alias("total_views"),
        count("*").alias("num_records"),
    )


def hourly_rates(audience: DataFrame) -> DataFrame:
    """Compute the mean engagement rate per publish hour. Unparseable timestamps are grouped under a null hour."""
    return audience.groupBy("publish_hour").agg(
        avg("engagement_rate").alias("avg_rate")
    )


def reading_figures(audience: DataFrame) -> DataFrame:
    """Select the video report's columns from each reading."""
    dimension_columns = ["video_id", "title", "channel_title"]
    return audience.select(
        *dimension_columns,
        "views",
        "likes",
        "comment_count",
        "engagement",
        "engagement_rate"
    )


def channel_totals(audience: DataFrame) -> DataFrame:
    """Aggregate views, engagement and mean rate by exact channel title. ``num_videos`` counts readings."""
    return audience.groupBy("channel_title").agg(
        F.sum("views").alias("total_views"),
        F.sum("engagement").alias("total_engagement"),
        avg("engagement_rate").alias("avg_engagement_rate"),
        count("*").alias("num_videos"),
    )


def keyword_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count occurrences of each ASCII keyword in the titles, overall or per ``by`` group."""
    tokens = rows.select(*by, explode(keywords(col("title"))).alias("token"))
    return tokens.groupBy(*by, "token").agg(count("*").alias("freq"))


top_categories = Report(
    "top_categories.csv", category_totals, "avg_engagement_rate", ["category_name"]
)
best_hours = Report("best_hours.csv", hourly_rates, "avg_rate", ["publish_hour"])
top_videos = Report(
    "top_videos.csv",
    reading_figures,
    "engagement",
    ["video_id", "views", "likes", "title", "channel_title"],
    100,
)
top_channels = Report(
    "top_channels.csv", channel_totals, "total_engagement", ["channel_title"], 50
)
trending_keywords = Report(
    "trending_keywords_overall.csv", keyword_counts, "freq", ["token"]
)

REPORTS = (top_categories, best_hours, top_videos, top_channels, trending_keywords)


def _publish(
    report: Report, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Write a report and return its rows, scanning the readings only once."""
    return report.write(
        report(load_audience(spark, data_dir)),
        out_dir or new_scratch_path(spark, "report"),
    )


def run_top_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank categories by mean engagement rate and write the report."""
    return _publish(top_categories, spark, data_dir, out_dir)


def run_best_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank publishing hours by mean engagement rate and save the report."""
    return _publish(best_hours, spark, data_dir, out_dir)


def run_top_videos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top 100 readings by engagement. A video may appear more than once."""
    return _publish(top_videos, spark, data_dir, out_dir)


def run_top_channels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top 50 channels by total engagement."""
    return _publish(top_channels, spark, data_dir, out_dir)


def run_trending_keywords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all title keywords, most frequent first."""
    return _publish(trending_keywords, spark, data_dir, out_dir)


def run_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total views and engagement per channel."""
    return channel_totals(load_audience(spark, data_dir))
