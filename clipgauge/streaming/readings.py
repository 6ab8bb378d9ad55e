"""Streaming jobs over raw ``video_stats`` readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, desc, explode, lit

from clipgauge.functions.periods import week_start
from clipgauge.operators.cleaning import clean
from clipgauge.operators.enrichment import (
    filter_and_enrich,
    filter_valid_stats_day,
    filter_has_video_id,
    with_stats_day,
)
from clipgauge.operators.ranking import max_row_per_group, top_per_group
from clipgauge.plans.reports import category_totals, keyword_counts, top_categories
from clipgauge.plans.videos import CURRENT_COLUMNS, LATEST_READING_COLUMNS
from clipgauge.sources.reuse import cached
from clipgauge.sources.stored_table import StoredTable
from clipgauge.streaming.job import StreamJob, get_weekly_partitions


class CategoryReportJob(StreamJob):
    """Keeps ``top_categories.csv`` current. The running aggregate has one row per category name."""

    output_mode = "complete"

    def prepare(self, df: DataFrame) -> DataFrame:
        return category_totals(filter_and_enrich(clean(df)))

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        top_categories.write(batch_df, self.out_dir)

    def result(self) -> DataFrame:
        schema = "category_name string, avg_engagement_rate double, total_views bigint, num_records bigint"
        return self.spark.read.csv(
            self.path(top_categories.file_name), schema, header=True, escape='"'
        )


class LatestStatsJob(StreamJob):
    """Maintains the latest reading for each video. A late-arriving older reading never replaces a newer one.

    The table is merge-on-read: each batch appends its own latest rows without reading existing ones. Stale rows are
    filtered out at read time and removed during compaction.
    """

    _SCHEMA = (
        "video_id string, last_day date, title string, channel_title string, category_id int, "
        "views bigint, likes bigint, comment_count bigint"
    )

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self._videos = StoredTable(spark, self.path("videos"), self._SCHEMA)

    def prepare(self, df: DataFrame) -> DataFrame:
        readings_df = with_stats_day(filter_has_video_id(clean(df))).withColumnRenamed(
            "stats_day", "last_day"
        )
        return readings_df.select("video_id", *CURRENT_COLUMNS)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        self._videos.append(self._latest(batch_df), load_id, fold=self._latest)

    def result(self) -> DataFrame:
        return self._latest(self._videos.read())

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return max_row_per_group(df, ["video_id"], LATEST_READING_COLUMNS).select(
            "video_id", *CURRENT_COLUMNS
        )


class KeywordWindowsJob(StreamJob):
    """Maintains the top ``k`` title keywords for each seven-day window, sliding by one day.

    Keyword counts are stored once, at daily granularity. Each batch updates those counts and re-ranks the windows
    that contain them, so a late reading changes only the windows it falls in.
    """

    _WINDOW_DAYS = 7
    _COUNTS = "stats_day date, token string, freq bigint"
    _LEADERS = "window_start date, place int, token string, freq bigint"

    def __init__(self, spark: SparkSession, out_dir: str | None = None, k: int = 20):
        super().__init__(spark, out_dir)
        self._k = k
        self._counts = self.weekly_table("daily_counts", self._COUNTS, col("stats_day"))
        self._leaders = self.weekly_table("leaders", self._LEADERS, col("window_start"))

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_valid_stats_day(filter_and_enrich(clean(df))).select(
            "stats_day", "title"
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        day = col("stats_day")
        num_days = self._WINDOW_DAYS
        with cached(keyword_counts(batch_df, ["stats_day"])) as new_counts_df:
            weeks = get_weekly_partitions(
                new_counts_df, date_sub(day, num_days - 1), day
            )
            input_weeks = get_weekly_partitions(
                new_counts_df, date_sub(day, num_days - 1), date_add(day, num_days)
            )
            self._counts.upsert(
                new_counts_df,
                lambda counts_df: _add_up(counts_df, "stats_day"),
                load_id,
            )

        windowed_df = (
            self._counts.read(input_weeks)
            .withColumn("age", explode(lit(list(range(num_days)))))
            .withColumn("window_start", date_sub("stats_day", "age"))
            .filter(week_start(col("window_start")).cast("string").isin(weeks))
        )
        df = _add_up(windowed_df, "window_start")
        self._leaders.replace(
            weeks,
            top_per_group(df, ["window_start"], [desc("freq"), "token"], self._k),
            load_id,
        )

    def result(self) -> DataFrame:
        return self._leaders.read()


def _add_up(counts_df: DataFrame, date_col: str) -> DataFrame:
    return counts_df.groupBy(date_col, "token").agg(F.sum("freq").alias("freq"))


def run_stream_category_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the category report from the ``video_stats`` stream."""
    return CategoryReportJob(spark, out_dir).backfill(data_dir, "video_stats")


def run_stream_latest_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each video's latest statistics from the ``video_stats`` stream."""
    return LatestStatsJob(spark, out_dir).backfill(data_dir, "video_stats")


def run_stream_keyword_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the top 20 keywords per seven-day sliding window from the ``video_stats`` stream."""
    return KeywordWindowsJob(spark, out_dir).backfill(data_dir, "video_stats")
