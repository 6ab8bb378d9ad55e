"""Maintain channel totals incrementally, without reprocessing earlier batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clipgauge.operators.cleaning import clean
from clipgauge.operators.enrichment import filter_and_enrich
from clipgauge.plans.reports import channel_totals
from clipgauge.sources.stored_table import StoredTable
from clipgauge.streaming.job import StreamJob

_SCHEMA = "channel_title string, total_views bigint, total_engagement bigint, avg_engagement_rate double, num_videos bigint"


def combine_totals(totals: DataFrame) -> DataFrame:
    """Merge partial ``channel_totals`` aggregates, weighting each average rate by its number of readings."""
    reading_count = F.sum("num_videos")
    return totals.groupBy("channel_title").agg(
        F.sum("total_views").alias("total_views"),
        F.sum("total_engagement").alias("total_engagement"),
        (F.sum(col("avg_engagement_rate") * col("num_videos")) / reading_count).alias(
            "avg_engagement_rate"
        ),
        reading_count.alias("num_videos"),
    )


class ChannelTotals(StreamJob):
    """Scheduled job that updates the stored channel totals with files that have arrived since the last run.

    Spark's file source tracks which files belong to each micro-batch. Each batch appends its partial totals
    under its own name, so replays are idempotent and a restart resumes from the incomplete batch. Partial
    totals are compacted periodically and merged on read.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self._totals = StoredTable(spark, self.path("totals"), _SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_and_enrich(clean(stream)).select(
            "channel_title", "views", "engagement", "engagement_rate"
        )

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        self._totals.append(channel_totals(batch), batch_name, fold=combine_totals)

    def result(self) -> DataFrame:
        return combine_totals(self._totals.read())


def run_incremental_channel_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the stored channel totals from ``video_stats``, one batch at a time."""
    return ChannelTotals(spark, out_dir).backfill(data_dir, "video_stats")
