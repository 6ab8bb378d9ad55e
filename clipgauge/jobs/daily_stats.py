"""Upsert delivered files into a stored table with one row per video and day.

Each row records its source delivery. Later deliveries are corrections, so they take precedence even with lower
counts, and any delivery overrides the base table. Merges are therefore order-independent and idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clipgauge.functions.periods import week_start
from clipgauge.operators.enrichment import (
    filter_valid_stats_day,
    filter_min_views,
    filter_has_video_id,
)
from clipgauge.operators.ranking import max_row_per_group
from clipgauge.plans.deliveries import conform_exports
from clipgauge.plans.readings import load_readings
from clipgauge.sources.folders import new_scratch_path
from clipgauge.sources.stored_table import StoredTable
from clipgauge.sources.tables import load_table

_SCHEMA = (
    "video_id string, stats_day date, views bigint, likes bigint, comment_count bigint, "
    "export_id bigint, arrived_at timestamp_ntz"
)


def _deduplicate_daily_rows(rows: DataFrame) -> DataFrame:
    precedence = ["arrived_at", "export_id", "views", "likes", "comment_count"]
    return max_row_per_group(rows, ["video_id", "stats_day"], precedence)


class DailyStats:
    """Daily statistics table stored at ``path``. A merge rewrites only the affected weekly partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, _SCHEMA, week_start(col("stats_day")))

    def load_base(self, readings: DataFrame) -> None:
        """Upsert cleaned base readings, which have no delivery metadata."""
        null_delivery_columns = {
            "export_id": lit(None).cast("bigint"),
            "arrived_at": lit(None).cast("timestamp_ntz"),
        }
        self.merge(readings.withColumns(null_delivery_columns))

    def merge(self, updates: DataFrame) -> None:
        """Upsert cleaned readings that include their delivery's ``export_id`` and ``arrived_at``."""
        valid_updates = filter_valid_stats_day(
            filter_has_video_id(filter_min_views(updates))
        )
        self._table.upsert(
            _deduplicate_daily_rows(valid_updates), _deduplicate_daily_rows
        )

    def read(self) -> DataFrame:
        """Return the current rows. ``export_id`` is null for rows from the base table."""
        return self._table.read().drop("arrived_at")


def run_merge_export_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one row per video and day from ``video_stats``, then upsert the delivered files."""
    stats = DailyStats(spark, out_dir or new_scratch_path(spark, "daily-stats"))
    stats.load_base(load_readings(spark, data_dir))
    stats.merge(conform_exports(load_table(spark, data_dir, "video_exports")))
    return stats.read()
