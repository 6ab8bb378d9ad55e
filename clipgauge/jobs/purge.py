"""Purge removed videos from a plain Parquet snapshot partitioned by month.

Rows must be physically deleted, so the affected partitions are overwritten. Their retained rows are
first staged in a write-ahead journal, from which a purge interrupted during the overwrite can resume.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from clipgauge.functions.parsing import parse_boolean
from clipgauge.functions.periods import month_start
from clipgauge.operators.enrichment import (
    filter_min_views,
    filter_has_video_id,
    with_stats_day,
)
from clipgauge.operators.skew import find_hot_keys, salted_join
from clipgauge.plans.readings import load_readings
from clipgauge.sources.folders import (
    exists,
    is_write_complete,
    join_path,
    publish_note,
    new_scratch_path,
)
from clipgauge.sources.reuse import checkpoint
from clipgauge.sources.sinks import write_snapshot
from clipgauge.sources.tables import create_empty_df

# The value Spark uses in a partition directory name when the month is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PURGE_STATS_SCHEMA = "stats_month date, rows_before bigint, rows_deleted bigint"


def build_monthly_rows(readings: DataFrame) -> DataFrame:
    """Filter readings by minimum views and add ``stats_month``, which is null if the day is unknown."""
    filtered_readings = with_stats_day(filter_min_views(readings))
    return filtered_readings.withColumn(
        "stats_month", month_start(col("stats_day"))
    ).drop("stats_day")


def get_removed_video_ids(readings: DataFrame) -> DataFrame:
    """Return the distinct IDs of videos flagged as removed in any reading, regardless of view count."""
    return (
        filter_has_video_id(readings)
        .filter(parse_boolean(col("video_error_or_removed")))
        .select("video_id")
        .distinct()
    )


class MonthlySnapshot:
    """Parquet snapshot at ``path``, partitioned by ``stats_month``, that supports deletes by ``video_id``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._survivors = join_path(path, "_journal", "survivors")
        self._losses = join_path(path, "_journal", "losses")

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._spark.read.schema(self._schema).parquet(self._path)

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot, unless a previous run already completed it."""
        if not exists(self._spark, join_path(self._path, "_created")):
            self._replace_months(rows)
            publish_note(self._spark, self._path, "_created", "")

    def purge(self, video_ids: DataFrame) -> DataFrame:
        """Delete all rows for the given videos and return ``rows_deleted`` for each affected month.

        Other partitions are not rewritten. An interrupted purge is completed first and included in the counts.
        """
        purge_stats = self._apply_journal()
        self._write_journal(video_ids)
        purge_stats += self._apply_journal()
        by_month = self._spark.createDataFrame(
            purge_stats, _PURGE_STATS_SCHEMA
        ).groupBy("stats_month")
        return by_month.agg(F.sum("rows_deleted").alias("rows_deleted"))

    def _write_journal(self, video_ids: DataFrame) -> None:
        """Stage the retained rows of the affected months, then commit the journal by writing their purge stats."""
        stored_rows = self.read()
        ids_to_delete = checkpoint(
            video_ids.select("video_id").distinct().withColumn("is_doomed", lit(True))
        )
        hot_keys = find_hot_keys(stored_rows, "video_id")
        purge_stats = checkpoint(
            salted_join(
                stored_rows.select("video_id", "stats_month"),
                ids_to_delete,
                "video_id",
                "left",
                hot_keys,
            )
            .groupBy("stats_month")
            .agg(
                count("*").alias("rows_before"),
                count("is_doomed").alias("rows_deleted"),
            )
            .filter(col("rows_deleted") > 0)
        )
        months = [row.stats_month for row in purge_stats.collect()]
        is_affected = col("stats_month").isin(months) | (
            col("stats_month").isNull() & lit(None in months)
        )
        write_snapshot(
            salted_join(
                stored_rows.filter(is_affected),
                ids_to_delete,
                "video_id",
                "left_anti",
                hot_keys,
            ),
            self._survivors,
        )
        write_snapshot(purge_stats, self._losses)

    def _apply_journal(self) -> list[Row]:
        """Overwrite the partitions listed in the journal, clear the journal and return the purge stats."""
        spark = self._spark
        purge_stats = (
            spark.read.schema(_PURGE_STATS_SCHEMA).parquet(self._losses).collect()
            if is_write_complete(spark, self._losses)
            else []
        )
        if purge_stats:
            retained_rows = spark.read.schema(self._schema).parquet(self._survivors)
            self._replace_months(retained_rows)
            # Dynamic partition overwrite skips months with no remaining rows, so clear those explicitly.
            empty_df = create_empty_df(spark, self._schema).drop("stats_month")
            for month in (
                row.stats_month
                for row in purge_stats
                if row.rows_deleted == row.rows_before
            ):
                write_snapshot(
                    empty_df,
                    join_path(self._path, f"stats_month={month or _NULL_PARTITION}"),
                )
            write_snapshot(create_empty_df(spark, _PURGE_STATS_SCHEMA), self._losses)
            write_snapshot(empty_df, self._survivors)
        return purge_stats

    def _replace_months(self, rows: DataFrame) -> None:
        writer = rows.hint("rebalance", "stats_month").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path, mode="overwrite", partitionBy="stats_month")


def run_snapshot_purge_removed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the readings by month, purge removed videos and report deleted and remaining totals per month."""
    out_dir = out_dir or new_scratch_path(spark, "monthly-snapshot")
    readings = load_readings(spark, data_dir)
    rows = build_monthly_rows(readings)
    snapshot = MonthlySnapshot(spark, join_path(out_dir, "snapshot"), rows.schema)
    snapshot.create(rows)
    purge_stats = snapshot.purge(get_removed_video_ids(readings))

    retained_rows = snapshot.read().select(
        "stats_month", lit(1).alias("rows_left"), col("views").alias("views_left")
    )
    metrics = ["rows_deleted", "rows_left", "views_left"]
    by_month = purge_stats.unionByName(retained_rows, allowMissingColumns=True).groupBy(
        "stats_month"
    )
    return by_month.agg(*(F.sum(metric).alias(metric) for metric in metrics)).fillna(
        0, metrics
    )
