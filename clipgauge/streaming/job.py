"""Base class and helpers for streaming jobs that run a checkpointed ``foreachBatch`` query."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from clipgauge.functions.periods import week_start
from clipgauge.sources.backfill import stream_table
from clipgauge.sources.folders import join_path, new_scratch_path
from clipgauge.sources.stored_table import StoredTable


def get_weekly_partitions(df: DataFrame, start: Column, end: Column) -> set[str]:
    """Return the weekly partitions that overlap any row's time range, each named by its start date (Monday)."""
    week_starts = sequence(
        week_start(start), week_start(end), expr("INTERVAL 7 DAYS")
    ).cast("array<string>")
    return {week for (week,) in df.select(explode(week_starts)).distinct().collect()}


class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoint in ``out_dir`` and resumes from there on restart.

    Spark replays the in-flight batch after a restart, so ``apply`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.out_dir = out_dir or new_scratch_path(spark, "stream")

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""
        return df

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Update the outputs with one prepared micro-batch. A replayed batch has the same ``load_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"5 minutes"``, or with ``availableNow`` by default."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("progress"))
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
            )
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def backfill(self, data_dir: str, table_name: str) -> DataFrame:
        """Stream a whole input table through the job and return the result."""
        return self.catch_up(
            stream_table(self.spark, data_dir, table_name, self.out_dir)
        )

    def weekly_table(self, name: str, schema: str, time_col: Column) -> StoredTable:
        """Open a table in the job's output folder, partitioned by the week of ``time_col``."""
        return StoredTable(self.spark, self.path(name), schema, week_start(time_col))

    def path(self, *names: str) -> str:
        """Return a path inside the job's output folder."""
        return join_path(self.out_dir, *names)
