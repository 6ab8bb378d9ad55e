"""Parquet streaming sources: read a landing folder, or backfill an existing table in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from clipgauge.sources.folders import exists, join_path
from clipgauge.sources.tables import SCHEMAS, read_table, table_path

DEFAULT_NUM_BATCHES = 3


def stream_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder, using the schema of ``table``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(str(folder))
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream a table from ``data_dir`` in about ``num_batches`` micro-batches. The table may grow between runs.

    A table with enough files is streamed in place. Otherwise it is first staged as smaller files under
    ``out_dir``. In both cases Spark tracks the source files, so each is processed exactly once.
    """
    folder = table_path(data_dir, table)
    staging_dir = join_path(out_dir, "backfill")
    df = read_table(spark, folder, table)
    if _count_input_files(df) < num_batches or exists(spark, staging_dir):
        folder = join_path(staging_dir, "files")
        # Write one file per core for each batch, otherwise too few tasks would read it.
        rows_per_file = math.ceil(
            df.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        # Use a glob so that the path can be either a single file or a folder.
        source = stream_folder(spark, table_path(data_dir, f"{{{table}}}"), table)
        writer = source.writeStream.options(maxRecordsPerFile=rows_per_file).trigger(
            availableNow=True
        )
        writer.start(
            folder, "parquet", checkpointLocation=join_path(staging_dir, "progress")
        ).awaitTermination()
        df = read_table(spark, folder, table)
    return stream_folder(
        spark, folder, table, max(1, _count_input_files(df) // num_batches)
    )


def _count_input_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())
