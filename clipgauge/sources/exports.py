"""Restore the deliveries archived in ``video_exports`` as CSV files.

The ingest jobs read live deliveries from folders, so restoring the files lets the same jobs replay the archive.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    url_decode,
)

from clipgauge.sources.folders import (
    resolve_arrow_path,
    resolve_uri,
    make_folder,
    new_scratch_path,
)
from clipgauge.sources.tables import load_table


def hash_file_name(name: Column) -> Column:
    """Hash a file name so it is safe to use in a path, even if it is empty, too long or contains slashes."""
    return concat(sha2(name, 256), lit(".csv"))


def base_name(file_uri: Column) -> Column:
    """Extract the URL-decoded file name from a URI."""
    return url_decode(replace(substring_index(file_uri, "/", -1), lit("+"), lit("%2B")))


def land_files(archive_df: DataFrame, name_col: Column, folder: str) -> None:
    """Write each ``csv_text`` value to a file named by ``name_col``, skipping files that already exist.

    Spark's writers cannot set file names, so the executors write through Arrow's file systems. Each file is
    written to a hidden temporary path and then moved, so retries are safe and readers never see a partial file.
    """
    spark = archive_df.sparkSession
    make_folder(spark, folder)
    uri = resolve_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_path(uri)
        temp_path = f"{root}/_draft-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for file_name, text in zip(batch["name"].to_pylist(), batch["text"]):
                if (
                    file_system.get_file_info(f"{root}/{file_name}").type
                    == FileType.NotFound
                ):
                    with file_system.open_output_stream(temp_path) as stream:
                        stream.write(text.as_buffer())
                    file_system.move(temp_path, f"{root}/{file_name}")
            yield batch.select(["name"])

    files_df = archive_df.select(
        name_col.alias("name"), coalesce("csv_text", lit("")).alias("text")
    )
    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def restore_exports(spark: SparkSession, data_dir: str) -> str:
    """Write all archived deliveries, including redeliveries, as ``<export_id>.csv`` and return the new folder."""
    archive_df = load_table(spark, data_dir, "video_exports")
    folder = new_scratch_path(spark, "exports")
    land_files(archive_df, concat(col("export_id").cast("string"), lit(".csv")), folder)
    return folder


def parse_export_id(file_uri: Column) -> Column:
    """Parse the export ID from the start of a file name, or return null if there is none."""
    return regexp_extract(file_uri, r"/(-?[0-9]+)[^/]*$", 1).try_cast("bigint")
