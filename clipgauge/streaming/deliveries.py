"""Incrementally ingest CSV deliveries from a landing folder into the enriched table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, struct

from clipgauge.operators.cleaning import clean
from clipgauge.operators.enrichment import filter_and_enrich
from clipgauge.operators.parallel import execute_concurrently, repartition_by_hash
from clipgauge.operators.ranking import rank_within
from clipgauge.plans.deliveries import report_rejected_files
from clipgauge.sources.backfill import DEFAULT_NUM_BATCHES
from clipgauge.sources.csv_files import CsvFiles
from clipgauge.sources.csv_layout import EXPORT_LAYOUT
from clipgauge.sources.exports import base_name, land_files, hash_file_name
from clipgauge.sources.folders import list_empty_files, join_path, new_scratch_path
from clipgauge.sources.reuse import materialise
from clipgauge.sources.stored_table import StoredTable
from clipgauge.sources.tables import load_table
from clipgauge.streaming.job import StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_inbox(
    spark: SparkSession, inbox_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a stream with one ``file`` row per new path in a folder, without reading file contents.

    ``maxFileAge`` is raised because Spark tracks paths for only a week by default, then treats redeliveries as new.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files_df = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).load(str(inbox_dir))
    return files_df.select(col("_metadata.file_path").alias("file"))


class DeliveryIngestJob(StreamJob):
    """Ingests each file name in ``inbox_dir`` once, enriching and appending records that meet the view threshold.

    Each batch reads only its own files. File names hashed with ``hash_file_name`` are mapped back to the originals
    using ``names``, a lookup table of distinct ``file_name`` values.
    """

    _SCHEMA = (
        "file_name string, video_id string, trending_date string, title string, channel_title string, "
        "views bigint, engagement bigint, engagement_rate double, publish_hour int"
    )

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        out_dir: str | None = None,
        names: DataFrame | None = None,
    ):
        super().__init__(spark, out_dir)
        self._inbox, self._names = inbox_dir, names
        self._readings = StoredTable(spark, self.path("readings"), self._SCHEMA)
        self._headers = StoredTable(
            spark,
            self.path("headers"),
            "file string, file_name string, names array<string>",
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        csv_files = CsvFiles(repartition_by_hash(self._named(batch_df), "file"))
        execute_concurrently(
            self.spark,
            [
                lambda: self._readings.append(
                    filter_and_enrich(clean(csv_files.read(EXPORT_LAYOUT))), load_id
                ),
                lambda: self._headers.append(csv_files.headers(), load_id),
            ],
        )

    def result(self) -> DataFrame:
        return self._readings.read()

    def report_rejected_files(self) -> None:
        """Write a report of the files received so far that were empty or missing a required column.

        Zero-byte files are marked as processed but never appear in a batch, so they are recorded here.
        """
        unrecorded_df = list_empty_files(self.spark, self._inbox).join(
            self._headers.read(), "file", "left_anti"
        )
        self._headers.append(self._named(unrecorded_df))
        report_rejected_files(
            self._headers.read().selectExpr("file_name AS file", "names"), self.out_dir
        )

    def _named(self, files_df: DataFrame) -> DataFrame:
        files_df = files_df.withColumn("landed_as", base_name(col("file")))
        if self._names is None:
            return files_df.withColumnRenamed("landed_as", "file_name")
        lookup_df = self._names.select(
            "file_name", hash_file_name(col("file_name")).alias("landed_as")
        )
        joined_df = files_df.join(lookup_df, "landed_as", "left")
        return joined_df.select(
            "file", coalesce("file_name", "landed_as").alias("file_name")
        )


def get_first_deliveries(
    archive_df: DataFrame, num_loads: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the first delivery's ``export_id`` per ``file_name``, with a load number assigned in arrival order."""
    earliest_df = archive_df.groupBy("file_name").agg(
        F.min(struct("arrived_at", "export_id")).alias("first")
    )
    ranked_df = rank_within(
        earliest_df.select("file_name", "first.*"), [], ["arrived_at", "export_id"]
    )
    load_number = floor((col("place") - 1) * num_loads / col("group_size"))
    return ranked_df.select("file_name", "export_id", load_number.alias("load"))


def run_stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the archived files into a watched folder in arrival order, and ingest each file name exactly once."""
    archive_df = load_table(spark, data_dir, "video_exports")
    out_dir = out_dir or new_scratch_path(spark, "stream")
    inbox_dir = join_path(out_dir, "inbox")
    deliveries_df = materialise(get_first_deliveries(archive_df))
    job = DeliveryIngestJob(spark, inbox_dir, out_dir, names=deliveries_df)
    for load_number in range(DEFAULT_NUM_BATCHES):
        batch_df = archive_df.join(
            deliveries_df.filter(col("load") == load_number), "export_id", "left_semi"
        )
        land_files(batch_df, hash_file_name(col("file_name")), inbox_dir)
        job.catch_up(watch_inbox(spark, inbox_dir))
    job.report_rejected_files()
    return job.result()
