"""Ingestion and auditing of statistics delivered as CSV files."""

import logging
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, datediff, sha2, when
from pyspark.sql.pandas.types import from_arrow_type

from clipgauge.functions.parsing import is_non_empty
from clipgauge.operators.cleaning import clean
from clipgauge.operators.enrichment import filter_and_enrich
from clipgauge.operators.skew import salted_join
from clipgauge.plans.readings import load_audience
from clipgauge.plans.videos import compute_daily_peaks
from clipgauge.sources.csv_files import CsvFiles
from clipgauge.sources.csv_layout import EXPORT_LAYOUT, missing_columns
from clipgauge.sources.csv_records import read_header, text_records
from clipgauge.sources.exports import parse_export_id, restore_exports
from clipgauge.sources.folders import join_path, new_scratch_path
from clipgauge.sources.reuse import checkpoint
from clipgauge.sources.sinks import write_csv
from clipgauge.sources.tables import STATS_COLUMNS, load_table

REJECTED_FILES_REPORT = "rejected_files.csv"

_RECORD_COUNT_FIELDS = ("num_records", "short_records", "long_records")
_FILE_PROFILE_TYPE = pa.struct(
    {"names": pa.list_(pa.string())} | dict.fromkeys(_RECORD_COUNT_FIELDS, pa.int64())
)
_log = logging.getLogger(__name__)


def report_rejected_files(headers: DataFrame, out_dir: str) -> None:
    """Write a report of files that are empty or lack a required column, so that none is silently dropped."""
    path = join_path(out_dir, REJECTED_FILES_REPORT)
    write_csv(EXPORT_LAYOUT.rejections(headers).hint("rebalance"), path)
    _log.info("Files that gave no rows are listed in %s", path)


def ingest_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Read all valid files into ``file`` and the statistics columns as strings, and report rejected files."""
    files = CsvFiles.at(spark, csv_path)
    report_rejected_files(files.headers(), out_dir)
    return files.read(EXPORT_LAYOUT)


def conform_exports(exports: DataFrame) -> DataFrame:
    """Parse and clean the records of archived exports, keeping each export's other columns."""
    return clean(EXPORT_LAYOUT.parse(exports, "csv_text"))


def _profile_csv(csv_text: Column) -> Column:
    """Return a file's header, total record count, and counts of records with too few and too many fields."""

    def profile_file(file: pa.Scalar) -> tuple:
        records = text_records(file)
        header = read_header(records) or []
        widths = Counter(map(len, records))
        num_short = sum(count for width, count in widths.items() if width < len(header))
        return (
            header if file.is_valid else None,
            widths.total(),
            num_short,
            widths.total() - num_short - widths[len(header)],
        )

    @arrow_udf(from_arrow_type(_FILE_PROFILE_TYPE))
    def profile_files(files: pa.Array) -> pa.Array:
        return pa.array(map(profile_file, files), _FILE_PROFILE_TYPE)

    return profile_files(csv_text)


def audit_export_files(exports: DataFrame) -> DataFrame:
    """Return each export's status, missing columns, ragged record counts and the export it duplicates, if any.

    Files are profiled map-side and duplicates are detected by SHA-256, so file contents are never shuffled.
    """
    csv_text = when(is_non_empty("csv_text"), col("csv_text"))
    profiles = exports.select(
        "export_id",
        sha2(csv_text, 256).alias("digest"),
        _profile_csv(csv_text).alias("shape"),
    )
    files = checkpoint(
        profiles.select(
            "export_id",
            EXPORT_LAYOUT.status(col("shape.names")).alias("status"),
            missing_columns(col("shape.names"), STATS_COLUMNS).alias("missing_columns"),
            *(f"shape.{name}" for name in _RECORD_COUNT_FIELDS),
            "digest",
        )
    )
    originals = files.groupBy("digest").agg(F.min("export_id").alias("original"))
    copy_of = when(col("original") < col("export_id"), col("original"))
    return salted_join(files, originals, "digest", "left").select(
        *files.columns[:-1], copy_of.alias("copy_of")
    )


def reconcile_deliveries(exports: DataFrame, audience: DataFrame) -> DataFrame:
    """Count the video-days that merging each export would add, leave unchanged, increase or decrease.

    Video-days are compared by maximum views. ``days_late`` is the delay from an export's last day to its arrival.
    Exports without a usable reading are omitted; use ``audit_export_files`` to see why.
    """
    delivered = filter_and_enrich(
        conform_exports(exports.select("export_id", "arrived_at", "csv_text"))
    )
    incoming_peaks = checkpoint(
        compute_daily_peaks(delivered, by=["export_id", "arrived_at"]).drop(
            "engagement"
        )
    )
    existing_peaks = compute_daily_peaks(audience).select(
        "video_id", "stats_day", col("views").alias("known_views")
    )
    return (
        salted_join(incoming_peaks, existing_peaks, ["video_id", "stats_day"], "left")
        .groupBy("export_id")
        .agg(
            F.min("stats_day").alias("first_day"),
            F.max("stats_day").alias("last_day"),
            datediff(F.max("arrived_at").cast("date"), F.max("stats_day")).alias(
                "days_late"
            ),
            count_if(col("known_views").isNull()).alias("added"),
            count_if(col("views") == col("known_views")).alias("confirmed"),
            count_if(col("views") > col("known_views")).alias("raised"),
            count_if(col("views") < col("known_views")).alias("lowered"),
        )
    )


def run_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files with differing schemas into one table of strings, and report rejected files."""
    raw = ingest_csv(
        spark,
        restore_exports(spark, data_dir),
        out_dir or new_scratch_path(spark, "ingest"),
    )
    return raw.select(parse_export_id(col("file")).alias("export_id"), *STATS_COLUMNS)


def run_conform_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform exports with padded headers and missing columns to a single typed schema."""
    return conform_exports(
        load_table(spark, data_dir, "video_exports").select("export_id", "csv_text")
    )


def run_export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every export file for missing columns, ragged records and duplicate delivery."""
    return audit_export_files(load_table(spark, data_dir, "video_exports"))


def run_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every export against ``video_stats`` before merging, and report its arrival delay."""
    return reconcile_deliveries(
        load_table(spark, data_dir, "video_exports"), load_audience(spark, data_dir)
    )
