"""Main batch job that builds the five ranked reports and a Parquet snapshot from delivered CSV files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from clipgauge.operators.cleaning import clean
from clipgauge.operators.enrichment import DERIVED_COLUMNS, MIN_VIEWS, filter_and_enrich
from clipgauge.operators.parallel import execute_concurrently
from clipgauge.plans.deliveries import report_rejected_files
from clipgauge.plans.readings import SNAPSHOT_NAME
from clipgauge.plans.reports import REPORTS, Report
from clipgauge.sources.csv_files import CsvFiles
from clipgauge.sources.csv_layout import EXPORT_LAYOUT, CsvLayout
from clipgauge.sources.exports import restore_exports
from clipgauge.sources.folders import join_path, new_scratch_path
from clipgauge.sources.reuse import checkpoint
from clipgauge.sources.sinks import write_snapshot


def read_deliveries(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Read and clean the delivered CSV files, preserving extra columns and reporting rejected files."""
    files = CsvFiles.at(spark, csv_path)
    headers = checkpoint(files.headers())
    report_rejected_files(headers, out_dir)
    return clean(
        files.read(
            EXPORT_LAYOUT.widened(headers, reserved=("file", *DERIVED_COLUMNS))
        ).drop("file")
    )


def write_outputs(
    readings: DataFrame,
    out_dir: str,
    min_views: int = MIN_VIEWS,
    single_files: bool = True,
) -> None:
    """Overwrite the snapshot and the five reports in ``out_dir``.

    The snapshot is written first and also serves as a cache from which each report reads only the columns it needs.
    """
    snapshot = write_snapshot(
        filter_and_enrich(readings, min_views), join_path(out_dir, SNAPSHOT_NAME)
    )
    write_tasks = [
        partial(report.write, report(snapshot), out_dir, single_files)
        for report in REPORTS
    ]
    execute_concurrently(readings.sparkSession, write_tasks)


def export_reports(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    min_views: int = MIN_VIEWS,
    single_files: bool = True,
) -> None:
    """Run the export job. A missing input fails before anything is written, and a rerun overwrites all outputs."""
    write_outputs(
        read_deliveries(spark, csv_path, out_dir), out_dir, min_views, single_files
    )


def summarize_saved_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each record's position, label and sort value in the single-file reports, plus the snapshot row count."""

    def read_report_records(report: Report) -> DataFrame:
        label_column = report.tie_break[0]
        files = CsvFiles.at(spark, join_path(out_dir, report.file_name))
        records = files.read(
            CsvLayout([label_column, report.metric]), number_as="record_no"
        )
        return records.select(
            lit(report.file_name).alias("output_name"),
            "record_no",
            col(label_column).alias("label"),
            col(report.metric).cast("double").alias("sort_value"),
        )

    snapshot = spark.read.parquet(join_path(out_dir, SNAPSHOT_NAME))
    snapshot_summary = snapshot.agg(
        lit(SNAPSHOT_NAME), lit(1), lit(None), count("*").cast("double")
    )
    return reduce(
        DataFrame.union,
        [
            *execute_concurrently(
                spark, [partial(read_report_records, report) for report in REPORTS]
            ),
            snapshot_summary,
        ],
    )


def run_report_export_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export five reports and a snapshot from the archived CSV deliveries, and summarize the outputs."""
    out_dir = out_dir or new_scratch_path(spark, "reports")
    export_reports(spark, restore_exports(spark, data_dir), out_dir)
    return summarize_saved_outputs(spark, out_dir)
