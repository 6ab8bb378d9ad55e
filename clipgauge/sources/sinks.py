"""Writers for reports and snapshots. Each overwrites any existing output at its path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from clipgauge.sources.folders import get_shared_folder

# By default Spark escapes quotes with a backslash and trims whitespace, so values would not round-trip.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV with a header, preserving quotes, commas, line breaks and surrounding whitespace."""
    df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(str(path), mode="overwrite")


def write_report(
    report_df: DataFrame,
    path: str,
    order_by: Sequence[Column],
    single_file: bool = True,
) -> DataFrame:
    """Write a sorted report to a folder as CSV with a header, and return the sorted DataFrame.

    Rows are sorted once, in parallel, and then coalesced into a single file without re-sorting.
    With ``single_file=False``, each partition is written separately and the file names follow the sort order.
    """
    get_shared_folder(report_df.sparkSession)
    sorted_df = report_df.orderBy(*order_by).checkpoint()
    write_csv(sorted_df.coalesce(1) if single_file else sorted_df, path)
    return sorted_df


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back to truncate its lineage."""
    df.write.parquet(str(path), mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(str(path))
