"""Read CSV files with headers into string columns, from a file, folder or glob."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from clipgauge.sources.csv_layout import CsvLayout
from clipgauge.sources.csv_records import file_records, read_header
from clipgauge.sources.folders import (
    list_empty_files,
    list_non_empty_files,
    require_inputs,
)

_CSV_READ_OPTIONS = {"header": True, "multiLine": True, "escape": '"'}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings. Quoted fields may span lines.

    Use ``CsvFiles`` for files whose headers differ.
    """
    require_inputs(spark, path)
    return spark.read.csv(str(path), **_CSV_READ_OPTIONS)


@dataclass(frozen=True)
class CsvFiles:
    """CSV files with per-file headers, listed in a DataFrame with one ``file`` URI per row.

    Each file is streamed once by a single task in bounded memory. Other columns are passed through.
    Zero-byte files may be listed separately in ``empty``.
    """

    files: DataFrame
    empty: DataFrame | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """List the files at ``path``, including empty ones."""
        return cls(list_non_empty_files(spark, path), list_empty_files(spark, path))

    def read(self, layout: CsvLayout, number_as: str | None = None) -> DataFrame:
        """Read the accepted files into one row per record, with ``file`` and the layout's columns."""
        return layout.parse(
            self.files.withColumn("_uri", col("file")), "_uri", file_records, number_as
        )

    def headers(self) -> DataFrame:
        """Return each ``file`` with its header ``names`` (null if it has no records), reading only the start of the file."""

        @arrow_udf("array<string>")
        def read_column_names(uris: pa.Array) -> pa.Array:
            return pa.array(
                [read_header(file_records(uri)) for uri in uris], pa.list_(pa.string())
            )

        headers_df = self.files.withColumn(
            "names", read_column_names.asNondeterministic()("file")
        )
        return (
            headers_df
            if self.empty is None
            else headers_df.unionByName(self.empty, allowMissingColumns=True)
        )
