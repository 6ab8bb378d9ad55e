"""Resolve CSV columns by name against each file's header."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    explode,
    lit,
    lower,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clipgauge.sources.csv_records import Record, read_header, text_records
from clipgauge.sources.tables import STATS_COLUMNS

Opener = Callable[[pa.Scalar], Iterator[Record]]

_BATCH_CHARACTERS = 2**21


def missing_columns(names: Column, expected: Iterable[str]) -> Column:
    """Return the ``expected`` columns missing from the header ``names`` as a sorted, comma-separated string."""
    return array_join(
        array_except(lit(sorted(expected)).cast("array<string>"), names), ","
    )


@dataclass(frozen=True)
class CsvLayout:
    """The columns to read from files whose headers differ in order, whitespace and completeness.

    ``columns`` are matched exactly and ``further`` columns case-insensitively. A file missing a ``required``
    column produces no rows. Values remain unmodified strings; empty fields, missing columns and the missing
    trailing fields of a short record become null.
    """

    columns: Sequence[str]
    required: Sequence[str] = ()
    further: Sequence[str] = ()

    def status(self, names: Column) -> Column:
        """Return ``empty`` if there is no header, ``rejected`` if a required column is missing, else ``accepted``."""
        is_missing_required = missing_columns(names, self.required) != ""
        return (
            when(names.isNull(), "empty")
            .when(is_missing_required, "rejected")
            .otherwise("accepted")
        )

    def rejections(self, headers: DataFrame) -> DataFrame:
        """Return the empty and rejected files among ``(file, names)`` rows, with their status and missing columns."""
        names = col("names")
        statuses = headers.select(
            "file",
            self.status(names).alias("status"),
            missing_columns(names, self.required).alias("lacks"),
        )
        return statuses.filter(col("status") != "accepted")

    def widened(self, headers: DataFrame, reserved: Iterable[str] = ()) -> "CsvLayout":
        """Extend the layout with the accepted files' extra columns, skipping existing and reserved names (ignoring case)."""
        excluded_names = [name.lower() for name in ("", *self.columns, *reserved)]
        extra_columns = (
            headers.filter(self.status(col("names")) == "accepted")
            .select(explode("names").alias("name"))
            .filter(~lower("name").isin(excluded_names))
            .groupBy(lower("name"))
            .agg(F.min("name").alias("name"))
        )
        return replace(
            self, further=sorted(column.name for column in extra_columns.collect())
        )

    def parse(
        self,
        files: DataFrame,
        source_col: str,
        read_records: Opener = text_records,
        record_number_col: str | None = None,
    ) -> DataFrame:
        """Parse ``source_col``, which by default holds whole file contents, into one row per record and drop it.

        Records are streamed within the input row's partition, without a shuffle. If set, ``record_number_col`` names
        a final column holding the 1-based record number within each file.
        """
        passthrough_schema = files.drop(source_col).schema
        csv_fields = [
            StructField(name, StringType()) for name in (*self.columns, *self.further)
        ]
        schema = StructType(
            [
                *passthrough_schema,
                *csv_fields,
                *(
                    [StructField(record_number_col, LongType())]
                    if record_number_col
                    else []
                ),
            ]
        )

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in self._chunks(map(read_records, batch[source_col])):
                    file_indices, record_numbers, values = zip(*rows)
                    string_arrays = (
                        pa.array(column, pa.string())
                        for column in list(zip(*values))[:-1]
                    )
                    columns = [
                        batch[name].take(file_indices)
                        for name in passthrough_schema.names
                    ]
                    columns += [
                        pc.if_else(pc.equal(column, ""), None, column)
                        for column in string_arrays
                    ]
                    yield pa.record_batch(
                        columns
                        + ([pa.array(record_numbers)] if record_number_col else []),
                        schema.names,
                    )

        return files.mapInArrow(parse_batches, schema)

    def _chunks(self, files: Iterable[Iterator[Record]]) -> Iterator[list[tuple]]:
        """Yield size-bounded lists of ``(file_index, record_number, values)`` tuples."""
        rows, size = [], 0
        for file_index, records in enumerate(files):
            for record_number, values in enumerate(self._values(records), start=1):
                rows.append((file_index, record_number, values))
                size += len("".join(values)) + len(values)
                if size > _BATCH_CHARACTERS:
                    yield rows
                    rows, size = [], 0
        if rows:
            yield rows

    def _values(self, records: Iterator[Record]) -> Iterator[tuple[str, ...]]:
        """Return each record's fields in layout order, followed by the empty sentinel field used for missing columns."""
        names = read_header(records)
        if names is None or not set(self.required) <= set(names):
            return iter(())
        position_by_name = {
            name: position for position, name in reversed(list(enumerate(names)))
        }
        position_by_lower_name = {
            name.lower(): position for name, position in position_by_name.items()
        }
        positions = [position_by_name.get(name, -1) for name in self.columns]
        positions += [
            position_by_lower_name.get(name.lower(), -1) for name in self.further
        ]
        select_fields = itemgetter(*positions, -1)
        padding = [""] * len(names)
        return (select_fields(record + padding) for record in records)


EXPORT_LAYOUT = CsvLayout(
    STATS_COLUMNS, required=("video_id", "title", "channel_title")
)
