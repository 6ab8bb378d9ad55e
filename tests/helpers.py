"""Helpers for building small test tables and comparing results."""

import csv
import hashlib
import itertools
import math
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipgauge.definitions import load_sql_definition
from clipgauge.operators.cleaning import clean
from clipgauge.operators.enrichment import filter_and_enrich
from clipgauge.sources.tables import SCHEMAS, table_path


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts using a Spark DDL schema. Missing keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows):
    """Build a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_readings(spark, rows):
    """Build cleaned ``video_stats`` rows from dicts. Input values are cast to strings, and views default to 1000."""
    raw_rows = [
        {
            key: str(value)
            for key, value in {"views": 1000, **row}.items()
            if value is not None
        }
        for row in rows
    ]
    return clean(make_df(spark, "video_stats", raw_rows))


def make_audience(spark, rows):
    """Build rows with ``make_readings``, then filter and enrich them."""
    return filter_and_enrich(make_readings(spark, rows))


def draw(*keys) -> float:
    """Compute the deterministic hash-based sampling value in [0, 1) for the given keys, without Spark."""
    return (
        int(hashlib.md5(":".join(map(str, (42, *keys))).encode()).hexdigest()[:8], 16)
        / 2**32
    )


def read_csv_records(csv_dir) -> list[list[str]]:
    """Read a CSV directory's part files in order with Python's ``csv`` reader, skipping headers."""
    records = []
    for part_file in sorted(Path(csv_dir).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as stream:
            records += list(csv.reader(stream))[1:]
    return records


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each input table found in ``data_dir``."""
    # Import locally: streaming callback threads outlive this module, and DuckDB complains if still referenced at exit.
    import duckdb

    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(table_path(data_dir, table))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def _to_arrow(table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def rows_of(table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(table, expected, ordered: bool = False) -> None:
    """Assert that the table has exactly the expected rows, including duplicates, within floating-point tolerance."""
    actual, expected = rows_of(table), [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_definition(table, query_name: str, data_dir) -> None:
    """Assert that the table's columns, types and rows match the result of the query's SQL definition."""
    actual = _to_arrow(table)
    expected = (
        connect_duckdb(data_dir).sql(load_sql_definition(query_name)).to_arrow_table()
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows(actual, rows_of(expected))


@contextmanager
def settings(spark, values: dict):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(table) -> str:
    """Return the physical plan as printed by ``explain``."""
    return table._jdf.queryExecution().executedPlan().toString()


def inject_crash(
    monkeypatch, target, name: str, call_number: int = 1, after_call: bool = False
) -> None:
    """Raise ``SimulatedCrash`` on the given call to ``target.name``: before it runs, or after if ``after_call``."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after_call:
            original(*args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(target, name, wrapper)


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
