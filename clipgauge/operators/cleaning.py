"""Convert raw text exports into typed readings. Every step is idempotent and preserves all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from clipgauge.functions.parsing import parse_local_timestamp, parse_integer

COUNT_COLUMNS = ("views", "likes", "dislikes", "comment_count")
FLAG_COLUMNS = ("comments_disabled", "ratings_disabled", "video_error_or_removed")
CLEANED_COLUMNS = (*COUNT_COLUMNS, "category_id", "publish_time", *FLAG_COLUMNS)


def _as_string(name: str) -> Column:
    return col(name).cast("string")


def trim_headers(raw: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    return raw.toDF(*(name.strip() for name in raw.columns))


def add_missing_columns(raw: DataFrame) -> DataFrame:
    """Add any missing ``CLEANED_COLUMNS`` as nulls for later steps to fill.

    Matching is case-sensitive: a ``Views`` column is not treated as ``views`` and is overwritten.
    """
    return raw.withColumns(
        {name: lit(None) for name in CLEANED_COLUMNS if name not in raw.columns}
    )


def coerce_counts(raw: DataFrame, columns: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Parse count columns as 64-bit integers. Null, non-digit or overflowing values become 0."""
    return raw.withColumns(
        {name: coalesce(parse_integer(_as_string(name)), lit(0)) for name in columns}
    )


def coerce_category(raw: DataFrame) -> DataFrame:
    """Parse ``category_id`` as a 32-bit integer. Null, non-digit or overflowing values become 0."""
    return raw.withColumn(
        "category_id", coalesce(parse_integer(_as_string("category_id"), "int"), lit(0))
    )


def parse_publish_time(raw: DataFrame) -> DataFrame:
    """Parse the leading timestamp in ``publish_time`` as wall-clock time. Invalid values become null."""
    return raw.withColumn(
        "publish_time", parse_local_timestamp(_as_string("publish_time"))
    )


def fill_flags(raw: DataFrame, columns: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Fill null flags with the string ``False``. Other values pass through as strings."""
    return raw.withColumns(
        {name: coalesce(_as_string(name), lit("False")) for name in columns}
    )


def clean(raw: DataFrame) -> DataFrame:
    """Apply every cleaning step. Other columns pass through, and the plan is a single projection."""
    return (
        raw.transform(trim_headers)
        .transform(add_missing_columns)
        .transform(coerce_counts)
        .transform(coerce_category)
        .transform(parse_publish_time)
        .transform(fill_flags)
    )
