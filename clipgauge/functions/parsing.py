"""Strict parsers for exported text. Malformed input yields null instead of raising an error.

``try_cast`` alone is too lenient for this data: it accepts signs, padding and partial dates. The
regexes validate the format, and the cast then rejects overflow and invalid dates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring, when

# Reject year zero, which Spark would parse even though it is not a valid calendar year.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-5][0-9]:[0-5][0-9]"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits as an integer, returning null on overflow. One trailing line break is allowed."""
    return when(text.rlike("^[0-9]+$"), text.try_cast(data_type))


def parse_local_timestamp(text: Column) -> Column:
    """Parse the first 19 characters as a ``timestamp_ntz``. Fractional seconds and zone offsets are ignored."""
    return when(
        text.rlike(f"^{_DATE_PATTERN}[T ]{_TIME_PATTERN}"),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_boolean(flag: Column) -> Column:
    """Parse ``true`` (ASCII case-insensitive) as true and anything else, including null, as false."""
    return coalesce(flag.rlike(r"(?i)^true\z"), lit(False))


def is_non_empty(column: str) -> Column:
    """Check that a string column is neither null nor empty. Whitespace counts as non-empty."""
    text = col(column)
    return text.isNotNull() & (text != "")
