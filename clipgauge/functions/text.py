"""Tokenizers for titles and tags. Each tokenizes the full text into an array, or returns null for null input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)


def words(text: Column, min_length: int = 2) -> Column:
    """Extract lowercase tokens of Unicode letters, numbers and underscores: ``Café_24`` is one token."""
    return regexp_extract_all(
        lower(text), lit(rf"[\p{{L}}\p{{N}}_]{{{min_length},}}"), 0
    )


def keywords(text: Column, min_length: int = 2) -> Column:
    """Extract lowercase ASCII alphanumeric tokens: ``Café_24`` yields ``caf`` and ``24``.

    Non-ASCII characters are replaced with spaces before lowercasing, because a few of them, such as the
    Kelvin sign, would otherwise become ASCII letters.
    """
    ascii_only = regexp_replace(text, r"\P{ASCII}+", " ")
    return regexp_extract_all(lower(ascii_only), lit(f"[a-z0-9]{{{min_length},}}"), 0)


def tag_set(tags: Column) -> Column:
    """Return the distinct tags in a pipe-delimited list, lowercased and trimmed of spaces."""
    return array_distinct(
        regexp_extract_all(lower(tags), lit("[^| ](?:[^|]*[^| ])?"), 0)
    )
