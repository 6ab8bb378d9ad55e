"""Column expressions and names shared across operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clipgauge.functions.draws import SEED

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(text, lit(""))


def count_words(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(text), lit(WORD)).cast("long")


def uniform_draw(*keys: Column | str, seed: int = SEED) -> Column:
    """Hash the keys and seed to a deterministic uniform value in the open interval (0, 1). Keys may be null."""
    return (shiftrightunsigned(xxhash64(*keys, lit(seed)), 12) + 0.5) / 2**52


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted to handle dots and backticks in their names."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions. Unpack with ``select("row.*")``."""
    return struct(*quoted_columns(df)).alias("row")
