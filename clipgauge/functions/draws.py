"""Deterministic uniform values in [0, 1) for sampling and train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring

SEED = 42


def deterministic_uniform(keys: Sequence[str], seed: int = SEED) -> Column:
    """Hash the key columns to a value in [0, 1) that is reproducible across engines and partitionings.

    The value is the first 32 bits of the MD5 of ``<seed>:<key>:<key>...`` divided by 2**32, or null if
    any key is null.
    """
    parts = [part for key in keys for part in (lit(":"), col(key).cast("string"))]
    digest = md5(concat(lit(str(seed)), *parts))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32
