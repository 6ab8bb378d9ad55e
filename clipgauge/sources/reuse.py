"""Caching and checkpointing helpers for reusing a DataFrame. All of them tolerate executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clipgauge.sources.folders import (
    is_write_complete,
    new_scratch_path,
    get_shared_folder,
)
from clipgauge.sources.sinks import write_snapshot


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed.

    A DataFrame that was already cached is not unpersisted on exit.
    """
    owns_cache = not rows.is_cached
    if owns_cache:
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        if owns_cache:
            rows.unpersist()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet. Unlike ``checkpoint``, this gives column pruning and accurate size stats."""
    return write_snapshot(df, new_scratch_path(df.sparkSession, "table"))


def resume_or_build(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load or build the snapshot in ``folder``. Unlike a plain checkpoint, it survives application restarts.

    ``build`` is called only if no previous run completed the write. Partial output is overwritten.
    """
    if is_write_complete(spark, folder):
        return spark.read.parquet(str(folder))
    return write_snapshot(build(), folder)
