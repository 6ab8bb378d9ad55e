"""Parallelism helpers for repartitioning data and running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def rebalance(df: DataFrame, num_partitions: int = 8) -> DataFrame:
    """Distribute rows evenly across ``num_partitions`` using round-robin partitioning."""
    return df.repartition(num_partitions)


def repartition_by_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a stage that is expensive for its input size.

    Adaptive query execution sizes tasks by input bytes and would otherwise coalesce the stage into too few.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def execute_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 5
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
