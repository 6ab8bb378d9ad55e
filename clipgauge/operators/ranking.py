"""Rank rows within groups without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from clipgauge.operators.skew import lookup_join
from clipgauge.sources.reuse import checkpoint

Order = Sequence[Column | str]


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per group, comparing ``order_cols`` lexicographically with nulls lowest.

    Uses an aggregation, so rows are reduced map-side first. ``extra_aggs`` are computed alongside it.
    """
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_winner"), *extra_aggs
    )
    return max_rows.select(
        *("_winner.*" if name == "_winner" else name for name in max_rows.columns)
    )


def top_overall(df: DataFrame, order_cols: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``place`` column. Each task emits only its local top ``k``."""
    top_k = df.orderBy(*order_cols).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*order_cols)).alias("place"), "*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their 1-based rank as ``place``.

    Spark rewrites the filter as a window group limit before the shuffle, so each task emits at most ``k``
    rows per group. Falls back to ``rank_within`` when ``k`` exceeds the threshold for that optimisation.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
        )
        return ranked.filter(col("place") <= k)
    top_k = rank_within(df, keys, order_cols).filter(col("place") <= k)
    return top_k.select(*df.columns, col("place").cast("int"))


def rank_within(
    df: DataFrame, keys: Sequence[str], order_cols: Order, total: str | None = None
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``.

    If ``total`` names a column, also add its cumulative sum as ``running_total`` and group sum as ``group_total``.

    Range partitioning splits large groups into sorted, evenly sized slices. The per-group window runs over
    just one summary row per slice to compute each slice's offset. ``order_cols`` should break ties, since
    rows with equal sort keys cannot be split across partitions.
    """
    # Range bounds are resampled on every execution, so checkpoint to give both consumers the same slices.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_cols)
        .sortWithinPartitions(*keys, *order_cols)
        .withColumns(
            {"_partition": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    ).withColumn("_slice", struct(*keys, "_partition"))

    weight = col(total) if total else lit(0)
    group_window = Window.partitionBy(*(col("_slice")[name] for name in keys))
    preceding_window = group_window.orderBy("_slice._partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = checkpoint(
        partitioned.groupBy("_slice")
        .agg(
            count("*").alias("size"),
            F.sum(weight).alias("weight"),
            F.min("_row").alias("_first_row"),
        )
        .select(
            "_slice",
            "_first_row",
            coalesce(F.sum("size").over(preceding_window), lit(0)).alias(
                "_rows_before"
            ),
            coalesce(F.sum("weight").over(preceding_window), lit(0)).alias(
                "_weight_before"
            ),
            F.sum("size").over(group_window).alias("group_size"),
            F.sum("weight").over(group_window).alias("group_total"),
        )
    )

    new_cols = [
        (col("_rows_before") + col("_row") - col("_first_row") + 1).alias("place"),
        "group_size",
    ]
    if total:
        running_window = (
            Window.partitionBy("_slice")
            .orderBy("_row")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        new_cols += [
            (col("_weight_before") + F.sum(weight).over(running_window)).alias(
                "running_total"
            ),
            "group_total",
        ]
    return lookup_join(partitioned, slice_offsets, "_slice", hot={}).select(
        *df.columns, *new_cols
    )


def ranked_quantile(value_col: str, quantile: float) -> Column:
    """Build an exact, linearly interpolated quantile aggregate for ``rank_within`` output ordered by ``value_col``."""
    position = (col("group_size") - 1) * quantile
    lower = F.max(when(col("place") - 1 == floor(position), col(value_col)))
    upper = F.max(when(col("place") - 1 == ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))
