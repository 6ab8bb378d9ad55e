"""Checkpoint cleaned readings so multiple consumers can reuse them and interrupted runs can resume."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, octet_length

from clipgauge.operators.enrichment import has_min_views
from clipgauge.operators.parallel import rebalance
from clipgauge.plans.quality import has_bad_title
from clipgauge.plans.readings import load_readings
from clipgauge.sources.folders import join_path, new_scratch_path
from clipgauge.sources.reuse import resume_or_build

DEFAULT_PARTITIONS = 8
_MAX_PARTITION_BYTES = 128 * 2**20
_FIELD_BYTES = 8


def _estimate_partition_count(readings: DataFrame) -> int:
    """Estimate the number of partitions needed to stay within the size limit, with a minimum of eight.

    This costs one scan of the string columns. File sizes are not a reliable estimate: Parquet
    dictionary-encodes repeated strings, but tasks receive the decoded value with every row.
    """
    string_columns = [
        name for name, data_type in readings.dtypes if data_type == "string"
    ]
    fixed_bytes = lit(_FIELD_BYTES * len(readings.columns)).cast("bigint")
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in string_columns), fixed_bytes
    )
    total_bytes = readings.agg(F.sum(row_bytes)).first()[0] or 0
    return max(DEFAULT_PARTITIONS, math.ceil(total_bytes / _MAX_PARTITION_BYTES))


def load_or_create_checkpoint(
    spark: SparkSession, data_dir: str, folder: str, partitions: int | None = None
) -> DataFrame:
    """Return the cleaned readings checkpointed in ``folder``, reading the source only if no complete checkpoint exists.

    Rows are distributed evenly over ``partitions``: by default one per 128 MiB of decoded rows, with a minimum of eight.
    """

    def build() -> DataFrame:
        readings = load_readings(spark, data_dir)
        return rebalance(readings, partitions or _estimate_partition_count(readings))

    return resume_or_build(spark, join_path(folder, "clean_readings"), build)


def compute_category_control_totals(readings: DataFrame) -> DataFrame:
    """Compute per-category control totals for reconciling a checkpoint with its source."""
    return readings.groupBy("category_id").agg(
        count("*").alias("num_records"),
        F.sum("views").alias("total_views"),
        count_if(has_min_views()).alias("kept_rows"),
        count_if(has_bad_title(readings)).alias("bad_titles"),
    )


def run_checkpoint_and_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Create or reuse a checkpoint of the cleaned readings and compute control totals from it."""
    folder = out_dir or new_scratch_path(spark, "checkpoint")
    return compute_category_control_totals(
        load_or_create_checkpoint(spark, data_dir, folder, partitions)
    )
