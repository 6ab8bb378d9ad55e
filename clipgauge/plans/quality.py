"""Input data quality checks: row counts, type coercions and referential integrity."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from clipgauge.functions.parsing import (
    is_non_empty,
    parse_local_timestamp,
    parse_integer,
)
from clipgauge.operators.cleaning import CLEANED_COLUMNS, COUNT_COLUMNS, FLAG_COLUMNS
from clipgauge.operators.enrichment import MIN_VIEWS, has_min_views
from clipgauge.plans.readings import load_readings
from clipgauge.sources.folders import join_path, new_scratch_path
from clipgauge.sources.sinks import write_snapshot
from clipgauge.sources.tables import load_table

# Each entry is (table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("video_stats", "video_id", "video_register"),
    ("viewer_actions", "user_id", "viewers"),
    ("viewer_actions", "video_id", "video_stats"),
    ("video_ratings", "user_id", "viewers"),
    ("video_ratings", "item_id", "video_register"),
)


def has_bad_title(df: DataFrame) -> Column:
    """Return whether a row's title is null or empty. Always true if ``df`` has no string column ``title``."""
    return ~is_non_empty("title") if ("title", "string") in df.dtypes else lit(True)


def count_bad_titles(readings: DataFrame, min_views: int = MIN_VIEWS) -> DataFrame:
    """Return one row counting all readings, those with a bad title, and those that meet the minimum view count."""
    return readings.agg(
        count("*").alias("total_rows"),
        count_if(has_bad_title(readings)).alias("bad_titles"),
        count_if(has_min_views(min_views)).alias("kept_rows"),
    )


def _is_valid(col_name: str) -> Column:
    """Return whether a non-null raw value is in a format that cleaning accepts."""
    raw_value = col(col_name)
    if col_name in FLAG_COLUMNS:
        return raw_value.isin("True", "False")
    if col_name == "publish_time":
        return parse_local_timestamp(raw_value).isNotNull()
    return parse_integer(
        raw_value, "bigint" if col_name in COUNT_COLUMNS else "int"
    ).isNotNull()


def audit_coercions(raw: DataFrame, min_views: int = MIN_VIEWS) -> DataFrame:
    """Count null, valid and invalid values per cleaned column in a single pass.

    ``reaching_reports`` counts null and invalid values in rows that meet the minimum view count. These are
    replaced with defaults that silently affect the averages.
    """
    meets_min_views = coalesce(parse_integer(col("views")), lit(0)) >= min_views
    validity_flags = (
        when(col(name).isNotNull(), _is_valid(name)).alias(name)
        for name in CLEANED_COLUMNS
    )
    validity_counts = raw.groupBy(
        meets_min_views.alias("is_kept"), *validity_flags
    ).count()

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count_where(col(name).isNull()).alias("null_values"),
            count_where(col(name)).alias("valid_values"),
            count_where(~col(name)).alias("invalid_values"),
            count_where(col("is_kept") & ~col(name).eqNullSafe(True)).alias(
                "reaching_reports"
            ),
        )
        for name in CLEANED_COLUMNS
    )
    return validity_counts.agg(array(*column_stats).alias("tallies")).select(
        inline("tallies")
    )


def get_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows that contain an invalid value, with the failing columns listed in ``invalid_columns``."""
    invalid_cols = concat_ws(
        ",",
        *(
            when(col(name).isNotNull() & ~_is_valid(name), name)
            for name in CLEANED_COLUMNS
        )
    )
    return raw.withColumn("invalid_columns", invalid_cols).filter(
        col("invalid_columns") != ""
    )


def check_referential_integrity(
    df: DataFrame, key: str, parent_df: DataFrame
) -> DataFrame:
    """Return one row counting all rows, null keys, and orphaned rows and keys with no match in ``parent_df``."""
    key_counts = df.groupBy(key).agg(count("*").alias("uses"))
    parent_keys = parent_df.select(key).distinct().withColumn("is_listed", lit(True))
    is_orphan = col(key).isNotNull() & col("is_listed").isNull()
    coverage = key_counts.join(parent_keys, key, "left").agg(
        F.sum("uses").alias("total_rows"),
        F.sum(when(col(key).isNull(), col("uses"))).alias("null_rows"),
        F.sum(when(is_orphan, col("uses"))).alias("unknown_rows"),
        count_if(is_orphan).alias("unknown_ids"),
    )
    return coverage.fillna(0)


def run_bad_title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings without a usable title, along with row counts before and after the views filter."""
    return count_bad_titles(load_readings(spark, data_dir))


def run_coercion_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count missing and invalid values per column, and write the invalid rows to a quarantine directory."""
    raw = load_table(spark, data_dir, "video_stats")
    write_snapshot(
        get_invalid_rows(raw),
        join_path(out_dir or new_scratch_path(spark, "audit"), "quarantine"),
    )
    return audit_coercions(raw)


def run_id_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose video, item or user id is missing from the parent table."""
    audits = (
        check_referential_integrity(
            load_table(spark, data_dir, table), key, load_table(spark, data_dir, parent)
        ).select(
            lit(table).alias("table_name"),
            lit(key).alias("column_name"),
            lit(parent).alias("listed_in"),
            "*",
        )
        for table, key, parent in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, audits)
