"""Input table schemas and readers. Each table is stored as ``<name>.parquet`` in the data folder."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error
from pyspark.sql.types import StructType

from clipgauge.sources.folders import join_path, require_inputs

# The columns of a statistics export, in their usual order.
STATS_COLUMNS = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
)

SCHEMAS = {
    "video_stats": ", ".join(f"{name} string" for name in STATS_COLUMNS),
    "video_exports": "export_id bigint, file_name string, arrived_at timestamp_ntz, csv_text string",
    "video_categories": "category_code bigint, category_name string",
    "video_register": "item_id bigint, video_id string",
    "viewers": "user_id bigint, user_name string",
    "viewer_actions": (
        "action_id bigint, user_id bigint, action_type string, action_date string, video_id string, "
        "acted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "video_ratings": "user_id bigint, item_id bigint, rating float, rated_at timestamp_ntz",
}

# Spark reads every file column as nullable, so these NOT NULL constraints are enforced per row at read time.
_NON_NULL_COLUMNS = {"video_ratings": ("user_id", "item_id", "rating")}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data folder."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from ``path`` using the declared schema of ``table_name``."""
    require_inputs(spark, path)
    null_checks = {
        name: coalesce(name, raise_error(f"{table_name}.{name} must not be null"))
        for name in _NON_NULL_COLUMNS.get(table_name, ())
    }
    return (
        spark.read.schema(SCHEMAS[table_name])
        .parquet(str(path))
        .withColumns(null_checks)
    )


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from the data folder by name."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence | dict], table_name: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts using the schema of ``table_name``. Missing keys become null."""
    return spark.createDataFrame(list(rows), SCHEMAS[table_name])


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).filter(lit(False))
