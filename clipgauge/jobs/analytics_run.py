"""End-to-end pipeline that builds all reports, checks and recommendations from deliveries, activity and ratings."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, lit

from clipgauge.jobs.report_export import read_deliveries, write_outputs
from clipgauge.operators.parallel import execute_concurrently
from clipgauge.operators.sampling import sample_rows
from clipgauge.plans.categories import category_labels
from clipgauge.plans.quality import count_bad_titles
from clipgauge.plans.titles import get_top_words, count_words
from clipgauge.recommender.serving import RECOMMENDATIONS_NAME, train_and_recommend
from clipgauge.sources.exports import restore_exports
from clipgauge.sources.folders import join_path, require_inputs, new_scratch_path
from clipgauge.sources.reuse import checkpoint, materialise
from clipgauge.sources.sinks import write_report, write_snapshot
from clipgauge.sources.tables import read_table, table_path

SUMMARY_SCHEMA = (
    "raw_rows bigint, bad_titles bigint, distinct_words bigint, category_ids bigint, sampled_rows bigint, "
    "kept_rows bigint, inner_rows bigint, left_rows bigint, rmse double"
)


@dataclass(frozen=True)
class RunInputs:
    """Paths to the pipeline's CSV deliveries and three Parquet input tables."""

    csv_path: str
    viewers_path: str
    actions_path: str
    ratings_path: str


def execute_analytics_pipeline(
    spark: SparkSession, inputs: RunInputs, out_dir: str, single_files: bool = True
) -> DataFrame:
    """Write all outputs to ``out_dir`` and return the one-row summary, which is written last.

    All inputs are checked before anything is written. Outputs are overwritten, so an interrupted run can
    simply be restarted. The statistics, activity and ratings steps are independent and run concurrently.
    """
    require_inputs(spark, *astuple(inputs))
    viewers = read_table(spark, inputs.viewers_path, "viewers")
    actions = read_table(spark, inputs.actions_path, "viewer_actions")
    ratings = read_table(spark, inputs.ratings_path, "video_ratings")
    statistics, join_sizes, rmse = execute_concurrently(
        spark,
        [
            lambda: _write_statistics_reports(
                spark, inputs.csv_path, out_dir, single_files
            ),
            lambda: compute_activity_join_sizes(viewers, actions).first().asDict(),
            lambda: _write_recommendations(ratings, out_dir),
        ],
    )
    summary = spark.createDataFrame(
        [{**statistics, **join_sizes, "rmse": rmse}], SUMMARY_SCHEMA
    )
    write_report(summary, join_path(out_dir, "run_summary.csv"), [asc("raw_rows")])
    return summary


def compute_activity_join_sizes(viewers: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the row counts of the inner and left joins of viewers with actions, using only per-user counts."""
    viewer_counts = viewers.groupBy("user_id").agg(count("*").alias("names"))
    action_counts = actions.groupBy("user_id").agg(count("*").alias("actions"))
    join_sizes = viewer_counts.join(action_counts, "user_id", "left").agg(
        F.sum(col("names") * col("actions")).alias("inner_rows"),
        F.sum(col("names") * coalesce("actions", lit(1))).alias("left_rows"),
    )
    return join_sizes.fillna(0)


def _write_statistics_reports(
    spark: SparkSession, csv_path: str, out_dir: str, single_files: bool
) -> dict[str, int]:
    # Checkpoint the cleaned rows as Parquet so each consumer benefits from column pruning.
    readings = materialise(read_deliveries(spark, csv_path, out_dir))
    _, quality_counts, sampled_row_count, distinct_word_count, category_count = (
        execute_concurrently(
            spark,
            [
                lambda: write_outputs(readings, out_dir, single_files=single_files),
                lambda: count_bad_titles(readings).first(),
                lambda: sample_rows(readings).count(),
                lambda: _write_word_counts(readings, out_dir),
                lambda: _write_category_labels(readings, out_dir),
            ],
        )
    )
    return {
        "raw_rows": quality_counts.total_rows,
        "bad_titles": quality_counts.bad_titles,
        "kept_rows": quality_counts.kept_rows,
        "sampled_rows": sampled_row_count,
        "distinct_words": distinct_word_count,
        "category_ids": category_count,
    }


def _write_word_counts(readings: DataFrame, out_dir: str) -> int:
    word_counts = checkpoint(count_words(readings))
    write_report(
        get_top_words(word_counts),
        join_path(out_dir, "top_title_words.csv"),
        [asc("place")],
    )
    return word_counts.count()


def _write_category_labels(readings: DataFrame, out_dir: str) -> int:
    labels = checkpoint(category_labels(readings))
    write_report(
        labels,
        join_path(out_dir, "category_labels.csv"),
        [asc("category_id")],
        single_file=False,
    )
    return labels.count()


def _write_recommendations(ratings: DataFrame, out_dir: str) -> float | None:
    recommendations, rmse = train_and_recommend(ratings)
    write_snapshot(recommendations, join_path(out_dir, RECOMMENDATIONS_NAME))
    return rmse


def run_full_analytics_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all reports, checks and recommendations from the input tables and return a one-row summary."""
    table_paths = [
        table_path(data_dir, table)
        for table in ("viewers", "viewer_actions", "video_ratings")
    ]
    require_inputs(spark, *table_paths)
    inputs = RunInputs(restore_exports(spark, data_dir), *table_paths)
    return execute_analytics_pipeline(
        spark, inputs, out_dir or new_scratch_path(spark, "analytics")
    )
