"""Next-day view forecasting for trending videos.

Growth slows as a video ages, and recent growth is a strong predictor of future growth. The model is a small lookup
table of median next-day growth per age and pace (growth rate) bucket in the training data. Buckets with too few
examples fall back to the median for that age, then to the global median.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    exp,
    first,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log,
    log2,
    percentile,
    when,
)

from clipgauge.operators.skew import lookup_join
from clipgauge.plans.readings import load_audience
from clipgauge.plans.videos import compute_daily_peaks
from clipgauge.sources.reuse import checkpoint

_MIN_PACE = 0.001
_MISSING_PACE_BUCKET = 100


def _build_forecast_features(audience: DataFrame) -> DataFrame:
    """Build the ``next_views`` target and log-scale ``age`` and ``pace`` buckets for each video and day.

    Neither feature uses future data. Each video's window partition has one row per day.
    """
    video_window = Window.partitionBy("video_id").orderBy("stats_day")
    age_days = datediff("stats_day", first("stats_day").over(video_window))
    gap_days = datediff("stats_day", lag("stats_day").over(video_window))
    growth = log(col("views") / lag("views").over(video_window)) / gap_days
    pace_bucket = F.round(2 * log2(greatest(growth, lit(_MIN_PACE))))
    has_next_day = datediff(lead("stats_day").over(video_window), "stats_day") == 1
    return compute_daily_peaks(audience).select(
        "video_id",
        "stats_day",
        "views",
        when(has_next_day, lead("views").over(video_window)).alias("next_views"),
        floor(2 * log2(age_days + 1)).alias("age"),
        when(growth.isNull(), _MISSING_PACE_BUCKET)
        .otherwise(pace_bucket)
        .cast("int")
        .alias("pace"),
    )


def _compute_median_growth(examples: DataFrame, min_examples: int) -> DataFrame:
    """Compute median log growth per age and pace, per age, and overall. Rounding keeps the histograms small."""
    growth = F.round(log(col("next_views") / col("views")), 3).alias("growth")
    return (
        examples.groupBy("age", "pace", growth)
        .count()
        .rollup("age", "pace")
        .agg(
            percentile("growth", 0.5, col("count")).alias("growth"),
            F.sum("count").alias("examples"),
        )
        .filter(col("examples") >= min_examples)
    )


def forecast_views(
    audience: DataFrame, test_days: int = 28, min_examples: int = 8
) -> DataFrame:
    """Return a next-day view ``forecast`` for each video and day, with the actual ``next_views`` if known.

    The latest ``test_days`` days are held out from training, including as targets for the previous day. Without
    enough training data, the forecast equals the current views.
    """
    features = checkpoint(_build_forecast_features(audience))
    test_dates = (
        features.select("stats_day")
        .distinct()
        .orderBy(desc("stats_day"))
        .limit(test_days)
    )
    first_test_day = lit(test_dates.agg(F.min("stats_day")).first()[0]).cast("date")
    examples = features.filter(
        col("next_views").isNotNull() & (date_add("stats_day", 1) < first_test_day)
    )
    model = checkpoint(_compute_median_growth(examples, min_examples))

    by_pace = model.filter("pace IS NOT NULL").selectExpr(
        "age", "pace", "growth AS by_pace"
    )
    by_age = model.filter("pace IS NULL AND age IS NOT NULL").selectExpr(
        "age", "growth AS by_age"
    )
    global_median = model.filter("age IS NULL").agg(F.max("growth")).scalar()
    joined = lookup_join(
        lookup_join(features, by_pace, ["age", "pace"], "left"), by_age, "age", "left"
    )
    return joined.select(
        "video_id",
        "stats_day",
        when(col("stats_day") < first_test_day, "train")
        .otherwise("test")
        .alias("split_name"),
        "views",
        "next_views",
        (
            col("views") * exp(coalesce("by_pace", "by_age", global_median, lit(0.0)))
        ).alias("forecast"),
    )


def run_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day views for each trending video, holding out the latest four weeks as the test set."""
    return forecast_views(load_audience(spark, data_dir))
