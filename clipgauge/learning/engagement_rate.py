"""Predict a video's engagement rate from features available at publish time."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, concat_ws, lit, log, struct

from clipgauge.learning.terms import title_and_tag_words, with_features
from clipgauge.operators.cleaning import FLAG_COLUMNS
from clipgauge.operators.enrichment import filter_has_video_id, with_stats_day
from clipgauge.operators.sampling import is_training, with_split_name
from clipgauge.plans.readings import load_audience
from clipgauge.sources.reuse import checkpoint

_FEATURE_COLUMNS = (
    "category_id",
    "publish_hour",
    "publish_day",
    "channel_title",
    *FLAG_COLUMNS,
)


def build_publish_time_features(readings: DataFrame) -> DataFrame:
    """Return one row per video with engagement: its ``log_rate`` and feature ``terms`` from its earliest reading."""
    engaged_readings = with_stats_day(filter_has_video_id(readings)).filter(
        col("engagement") > 0
    )
    reading_struct = struct(
        col("stats_day").isNull(), "stats_day", *_FEATURE_COLUMNS, "title", "tags"
    )
    videos = engaged_readings.groupBy("video_id").agg(
        log(avg("engagement_rate")).alias("log_rate"),
        F.min(reading_struct).alias("earliest"),
    )
    categorical_terms = array(
        *(
            concat_ws("=", lit(name), col(name).cast("string"))
            for name in _FEATURE_COLUMNS
        )
    )
    return videos.select("video_id", "log_rate", "earliest.*").select(
        "video_id",
        "log_rate",
        concat(categorical_terms, title_and_tag_words()).alias("terms"),
    )


def predict_engagement_rate(
    readings: DataFrame, num_features: int = 2**16, prior_weight: float = 20.0
) -> DataFrame:
    """Return each video's actual and predicted log rate, using a ridge regression trained on 80% of the videos.

    The L2 penalty is equivalent to ``prior_weight`` videos on which a term has no effect. It shrinks the
    coefficients of rare channels and words, and weakens as the training set grows. Counters are not used as features.
    """
    videos = with_split_name(build_publish_time_features(readings), keys=["video_id"])
    videos = checkpoint(with_features(videos, num_features))
    train = videos.filter(is_training())
    if train_count := train.count():
        ridge = LinearRegression(
            labelCol="log_rate",
            regParam=prior_weight / train_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=25,
        )
        predictions = ridge.fit(train).transform(videos)
    else:
        predictions = videos.withColumn("prediction", lit(0.0))
    return predictions.select("video_id", "split_name", "log_rate", "prediction")


def run_engagement_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every video's engagement rate from its category, channel, timing, title, tags and flags."""
    return predict_engagement_rate(load_audience(spark, data_dir))
