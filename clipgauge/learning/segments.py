"""Cluster channels by reading count, average views and engagement rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from clipgauge.functions.draws import SEED
from clipgauge.plans.readings import load_audience
from clipgauge.sources.reuse import checkpoint

# Avoids log(0) for channels with no engagement.
_RATE_FLOOR = 0.001
# A smaller standard deviation is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def cluster_channels(readings: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each named channel a k-means ``segment`` based on its reading count, average views and average rate.

    All three features span orders of magnitude, so they are log-transformed and standardised before clustering.
    """
    channels = checkpoint(
        readings.dropna(subset="channel_title")
        .groupBy("channel_title")
        .agg(
            count("*").alias("num_records"),
            avg("views").alias("avg_views"),
            avg("engagement_rate").alias("avg_rate"),
        )
    )
    log_features = [
        log("num_records"),
        log("avg_views"),
        log(col("avg_rate") + _RATE_FLOOR),
    ]
    moments = channels.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    if moments[0][0] is None:
        return channels.withColumn("segment", lit(0))

    scaled_features = (
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    )
    channel_vectors = channels.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=SEED, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(channel_vectors).transform(channel_vectors).drop("features")


def run_channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments by reading count, average views and engagement rate."""
    return cluster_channels(load_audience(spark, data_dir))
