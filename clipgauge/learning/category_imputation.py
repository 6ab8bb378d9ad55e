"""Impute missing video categories with a classifier trained on the titles and tags of labelled videos."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clipgauge.learning.terms import (
    hash_video_terms,
    extract_video_words,
    with_features,
)
from clipgauge.operators.sampling import is_training, with_split_name
from clipgauge.plans.readings import load_readings
from clipgauge.plans.videos import get_primary_categories
from clipgauge.sources.reuse import checkpoint


def impute_categories(readings: DataFrame, num_features: int = 2**16) -> DataFrame:
    """Return each video's primary category, if known, and the category predicted by a naive Bayes model.

    The model is trained on 80% of the labelled videos and has ``num_features`` hashed feature weights per category.
    """
    known_categories = get_primary_categories(readings).withColumnRenamed(
        "category_id", "known_category"
    )
    video_terms = hash_video_terms(extract_video_words(readings), num_features)
    videos = with_split_name(
        video_terms.join(known_categories, "video_id", "left"), keys=["video_id"]
    )
    split_name = when(col("known_category").isNull(), "unlabelled").otherwise(
        col("split_name")
    )
    videos = checkpoint(videos.withColumn("split_name", split_name))
    output_columns = ["video_id", "known_category", "split_name"]

    label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
        videos.filter(is_training())
    )
    if not label_indexer.labels:
        return videos.select(
            *output_columns, lit(None).cast("int").alias("predicted_category")
        )
    videos = with_features(videos, num_features)
    model = NaiveBayes(modelType="complement").fit(
        label_indexer.transform(videos.filter(is_training()))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="guess", labels=label_indexer.labels
    )
    predictions = label_decoder.transform(model.transform(videos))
    return predictions.select(
        *output_columns, col("guess").cast("int").alias("predicted_category")
    )


def run_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each video from its titles and tags."""
    return impute_categories(load_readings(spark, data_dir))
