"""Extract terms from video titles and tags, and hash them into fixed-size feature vectors."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    explode_outer,
    pmod,
    when,
    xxhash64,
)

from clipgauge.functions.text import words
from clipgauge.operators.enrichment import filter_has_video_id


def title_and_tag_words() -> Column:
    """Return the distinct words in a row's title and tags, or an empty array if both are missing."""
    return array_distinct(words(concat_ws(" ", "title", "tags")))


def extract_video_words(readings: DataFrame) -> DataFrame:
    """Explode titles and tags into (``video_id``, ``word``) rows, with a null word where they contain no words."""
    video_texts = (
        filter_has_video_id(readings).select("video_id", "title", "tags").distinct()
    )
    return video_texts.select(
        "video_id", explode_outer(title_and_tag_words()).alias("word")
    )


def hash_video_terms(video_words: DataFrame, num_features: int) -> DataFrame:
    """Return one row per video with its hashed words as ``terms``, for a model with ``num_features`` features.

    Words are hashed before aggregation, so even a placeholder ID has a bounded number of terms.
    """
    hashed_term = when(
        col("word").isNotNull(), pmod(xxhash64("word"), 16 * num_features)
    )
    return video_words.groupBy("video_id").agg(collect_set(hashed_term).alias("terms"))


def with_features(rows: DataFrame, size: int) -> DataFrame:
    """Replace the ``terms`` array with a binary ``features`` vector. Feature hashing needs no vocabulary."""
    hashing_tf = HashingTF(
        numFeatures=size, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(rows).drop("terms")
