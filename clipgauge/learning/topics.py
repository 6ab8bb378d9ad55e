"""Topic discovery from titles and tags, independent of the fixed categories.

A title and its tags contain about a dozen words on one subject, too few to estimate a topic mixture. Each
video is therefore assigned a single topic, using k-means with cosine distance on TF-IDF vectors.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    log,
    min_by,
    sort_array,
    struct,
)

from clipgauge.functions.draws import SEED
from clipgauge.learning.terms import (
    hash_video_terms,
    extract_video_words,
    with_features,
)
from clipgauge.operators.enrichment import enrich, filter_has_video_id, with_stats_day
from clipgauge.operators.parallel import repartition_by_hash
from clipgauge.operators.ranking import max_row_per_group, top_per_group
from clipgauge.operators.skew import lookup_join, salted_join
from clipgauge.plans.readings import load_readings
from clipgauge.sources.reuse import checkpoint

# Maximum document frequency: words in a larger fraction of videos do not distinguish topics.
_MAX_VIDEO_SHARE = 0.5


def _get_latest_metrics(readings: DataFrame) -> DataFrame:
    order_cols = ["stats_day", "views", "engagement_rate", "category_name"]
    return max_row_per_group(
        with_stats_day(filter_has_video_id(enrich(readings))), ["video_id"], order_cols
    ).drop("stats_day")


def _select_informative_words(
    readings: DataFrame, num_videos: int, min_videos: int
) -> DataFrame:
    """Filter each video's words by document frequency and add their IDF as ``rarity``."""
    words = checkpoint(extract_video_words(readings).dropna().distinct())
    counts = (
        words.groupBy("word")
        .count()
        .filter(col("count").between(min_videos, num_videos * _MAX_VIDEO_SHARE))
    )
    return salted_join(
        words,
        counts.select("word", log(num_videos / col("count")).alias("rarity")),
        "word",
    )


def _get_top_terms(
    words: DataFrame, clusters: DataFrame, num_top_terms: int
) -> DataFrame:
    """Return each topic's ``top_terms``, ranked by IDF-weighted video count."""
    weights = (
        salted_join(words, clusters, "video_id")
        .groupBy("topic", "word")
        .agg(F.sum("rarity").alias("weight"))
    )
    top_words = top_per_group(
        weights, ["topic"], [F.round("weight", 6).desc(), "word"], num_top_terms
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, ", ").alias("top_terms")
    )


def assign_topics(
    readings: DataFrame,
    topics: int = 24,
    features: int = 2**15,
    min_videos: int = 3,
    num_top_terms: int = 8,
) -> DataFrame:
    """Return each video's latest metrics with its ``topic`` and ``top_terms``, both null if no word is informative.

    Words from all of a video's readings are used. Feature hashing limits the model to ``topics`` centroids of
    ``features`` dimensions, regardless of vocabulary size.
    """
    videos = checkpoint(_get_latest_metrics(readings))
    words = checkpoint(_select_informative_words(readings, videos.count(), min_videos))
    if words.isEmpty():
        return videos.withColumns(
            {"topic": lit(None).cast("int"), "top_terms": lit(None).cast("string")}
        )

    vectors = with_features(hash_video_terms(words, features), features)
    vectors = checkpoint(
        repartition_by_hash(vectors, "video_id").sortWithinPartitions("video_id")
    )
    # An extra empty document keeps all IDF weights positive; cosine distance is undefined for zero vectors.
    empty_doc = with_features(
        vectors.limit(1).selectExpr(
            "video_id", "CAST(array() AS array<long>) AS terms"
        ),
        features,
    )
    tfidf = (
        IDF(inputCol="features", outputCol="weights")
        .fit(vectors.union(empty_doc))
        .transform(vectors)
    )
    kmeans = KMeans(
        k=topics, distanceMeasure="cosine", maxIter=12, seed=SEED, featuresCol="weights"
    )
    clusters = checkpoint(
        kmeans.fit(tfidf).transform(tfidf).selectExpr("video_id", "prediction AS topic")
    )
    video_topics = lookup_join(
        clusters, checkpoint(_get_top_terms(words, clusters, num_top_terms)), "topic"
    )
    return videos.join(video_topics, "video_id", "left")


def build_topic_report(videos: DataFrame) -> DataFrame:
    """Aggregate size and engagement per topic from the output of ``assign_topics``.

    A low ``main_category_share`` indicates a topic that spans multiple categories.
    """
    category_stats = videos.groupBy("topic", "top_terms", "category_name").agg(
        count("*").alias("videos"),
        F.sum("views").alias("views"),
        F.sum("engagement_rate").alias("rates"),
    )
    return category_stats.groupBy("topic", "top_terms").agg(
        F.sum("videos").alias("num_videos"),
        F.sum("views").alias("total_views"),
        (F.sum("rates") / F.sum("videos")).alias("avg_rate"),
        min_by("category_name", struct(-col("videos"), "category_name")).alias(
            "main_category"
        ),
        (F.max("videos") / F.sum("videos")).alias("main_category_share"),
    )


def run_title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in titles and tags, and report their top terms, size and engagement."""
    return build_topic_report(assign_topics(load_readings(spark, data_dir)))
