"""Video recommendations from explicit ratings, from implicit feedback, and for cold-start users."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from clipgauge.operators.ranking import rank_within, top_per_group
from clipgauge.operators.sampling import train_test_split
from clipgauge.operators.sequences import LIKE, WATCH
from clipgauge.operators.skew import find_hot_keys, salted_join
from clipgauge.plans.viewers import deduplicate_actions
from clipgauge.recommender.evaluation import rmse
from clipgauge.recommender.least_squares import AlsSettings
from clipgauge.recommender.model import USER_ITEM_KEY, FactorModel, fit_als
from clipgauge.recommender.retrieval import recommend
from clipgauge.sources.folders import join_path, new_scratch_path
from clipgauge.sources.reuse import checkpoint
from clipgauge.sources.sinks import write_snapshot
from clipgauge.sources.tables import load_table

RECOMMENDATIONS_NAME = "recommendations.parquet"
IMPLICIT_ALS_SETTINGS = AlsSettings(implicit=True, alpha=5.0)


def train_and_recommend(
    ratings: DataFrame, k: int = 2
) -> tuple[DataFrame, float | None]:
    """Train on a random 80% of the ratings. Return each user's top ``k`` items, rated or not, and the test RMSE."""
    train, test = train_test_split(ratings.select(*USER_ITEM_KEY, "rating"))
    model = fit_als(train)
    return recommend(model, k), model.predict(test).agg(rmse()).first()[0]


def recommend_unseen(
    model: FactorModel, ratings: DataFrame, video_register: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` registered videos, excluding those they have already rated."""
    filtered_model = replace(
        model, items=model.items.join(video_register, "item_id", "left_semi")
    )
    top_k = checkpoint(recommend(filtered_model, k, exclude=ratings))
    return salted_join(top_k, video_register, "item_id").select(
        "user_id", "place", "item_id", "video_id", "score"
    )


def build_implicit_ratings(actions: DataFrame) -> DataFrame:
    """Count deduplicated watches and likes per user and video as implicit ratings, using the video id as item id."""
    interactions = actions.filter(col("action_type").isin(WATCH, LIKE)).dropna(
        subset=["user_id", "video_id"]
    )
    return (
        deduplicate_actions(interactions, "user_id", "video_id")
        .groupBy("user_id", col("video_id").alias("item_id"))
        .agg(count("*").cast("float").alias("rating"))
    )


def recommend_from_implicit_feedback(
    actions: DataFrame, k: int = 10, settings: AlsSettings = IMPLICIT_ALS_SETTINGS
) -> DataFrame:
    """Recommend ``k`` videos per viewer from implicit feedback, excluding training pairs. ``held_out`` flags test hits."""
    train, test = train_test_split(
        checkpoint(build_implicit_ratings(actions)), keys=USER_ITEM_KEY
    )
    top_k = recommend(fit_als(train, settings), k, exclude=train).join(
        test, list(USER_ITEM_KEY), "left"
    )
    is_hit = col("rating").isNotNull()
    return top_k.select(
        "user_id",
        "place",
        col("item_id").alias("video_id"),
        "score",
        is_hit.alias("held_out"),
    )


def rank_videos_by_rating(
    ratings: DataFrame, video_register: DataFrame, damping: int = 10
) -> DataFrame:
    """Rank registered videos (``standing``) by Bayesian average, weighting the global mean as ``damping`` ratings."""
    totals = checkpoint(
        ratings.groupBy("item_id").agg(
            count("*").alias("votes"), F.sum("rating").alias("stars")
        )
    )
    global_mean = totals.agg(F.sum("stars") / F.sum("votes")).scalar()
    score = (col("stars") + damping * global_mean) / (col("votes") + damping)
    scored = totals.join(video_register, "item_id").select(
        "item_id", "video_id", score.alias("score")
    )
    ranked = rank_within(scored, [], [F.round("score", 9).desc(), "item_id"])
    return ranked.select(col("place").alias("standing"), *scored.columns)


def recommend_cold_start(
    viewers: DataFrame,
    ratings: DataFrame,
    video_register: DataFrame,
    actions: DataFrame,
    k: int = 2,
) -> DataFrame:
    """Return the ``k`` top-rated unwatched videos for each viewer with no ratings.

    Avoids a cross join of viewers and videos. Each of a viewer's top ``k`` unwatched videos is at most ``k`` ranks
    below the top of the list or below a watched video, so only those ranks are generated as candidates.
    """
    ranked_videos = checkpoint(rank_videos_by_rating(ratings, video_register))
    raters = ratings.select("user_id").distinct()
    cold_start_users = checkpoint(
        viewers.select("user_id")
        .dropna()
        .distinct()
        .join(raters, "user_id", "left_anti")
    )

    watches = actions.filter(col("action_type") == WATCH).select("user_id", "video_id")
    hot_keys = find_hot_keys(watches, "user_id", "video_id")
    cold_start_watches = salted_join(
        watches, cold_start_users, "user_id", "left_semi", hot_keys
    )
    watched = salted_join(
        cold_start_watches,
        ranked_videos.select("video_id", "standing"),
        "video_id",
        hot=hot_keys,
    )
    start_ranks = watched.select("user_id", "standing").union(
        cold_start_users.select("user_id", lit(0))
    )

    unwatched = (
        start_ranks.withColumn("step", explode(lit(list(range(k + 1)))))
        .groupBy("user_id", (col("standing") + col("step")).alias("standing"))
        .agg(F.min("step").alias("step"))
        .filter(col("step") > 0)
    )
    top_k = checkpoint(top_per_group(unwatched, ["user_id"], ["standing"], k))
    return salted_join(top_k, ranked_videos, "standing").select(
        "user_id", "place", "item_id", "video_id", "score"
    )


def run_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings, train a model, compute the test RMSE and recommend two videos per user."""
    recommendations, test_rmse = train_and_recommend(
        load_table(spark, data_dir, "video_ratings")
    )
    return recommendations.withColumn("test_rmse", lit(test_rmse).cast("double"))


def run_unseen_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ten recommendations per user, excluding videos they have already rated."""
    ratings = load_table(spark, data_dir, "video_ratings")
    video_register = load_table(spark, data_dir, "video_register")
    path = join_path(
        out_dir or new_scratch_path(spark, "recommendations"), RECOMMENDATIONS_NAME
    )
    return write_snapshot(
        recommend_unseen(fit_als(ratings), ratings, video_register), path
    )


def run_implicit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten videos per viewer using only watches and likes."""
    return recommend_from_implicit_feedback(
        load_table(spark, data_dir, "viewer_actions")
    )


def run_cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend two top-rated, unwatched videos to each viewer with no ratings."""
    tables = ("viewers", "video_ratings", "video_register", "viewer_actions")
    return recommend_cold_start(
        *(load_table(spark, data_dir, table) for table in tables)
    )
