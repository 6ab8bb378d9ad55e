"""Recommender evaluation on held-out ratings.

Ratings are split by user-item pair, so repeated ratings of a video cannot leak between the train and test sets.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
)

from clipgauge.operators.sampling import is_training, train_test_split, with_split_name
from clipgauge.operators.skew import find_hot_keys, salted_join
from clipgauge.recommender.model import USER_ITEM_KEY, RatingMatrix, fit_als
from clipgauge.recommender.retrieval import recommend
from clipgauge.sources.reuse import checkpoint
from clipgauge.sources.tables import load_table

FAVOURITE_RATING = 4


def rmse(prediction: Column | None = None) -> Column:
    """Return a root mean squared error aggregate for the given expression (default: the ``prediction`` column)."""
    estimate = col("prediction") if prediction is None else prediction
    return sqrt(avg((estimate.cast("double") - col("rating")) ** 2))


def split_by_key(ratings: DataFrame) -> DataFrame:
    """Label each rating with its split. ``is_cold`` flags test rows whose user or item is not in the training set."""
    split_ratings = with_split_name(
        ratings.select(*USER_ITEM_KEY, "rating"), keys=USER_ITEM_KEY
    )
    hot_keys = find_hot_keys(ratings, *USER_ITEM_KEY)
    flagged = split_ratings
    for key in USER_ITEM_KEY:
        cold_start_ids = (
            split_ratings.groupBy(key)
            .agg(bool_and(~is_training()).alias(f"cold_{key}"))
            .filter(f"cold_{key}")
        )
        flagged = salted_join(flagged, cold_start_ids, key, "left", hot_keys)
    return flagged.select(
        *split_ratings.columns,
        coalesce("cold_user_id", "cold_item_id", lit(False)).alias("is_cold"),
    )


def predict_held_out(ratings: DataFrame) -> DataFrame:
    """Return held-out ratings with predictions, for users and items seen in training."""
    train, test = train_test_split(
        ratings.select(*USER_ITEM_KEY, "rating"), keys=USER_ITEM_KEY
    )
    return fit_als(train).predict(test)


def compute_held_out_error(ratings: DataFrame) -> DataFrame:
    """Return one row with the split sizes, the model RMSE and the baseline RMSE of predicting the training mean."""
    train, test = train_test_split(
        ratings.select(*USER_ITEM_KEY, "rating"), keys=USER_ITEM_KEY
    )
    matrix = RatingMatrix(train)
    return (
        matrix.factorise()
        .predict(test)
        .agg(
            lit(matrix.size).cast("bigint").alias("train_rows"),
            count("*").alias("scored_rows"),
            (ratings.count() - matrix.size - count("*")).alias("cold_rows"),
            rmse().alias("rmse"),
            rmse(lit(matrix.mean)).alias("baseline_rmse"),
        )
    )


def compute_hit_rate(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Compute per-user hits, precision and recall at ``k``, treating held-out favourites as the relevant items.

    Items that a user rated in the training set are excluded from their recommendations.
    """
    train, test = train_test_split(ratings, keys=USER_ITEM_KEY)
    model = fit_als(train)
    positive_pairs = test.filter(col("rating") >= FAVOURITE_RATING).select(
        *USER_ITEM_KEY
    )
    favourites = checkpoint(
        salted_join(
            positive_pairs, model.items.select("item_id"), "item_id", "left_semi"
        ).distinct()
    )
    favourite_counts = favourites.groupBy("user_id").agg(
        count("*").alias("num_favourites")
    )

    recommendations = (
        recommend(
            replace(
                model, users=model.users.join(favourite_counts, "user_id", "left_semi")
            ),
            k,
            exclude=train,
        )
        .join(favourites.withColumn("is_hit", lit(True)), list(USER_ITEM_KEY), "left")
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(struct("place", "item_id")))["item_id"].alias(
                "recommended"
            ),
            count("is_hit").cast("int").alias("hits"),
        )
    )
    return (
        favourite_counts.join(model.users, "user_id", "left_semi")
        .join(recommendations, "user_id", "left")
        .withColumns(
            {
                "recommended": coalesce("recommended", array()),
                "hits": coalesce("hits", lit(0)),
            }
        )
        .withColumn(f"precision_at_{k}", col("hits") / k)
        .withColumn(f"recall_at_{k}", col("hits") / col("num_favourites"))
    )


def run_ratings_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the ratings into 80% training and 20% test rows."""
    return with_split_name(
        load_table(spark, data_dir, "video_ratings").select(*USER_ITEM_KEY, "rating")
    )


def run_ratings_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings deterministically by user and video, and flag cold-start test rows."""
    return split_by_key(load_table(spark, data_dir, "video_ratings"))


def run_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings for users and videos seen in training."""
    return predict_held_out(load_table(spark, data_dir, "video_ratings"))


def run_rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommender's held-out RMSE with a mean-rating baseline."""
    return compute_held_out_error(load_table(spark, data_dir, "video_ratings"))


def run_recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each user's held-out favourites appear in their top ten recommendations."""
    return compute_hit_rate(load_table(spark, data_dir, "video_ratings"))
