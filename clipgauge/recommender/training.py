"""Jobs that train and save a recommender: full training, hyperparameter tuning and incremental user refresh."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from clipgauge.functions.periods import month_start
from clipgauge.operators.parallel import execute_concurrently
from clipgauge.operators.sampling import train_test_split
from clipgauge.operators.skew import find_hot_keys, salted_join
from clipgauge.recommender.evaluation import rmse
from clipgauge.recommender.least_squares import AlsSettings
from clipgauge.recommender.model import (
    USER_ITEM_KEY,
    FactorModel,
    RatingMatrix,
    union_users_and_items,
    fit_als,
)
from clipgauge.sources.folders import new_scratch_path
from clipgauge.sources.reuse import checkpoint
from clipgauge.sources.tables import load_table

_TRIAL_SCHEMA = "factor_rank int, reg_param double, scored_rows bigint, rmse double, baseline_rmse double, is_best boolean"


class _Trial(NamedTuple):
    model: FactorModel
    scored_rows: int
    rmse: float | None
    baseline_rmse: float | None


def tune_hyperparameters(
    ratings: DataFrame,
    ranks: Sequence[int] = (5, 10),
    reg_params: Sequence[float] = (0.01, 0.1, 1.0),
) -> tuple[FactorModel, DataFrame]:
    """Grid-search for the lowest validation RMSE. Return the best model (simplest on ties) and one row per trial."""
    spark = ratings.sparkSession
    train, validation = train_test_split(ratings, keys=USER_ITEM_KEY)
    matrix = RatingMatrix(train)
    validation = checkpoint(validation.select(*USER_ITEM_KEY, "rating"))

    def evaluate(model: FactorModel) -> _Trial:
        return _Trial(
            model,
            *model.predict(validation)
            .agg(count("*"), rmse(), rmse(lit(matrix.mean)))
            .first()
        )

    param_grid = [
        AlsSettings(rank, reg_param)
        for rank in sorted(ranks)
        for reg_param in sorted(reg_params, reverse=True)
    ]
    trials = execute_concurrently(
        spark, [partial(evaluate, model) for model in matrix.factorise_each(param_grid)]
    )
    best_model = min(trials, key=lambda trial: trial.rmse or 0).model
    rows = [
        (model.settings.rank, model.settings.reg_param, *metrics, model is best_model)
        for model, *metrics in trials
    ]
    return best_model, spark.createDataFrame(rows, _TRIAL_SCHEMA)


def refit_users(
    model: FactorModel, ratings: DataFrame, recent_ratings: DataFrame
) -> FactorModel:
    """Upsert factors for users who recently rated a known item, fitted on all their ``ratings`` of known items.

    All other factors are unchanged.
    """
    hot_keys = find_hot_keys(ratings, *USER_ITEM_KEY)
    recent_pairs = salted_join(
        recent_ratings.select(*USER_ITEM_KEY),
        model.items.select("item_id"),
        "item_id",
        "left_semi",
        hot_keys,
    )
    history = salted_join(
        ratings.select(*USER_ITEM_KEY, "rating"),
        recent_pairs.select("user_id").distinct(),
        "user_id",
        hot=hot_keys,
    )
    known_item_ratings = salted_join(
        history, model.items.select("item_id"), "item_id", hot=hot_keys
    )
    refitted = RatingMatrix(known_item_ratings).fit_users(model.items, model.settings)
    return replace(
        model,
        users=model.users.join(refitted, "user_id", "left_anti").unionByName(refitted),
    )


def refresh_with_latest_month(ratings: DataFrame, model_dir: str) -> DataFrame:
    """Train and save a model on the earlier months, then refresh it with the latest month's users.

    Returns that month's ratings of known items with the refreshed prediction and a ``new_user`` flag.
    """
    spark = ratings.sparkSession
    latest_month = ratings.agg(month_start(F.max("rated_at"))).first()[0]
    is_recent = coalesce(
        col("rated_at") >= lit(latest_month).cast("timestamp_ntz"), lit(False)
    )
    recent_ratings = ratings.filter(is_recent).select(*USER_ITEM_KEY, "rating")

    fit_als(ratings.filter(~is_recent)).save(model_dir)
    base_model = FactorModel.load(spark, model_dir)
    refit_users(base_model, ratings, recent_ratings).save(model_dir)

    existing_users = base_model.users.select("user_id", lit(False).alias("new_user"))
    flagged_ratings = salted_join(
        recent_ratings, existing_users, "user_id", "left"
    ).fillna({"new_user": True})
    return FactorModel.load(spark, model_dir).predict(flagged_ratings)


def run_rating_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on all ratings, save and reload the model, and return its user and video factors."""
    model_dir = out_dir or new_scratch_path(spark, "model")
    fit_als(load_table(spark, data_dir, "video_ratings")).save(model_dir)
    model = FactorModel.load(spark, model_dir)
    return union_users_and_items(model.users, model.items)


def run_recommender_tuning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune rank and regularisation by validation RMSE, and save the best model with its settings."""
    best_model, trials = tune_hyperparameters(
        load_table(spark, data_dir, "video_ratings")
    )
    best_model.save(out_dir or new_scratch_path(spark, "model"))
    return trials


def run_recommender_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update a saved model with the latest month's users without retraining its video factors."""
    ratings = load_table(spark, data_dir, "video_ratings")
    return refresh_with_latest_month(
        ratings, out_dir or new_scratch_path(spark, "model")
    )
