"""Test factor model retrieval and refitting against NumPy, and accuracy on held-out ratings."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from clipgauge.operators.skew import ROWS_PER_TASK_SETTING
from clipgauge.recommender import (
    baselines,
    evaluation,
    retrieval,
    serving,
    similarity,
    training,
)
from clipgauge.recommender import model as model_module
from clipgauge.recommender.least_squares import AlsSettings
from clipgauge.recommender.model import FactorModel, RatingMatrix, fit_als
from clipgauge.recommender.retrieval import recommend
from clipgauge.sources.tables import load_table, table_path
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    draw,
    make_df,
    rows_of,
    settings,
    inject_crash,
)

RATING_COLUMNS = ["user_id", "item_id", "rating"]
ALS_VARIANTS = [AlsSettings(), AlsSettings(rank=4, implicit=True, alpha=3.0)]


def read(input_dir, table_name) -> pd.DataFrame:
    return pd.read_parquet(table_path(input_dir, table_name))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def vectors(factors_df) -> dict:
    return {key: np.array(factors) for key, _, factors in rows_of(factors_df)}


def error(pdf: pd.DataFrame, prediction) -> float:
    return float(np.sqrt(((pdf.rating - prediction) ** 2).mean()))


def user_item_pairs(pdf: pd.DataFrame, item_col: str = "item_id") -> list[tuple]:
    return list(zip(pdf.user_id, pdf[item_col]))


def assert_ranked_lists(recs: pd.DataFrame, k: int, item_col: str = "item_id") -> None:
    assert np.isfinite(recs.score).all()
    for _, user_recs in recs.sort_values("place").groupby("user_id"):
        assert list(user_recs.place) == list(range(1, k + 1))
        assert user_recs[item_col].is_unique and user_recs.score.is_monotonic_decreasing


@pytest.fixture(scope="module")
def ratings(data_dir) -> pd.DataFrame:
    return read(data_dir, "video_ratings")


@pytest.fixture(scope="module")
def split(ratings) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a train/test split, dropping cold-start users and items from the test set."""
    is_training = np.array([draw(*pair) < 0.8 for pair in user_item_pairs(ratings)])
    train = ratings[is_training]
    return (
        train,
        ratings[
            ~is_training
            & ratings.user_id.isin(train.user_id)
            & ratings.item_id.isin(train.item_id)
        ],
    )


@pytest.fixture
def toy_model(spark) -> FactorModel:
    """Build a small model with widely varying vector norms, including zero vectors for one user and one item."""
    rng = np.random.default_rng(5)

    def make_factors_df(id_col, size):
        factors = (
            rng.normal(size=(size, 3))
            * rng.lognormal(size=(size, 1))
            * (np.arange(size) > 0)[:, None]
        )
        rows = [
            (entity_id, 1, vector) for entity_id, vector in enumerate(factors.tolist())
        ]
        return make_df(
            spark, f"{id_col} bigint, num_ratings bigint, factors array<float>", rows
        )

    return FactorModel(
        make_factors_df("user_id", 90),
        make_factors_df("item_id", 50),
        AlsSettings(rank=3),
    )


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "block_size, excluding", [(1000, True), (7, True), (3, False), (50, False)]
)
def test_retrieval_matches_brute_force(spark, toy_model, block_size, excluding):
    seen = set()
    if excluding:
        seen = {(user, item) for user in range(90) for item in range(user % 5, 50, 5)}
        seen |= {(1, item) for item in range(50)} | {(2, item) for item in range(2, 50)}
    exclude_df = (
        make_df(spark, "user_id bigint, item_id bigint", [*seen, *seen, (3, 999)])
        if excluding
        else None
    )
    recs = to_pandas(recommend(toy_model, 4, exclude_df, block_size)).sort_values(
        "place"
    )

    item_factors = vectors(toy_model.items)
    for user, user_vector in vectors(toy_model.users).items():
        scores = {
            item: user_vector @ vector
            for item, vector in item_factors.items()
            if (user, item) not in seen
        }
        user_recs = recs[recs.user_id == user]
        assert list(user_recs.score) == pytest.approx(
            sorted(scores.values(), reverse=True)[:4], abs=1e-4
        )
        assert list(user_recs.score) == pytest.approx(
            [scores[item] for item in user_recs.item_id], abs=1e-4
        )
        assert (
            list(user_recs.place) == list(range(1, len(user_recs) + 1))
            and user_recs.item_id.is_unique
        )


def test_large_catalogue_retrieval_is_exact_and_prunes_most_blocks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    user_factors, item_factors = rng.normal(size=(1_500, 4)), rng.normal(
        size=(80_000, 4)
    )
    # With nearly equal item norms, blocks can only be pruned by vector direction.
    item_factors *= rng.uniform(0.99, 1, (len(item_factors), 1)) / np.linalg.norm(
        item_factors, axis=1, keepdims=True
    )
    factor_dfs = (
        make_df(
            spark, f"{id_col} bigint, factors array<float>", enumerate(factors.tolist())
        ).coalesce(2)
        for id_col, factors in (("user_id", user_factors), ("item_id", item_factors))
    )
    requests_per_block = []
    search_blocks = retrieval._search_blocks

    def spy_search_blocks(requests, items, *args):
        requests_per_block.append(
            requests.count() / items.select("block").distinct().count()
        )
        return search_blocks(requests, items, *args)

    monkeypatch.setattr(retrieval, "_search_blocks", spy_search_blocks)
    top_items = np.stack(
        [np.argsort(-(item_factors @ user_vector))[:6] for user_vector in user_factors]
    )
    exclude_df = make_df(
        spark, "user_id bigint, item_id bigint", enumerate(top_items[:, 0].tolist())
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        recs = to_pandas(
            recommend(FactorModel(*factor_dfs, AlsSettings(rank=4)), 5, exclude_df)
        ).sort_values(["user_id", "place"])
    assert recs.score.to_numpy() == pytest.approx(
        np.einsum("uf,ukf->uk", user_factors, item_factors[top_items[:, 1:]]).ravel(),
        abs=1e-5,
    )
    assert not set(user_item_pairs(recs)) & set(enumerate(top_items[:, 0]))
    assert len(requests_per_block) > 1 and sum(requests_per_block) < 0.2 * len(
        user_factors
    )


def test_empty_input_returns_no_recommendations(spark, toy_model):
    assert not rows_of(recommend(replace(toy_model, items=toy_model.items.limit(0)), 2))
    recs_df, test_rmse = serving.train_and_recommend(
        make_df(spark, "video_ratings", [])
    )
    assert not rows_of(recs_df) and test_rmse is None


def test_saved_model_round_trips_and_survives_interrupted_save(
    spark, toy_model, tmp_path, monkeypatch
):
    with pytest.raises(FileNotFoundError):
        FactorModel.load(spark, tmp_path)
    toy_model.save(tmp_path)
    inject_crash(monkeypatch, model_module, "publish_note")
    with pytest.raises(SimulatedCrash):
        replace(toy_model, users=toy_model.users.limit(1)).save(tmp_path)

    pairs_df = make_df(
        spark, "user_id bigint, item_id bigint", [(5, 6), (5, 6), (5, 999), (999, 6)]
    )
    expected = pytest.approx(vectors(toy_model.users)[5] @ vectors(toy_model.items)[6])
    assert (
        rows_of(FactorModel.load(spark, tmp_path).predict(pairs_df))
        == [(5, 6, expected)] * 2
    )


@pytest.mark.parametrize("training_settings", ALS_VARIANTS)
def test_user_factors_match_ridge_regression_solution(
    spark, awkward_dir, training_settings
):
    ratings = load_table(spark, awkward_dir, "video_ratings")
    model = fit_als(ratings, training_settings)
    user_factors = vectors(model.users)
    item_factors = vectors(model.items)
    refitted = vectors(RatingMatrix(ratings).fit_users(model.items, training_settings))
    assert (
        set(user_factors)
        == set(refitted)
        == set(read(awkward_dir, "video_ratings").user_id)
    )

    item_matrix = np.stack(list(item_factors.values()))
    for user, rated in read(awkward_dir, "video_ratings").groupby("user_id"):
        rated_factors = np.stack([item_factors[item] for item in rated.item_id])
        rating_values = rated.rating.to_numpy()
        gram = rated_factors.T @ rated_factors
        targets = rating_values
        if training_settings.implicit:
            confidence = training_settings.alpha * rating_values
            gram = (
                item_matrix.T @ item_matrix
                + rated_factors.T * confidence @ rated_factors
            )
            targets = 1 + confidence
        ridge = (
            training_settings.reg_param * len(rated) * np.eye(training_settings.rank)
        )
        expected = pytest.approx(
            np.linalg.solve(gram + ridge, rated_factors.T @ targets), abs=1e-3
        )
        assert user_factors[user] == expected and refitted[user] == expected


@pytest.mark.parametrize("training_settings", ALS_VARIANTS)
def test_hot_keys_are_split_across_blocks_without_changing_predictions(
    spark, training_settings
):
    pairs = [
        (user, item) for user in range(40) for item in range(30) if (user + item) % 4
    ]
    rows = [(user, item, 1.0 + user % 3 * (item % 3), None) for user, item in pairs]
    rows += [(2**40 + 1, item % 30, 1.0 + 2 * (item % 3), None) for item in range(450)]
    rows += [(user, 2**41, 1.0 + user % 5, None) for user in range(400)]
    ratings = make_df(spark, "video_ratings", rows)
    with settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        matrix = RatingMatrix(ratings.repartition(3))
        small_block_model = matrix.factorise(training_settings)
    assert all(
        to_pandas(matrix.seen_from(side)).value_counts(["id", "block"]).max() <= 100
        for side in ("user", "item")
    )
    assert_rows(
        small_block_model.users.where("user_id > 400").drop("factors"),
        [(2**40 + 1, 450)],
    )

    actual, expected = (
        to_pandas(model.predict(ratings))
        .sort_values(RATING_COLUMNS)
        .prediction.to_numpy()
        for model in (small_block_model, fit_als(ratings, training_settings))
    )
    assert len(actual) == len(rows) and actual == pytest.approx(expected, abs=1e-3)


def test_rejects_rating_with_null_item_id(spark, tmp_path):
    make_df(spark, "video_ratings", [(1, None, 4.0, None)]).write.parquet(
        table_path(tmp_path, "video_ratings")
    )
    with pytest.raises(PySparkException, match="item_id must not be null"):
        load_table(spark, tmp_path, "video_ratings").collect()


def test_recommender_job_returns_top_two_items_and_rmse(spark, data_dir, ratings):
    recs = to_pandas(serving.run_recommender_job(spark, data_dir))
    assert_ranked_lists(recs, 2)
    counts = ratings.user_id.value_counts()
    assert set(counts[counts >= 20].index) <= set(recs.user_id) and set(
        recs.item_id
    ) <= set(ratings.item_id)
    assert recs.test_rmse.nunique() == 1 and recs.test_rmse[0] < ratings.rating.std()


def test_factors_fit_the_ratings(spark, data_dir, ratings):
    factors = to_pandas(training.run_rating_factors(spark, data_dir)).set_index(
        ["side", "entity_id"]
    )
    users = factors.loc["user"]
    items = factors.loc["item"]
    assert users.num_ratings.to_dict() == ratings.user_id.value_counts().to_dict()
    assert items.num_ratings.to_dict() == ratings.item_id.value_counts().to_dict()
    products = np.stack(users.factors[ratings.user_id]) * np.stack(
        items.factors[ratings.item_id]
    )
    assert (
        products.shape[1] == 10
        and error(ratings, products.sum(axis=1)) < 0.75 * ratings.rating.std()
    )


def test_held_out_predictions_and_rmse(spark, data_dir, ratings, split):
    train, test = split
    predictions = to_pandas(evaluation.run_rating_predictions(spark, data_dir))
    assert sorted(predictions[RATING_COLUMNS].itertuples(index=False)) == sorted(
        test[RATING_COLUMNS].itertuples(index=False)
    )
    model_rmse = error(predictions, predictions.prediction)
    baseline_rmse = error(test, train.rating.mean())
    assert model_rmse < baseline_rmse
    expected = (
        len(train),
        len(test),
        len(ratings) - len(train) - len(test),
        model_rmse,
        baseline_rmse,
    )
    assert tuple(evaluation.run_rating_rmse(spark, data_dir).first()) == pytest.approx(
        expected, abs=1e-4
    )


def test_hit_rate(spark, data_dir, split):
    train, test = split
    relevant_items = test[test.rating >= 4].groupby("user_id").item_id.agg(set)
    rated_items = train.groupby("user_id").item_id.agg(set)
    rows = rows_of(evaluation.run_recommendation_hit_rate(spark, data_dir))
    assert sorted(row[0] for row in rows) == list(relevant_items.index)
    for user, num_relevant, recommended, hits, precision, recall in rows:
        assert len(set(recommended) - rated_items[user]) == 10
        assert (num_relevant, hits) == (
            len(relevant_items[user]),
            len(relevant_items[user] & set(recommended)),
        )
        assert (precision, recall) == (hits / 10, hits / num_relevant)
    item_means = train.groupby("item_id").rating.mean()
    assert (
        item_means[[item for row in rows for item in row[2]]].mean()
        > train.rating.mean()
    )


def test_unseen_recommendations(spark, data_dir, ratings, tmp_path):
    serving.run_unseen_recommendations(spark, data_dir, tmp_path)
    recs = pd.read_parquet(tmp_path / serving.RECOMMENDATIONS_NAME)
    assert_ranked_lists(recs, 10)
    assert set(recs.user_id) == set(ratings.user_id) and not set(
        user_item_pairs(recs)
    ) & set(user_item_pairs(ratings))
    assert len(recs.merge(read(data_dir, "video_register"))) == len(recs)
    assert (
        ratings.groupby("item_id").rating.mean()[recs.item_id].mean()
        > ratings.rating.mean()
    )


def test_tuning_saves_best_model(spark, data_dir, split, tmp_path):
    trials = to_pandas(training.run_recommender_tuning(spark, data_dir, tmp_path))
    (best,) = trials[trials.is_best].itertuples()
    assert len(trials) == 6 and set(trials.scored_rows) == {len(split[1])}
    assert best.rmse == trials.rmse.min() < best.baseline_rmse
    assert FactorModel.load(spark, tmp_path).settings == AlsSettings(
        best.factor_rank, best.reg_param
    )


def test_tuning_without_held_out_rows_selects_simplest_model(spark):
    best, _ = training.tune_hyperparameters(
        make_df(spark, "video_ratings", []), ranks=(3, 2), reg_params=(0.1, 1.0)
    )
    assert best.settings == AlsSettings(2, 1.0)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_refresh_updates_only_users_with_recent_ratings(
    spark, request, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    ratings = read(input_dir, "video_ratings")
    is_recent = ratings.rated_at.dt.to_period("M") == ratings.rated_at.max().to_period(
        "M"
    )
    historical = ratings[~is_recent]
    recent = ratings[is_recent & ratings.item_id.isin(historical.item_id)]

    refreshed = to_pandas(training.run_recommender_refresh(spark, input_dir, tmp_path))
    assert sorted(refreshed[RATING_COLUMNS].itertuples(index=False)) == sorted(
        recent[RATING_COLUMNS].itertuples(index=False)
    )
    assert (refreshed.new_user == ~refreshed.user_id.isin(historical.user_id)).all()
    assert error(refreshed, refreshed.prediction) < error(
        recent, historical.rating.mean()
    )

    def get_changed_ids(side: str) -> set:
        before, after = (
            vectors(spark.read.parquet(str(path)))
            for path in sorted((tmp_path / side).iterdir())
        )
        return {
            key
            for key in {*before, *after}
            if not np.array_equal(before.get(key), after.get(key))
        }

    assert get_changed_ids("users") == set(recent.user_id) and not get_changed_ids(
        "items"
    )


def test_implicit_recommendations_beat_random_baseline(spark, data_dir):
    actions = pd.read_parquet(
        table_path(data_dir, "viewer_actions"), dtype_backend="pyarrow"
    )
    interactions = (
        actions[actions.action_type.isin(["watch", "like"])][["user_id", "video_id"]]
        .dropna()
        .drop_duplicates()
    )
    is_training = np.array(
        [draw(*pair) < 0.8 for pair in user_item_pairs(interactions, "video_id")]
    )
    train = interactions[is_training]
    test = interactions[~is_training]

    recs = to_pandas(serving.run_implicit_recommendations(spark, data_dir))
    assert_ranked_lists(recs, 10, "video_id")
    rec_pairs = user_item_pairs(recs, "video_id")
    test_pairs = set(user_item_pairs(test, "video_id"))
    assert set(recs.user_id) == set(train.user_id) and not set(rec_pairs) & set(
        user_item_pairs(train, "video_id")
    )
    assert list(recs.held_out) == [pair in test_pairs for pair in rec_pairs]
    retrievable_counts = test[test.video_id.isin(train.video_id)].user_id.value_counts()
    expected_random_hits = (
        10
        * retrievable_counts
        / (train.video_id.nunique() - train.user_id.value_counts())
    ).sum()
    assert recs.held_out.sum() >= 3 * expected_random_hits


@pytest.mark.usefixtures("small_tasks")
def test_biases_match_pandas_reference(spark, awkward_dir):
    ratings = read(awkward_dir, "video_ratings").astype({"rating": float})
    global_mean = ratings.rating.mean()
    other_bias = 0.0
    expected = {}
    for side in ["item", "user"] * 10:
        ids = ratings[f"{side}_id"]
        residuals = (ratings.rating - global_mean - other_bias).groupby(ids)
        biases = residuals.sum() / (residuals.size() + 10)
        other_bias = ids.map(biases)
        counts = residuals.size().to_dict()
        expected[side] = [
            (side, key, counts[key], float(global_mean + bias))
            for key, bias in biases.items()
        ]
    assert_rows(
        baselines.run_rating_bias_baseline(spark, awkward_dir),
        [*expected["user"], *expected["item"]],
    )


@pytest.mark.usefixtures("small_tasks")
def test_similar_videos_match_brute_force_with_heavy_users(spark):
    rng = np.random.default_rng(7)
    likes = (
        rng.random((46, 150))
        < np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.45] + [0.03] * 40)[:, None]
    )
    ratings = make_df(
        spark,
        "video_ratings",
        [(user, item, 5.0, None) for user, item in np.argwhere(likes).tolist()],
    )
    cooccurrence = (likes.T.astype(int) @ likes).tolist()
    expected = []
    for item, counts in enumerate(cooccurrence):
        candidates = [
            other for other, count in enumerate(counts) if count >= 3 and other != item
        ]
        cosines = {
            other: counts[other] / (counts[item] * cooccurrence[other][other]) ** 0.5
            for other in candidates
        }
        nearest = sorted(
            candidates, key=lambda other: (-round(cosines[other], 9), other)
        )[:4]
        expected += [
            (item, rank, other, counts[other], cosines[other])
            for rank, other in enumerate(nearest, 1)
        ]
    assert_rows(similarity.find_similar_videos(ratings, k=4, giant_size=80), expected)


def test_candidate_count_stays_linear_when_three_users_like_every_item(
    spark, monkeypatch
):
    pair_counts, nearest = [], similarity._nearest
    monkeypatch.setattr(
        similarity,
        "_nearest",
        lambda df, k: pair_counts.append(df.count()) or nearest(df, k),
    )
    rows = [
        (user, item, 5.0, None) for item in range(4_000) for user in (-1, -2, -3, item)
    ]
    result = to_pandas(
        similarity.find_similar_videos(make_df(spark, "video_ratings", rows))
    )
    assert (
        len(result) == 40_000
        and set(result.similarity) == {0.75}
        and result.similar_item_id.max() == 10
    )
    assert sum(pair_counts) < 50_000


def test_cold_start_excludes_all_watched_videos(spark):
    ratings = make_df(
        spark,
        "video_ratings",
        [(9, item, float(6 - item), None) for item in range(1, 6)],
    )
    register_df = make_df(spark, "video_register", zip(range(1, 6), "abcde"))
    watched = {1: "", 2: "ac", 3: "abcd", 4: "abcde", 9: ""}
    events = [
        (0, user, "watch", None, video) for user in watched for video in watched[user]
    ]
    viewers_df = make_df(
        spark, "viewers", [{"user_id": user} for user in [*watched, 1, None]]
    )
    recs_df = serving.recommend_cold_start(
        viewers_df, ratings, register_df, make_df(spark, "viewer_actions", events)
    )
    expected = [(1, 1, "a"), (1, 2, "b"), (2, 1, "b"), (2, 2, "d"), (3, 1, "e")]
    assert_rows(recs_df.select("user_id", "place", "video_id"), expected)
