"""Tests for the ML models, evaluated on held-out videos."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from clipgauge.definitions import load_sql_definition
from clipgauge.learning import category_imputation
from clipgauge.learning.category_imputation import (
    impute_categories,
    run_category_imputation,
)
from clipgauge.learning.engagement_rate import (
    predict_engagement_rate,
    run_engagement_rate_model,
)
from clipgauge.learning.segments import cluster_channels, run_channel_segments
from clipgauge.learning.topics import (
    assign_topics,
    run_title_topics,
    build_topic_report,
)
from clipgauge.learning.view_forecast import forecast_views, run_view_forecast
from tests.helpers import (
    assert_rows,
    connect_duckdb,
    draw,
    make_audience,
    make_readings,
    rows_of,
)

TRAINING_IDS = [video_id for video_id in map(str, range(60)) if draw(video_id) < 0.8]
TEST_IDS = [video_id for video_id in map(str, range(60)) if draw(video_id) >= 0.8]


@pytest.fixture(scope="module")
def audience(data_dir):
    return connect_duckdb(data_dir).sql(load_sql_definition("enriched_snapshot")).df()


def test_rate_model_outperforms_mean_baseline(spark, data_dir, audience):
    videos = (
        run_engagement_rate_model(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("video_id")
    )
    engaged = audience[(audience.engagement > 0) & (audience.video_id != "")]
    mean_rates = engaged.groupby("video_id").engagement_rate.mean()
    assert videos.log_rate.to_dict() == pytest.approx(np.log(mean_rates).to_dict())
    assert list(videos.split_name == "train") == [
        draw(video_id) < 0.8 for video_id in videos.index
    ]
    train = videos[videos.split_name == "train"]
    test = videos[videos.split_name == "test"]
    assert ((test.log_rate - test.prediction) ** 2).mean() < 0.8 * (
        (test.log_rate - train.log_rate.mean()) ** 2
    ).mean()


def test_rate_model_has_no_target_leakage_from_test_set(spark):
    def get_predictions(test_likes: int) -> dict:
        variants = [{"likes": 1, "tags": "t0"}, {"likes": 51, "tags": "t1"}]
        rows = [
            {"video_id": video_id, **variants[int(video_id) % 2]}
            for video_id in TRAINING_IDS
        ]
        rows += [
            {"video_id": video_id, "likes": test_likes, "tags": "t1"}
            for video_id in TEST_IDS
        ]
        return dict(
            rows_of(
                predict_engagement_rate(make_audience(spark, rows), 64).select(
                    "video_id", "prediction"
                )
            )
        )

    assert get_predictions(1) == pytest.approx(get_predictions(900))


@pytest.mark.parametrize("videos", [[], TEST_IDS[:1], TRAINING_IDS[:1]])
def test_rate_model_handles_empty_or_minimal_training_data(spark, videos):
    rows = [{"video_id": video_id, "likes": 5} for video_id in [*videos, None, ""]] + [
        {"video_id": "unloved"}
    ]
    predictions = rows_of(predict_engagement_rate(make_audience(spark, rows)))
    assert [row[0] for row in predictions] == videos and np.isfinite(
        [row[3] for row in predictions]
    ).all()


def test_category_imputation_meets_accuracy_threshold(spark, data_dir):
    readings = (
        connect_duckdb(data_dir)
        .sql(load_sql_definition("clean_videos"))
        .filter("video_id <> ''")
        .df()
    )
    modal_categories = (
        readings[readings.category_id != 0]
        .groupby("video_id")
        .category_id.agg(lambda ids: ids.mode()[0])
        .to_dict()
    )
    rows = rows_of(run_category_imputation(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(set(readings.video_id))
    train_labels = {label for _, label, split, _ in rows if split == "train"}
    for video_id, label, split, prediction in rows:
        assert label == modal_categories.get(video_id) and prediction in train_labels
        assert split == (
            "unlabelled"
            if label is None
            else "train" if draw(video_id) < 0.8 else "test"
        )
    assert (
        np.mean(
            [
                label == prediction
                for _, label, split, prediction in rows
                if split == "test"
            ]
        )
        > 0.7
    )


def test_imputation_with_one_or_no_training_categories(spark):
    train_row = {"video_id": TRAINING_IDS[0], "category_id": 2**31 - 1}
    test_row = {"video_id": TEST_IDS[0], "category_id": 5}
    unlabelled_row = {"video_id": "blank"}
    predictions_df = impute_categories(
        make_readings(spark, [train_row, test_row, unlabelled_row])
    ).select("predicted_category")
    assert_rows(predictions_df, [(2**31 - 1,)] * 3)
    assert_rows(
        impute_categories(make_readings(spark, [test_row, unlabelled_row])).select(
            "predicted_category"
        ),
        [(None,)] * 2,
    )


def test_imputation_keeps_full_feature_dimension_with_many_categories(
    spark, monkeypatch
):
    feature_sizes = []
    original_with_features = category_imputation.with_features
    monkeypatch.setattr(
        category_imputation,
        "with_features",
        lambda df, size: feature_sizes.append(size) or original_with_features(df, size),
    )
    rows = [
        {"video_id": i, "category_id": 1 + i % 100, "title": f"sign{i % 100}"}
        for i in range(1_000)
    ]
    predictions_df = impute_categories(make_readings(spark, rows))
    assert (
        feature_sizes == [2**16]
        and predictions_df.where("known_category <> predicted_category").isEmpty()
    )


def test_segments_form_compact_clusters(spark, data_dir, audience):
    channels = (
        run_channel_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("channel_title")
        .sort_index()
    )
    expected = audience.groupby("channel_title").agg(
        {"likes": "size", "views": "mean", "engagement_rate": "mean"}
    )
    assert channels.drop(columns="segment").to_numpy() == pytest.approx(
        expected.to_numpy()
    )

    log_features = np.log(expected.to_numpy() + [0, 0, 0.001])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(channels.segment) == set(range(5))
    centroids = np.stack(
        [points[channels.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == channels.segment).mean() >= 0.95
    assert ((points - centroids[channels.segment]) ** 2).sum() <= 0.6 * (
        points**2
    ).sum()


def test_channels_with_identical_features_share_a_segment(spark):
    identical_df = make_audience(
        spark, [{"channel_title": title} for title in ["a", "b", "", None]]
    )
    assert_rows(
        cluster_channels(identical_df).select("channel_title", "segment"),
        [("a", 0), ("b", 0), ("", 0)],
    )
    assert not rows_of(cluster_channels(identical_df.limit(0)))


def test_synthetic_topics_are_recovered_across_categories(spark):
    likes_by_topic = {
        "soup bread oven salt stew": 10,
        "goal match coach pitch score": 50,
        "별빛 행성 우주 궤도 혜성": 200,
    }
    rng = random.Random(2)
    rows = [
        {
            "video_id": f"{likes}-{i}",
            "title": " ".join(rng.sample(topic.split(), 3)),
            "likes": likes,
            "category_id": 1 + i % 2,
        }
        for topic, likes in likes_by_topic.items()
        for i in range(30)
    ]
    unassignable_rows = [
        {"video_id": "null title"},
        {"video_id": "rare word", "title": "zyx"},
        {"title": "no id"},
    ]
    report = rows_of(
        build_topic_report(
            assign_topics(make_readings(spark, rows * 2 + unassignable_rows), topics=3)
        )
    )
    stats_by_terms = {
        terms and frozenset(terms.split(", ")): (count, rate, share)
        for _, terms, count, _, rate, _, share in report
    }
    assert stats_by_terms.pop(None)[0] == 2
    assert stats_by_terms == {
        frozenset(topic.split()): pytest.approx((30, likes / 1000, 0.5))
        for topic, likes in likes_by_topic.items()
    }


@pytest.mark.parametrize("titles", [[], ["one title"], ["the same"] * 8, [None] * 8])
def test_no_topic_is_assigned_with_insufficient_data(spark, titles):
    rows = [{"video_id": i, "title": title} for i, title in enumerate(titles)]
    assert_rows(
        assign_topics(make_readings(spark, rows)).select("topic"),
        [(None,)] * len(titles),
    )


def test_topic_report_covers_every_video(spark, data_dir):
    report = run_title_topics(spark, data_dir).toArrow().to_pandas()
    expected = (
        connect_duckdb(data_dir)
        .sql("SELECT count(DISTINCT video_id) FROM video_stats WHERE video_id <> ''")
        .fetchall()
    )
    assert [(report.num_videos.sum(),)] == expected
    assert report.topic.nunique() == 24 and report.top_terms.is_unique


def test_topics_are_assigned_despite_large_vocabulary_low_views_or_title_change(spark):
    titles = [
        " ".join(f"w{i}" for i in range(start, start + 40))
        for start in range(0, 40_000, 40)
    ]
    rows = [
        {"video_id": i, "title": title, "views": 5}
        for i, title in enumerate(titles * 3)
    ]
    rows.append({"video_id": 0, "title": "renamed", "trending_date": "2024-02-01"})
    topics_df = assign_topics(make_readings(spark, rows), topics=2)
    assert topics_df.where("topic IS NOT NULL AND top_terms <> ''").count() == 3_000


def test_forecast_outperforms_naive_baseline(spark, data_dir):
    forecasts = run_view_forecast(spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(f"""
        WITH days AS ({load_sql_definition("daily_view_growth")})
        SELECT a.video_id, a.stats_day, if(dense_rank() OVER (ORDER BY a.stats_day DESC) <= 28, 'test', 'train'),
               a.views, b.views
        FROM days a LEFT JOIN days b ON a.video_id = b.video_id AND a.stats_day + 1 = b.stats_day
        """)
    assert_rows(forecasts.drop_columns("forecast"), expected.fetchall())
    assert np.isfinite(np.log(forecasts["forecast"].to_numpy())).all()
    test = forecasts.to_pandas().dropna().query("split_name == 'test'")
    assert (
        np.log(test.forecast / test.next_views).abs().mean()
        < 0.4 * np.log(test.views / test.next_views).abs().mean()
    )


def test_forecast_has_no_leakage_from_test_period(spark):
    def get_forecasts(test_views: list[int], test_days: int = 2) -> list[float]:
        daily_views = [
            (date(2024, 1, 1) + timedelta(n), views)
            for n, views in enumerate([1000, 2000, 4000, *test_views])
        ]
        df = make_audience(
            spark,
            [
                {"video_id": "v", "trending_date": day, "views": views}
                for day, views in daily_views
            ],
        )
        return [
            row.forecast
            for row in forecast_views(df, test_days, min_examples=1)
            .sort("stats_day")
            .collect()
        ]

    assert get_forecasts([5000, 90_000]) == pytest.approx(
        [2000, 4000, 8000, 10_000, 180_000], rel=1e-3
    )
    assert get_forecasts([5000], test_days=28) == [1000, 2000, 4000, 5000]
