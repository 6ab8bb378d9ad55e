"""Check that samples and sketches stay within their stated error bounds of the exact results."""

import math
from collections import Counter

import pytest

from clipgauge.definitions import load_sql_definition
from clipgauge.operators.sampling import sample_rows, train_test_split
from clipgauge.plans import estimates
from clipgauge.plans.readings import run_random_row_sample
from clipgauge.recommender.evaluation import run_ratings_random_split
from tests.helpers import connect_duckdb, draw, make_df, rows_of


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_one_percent(sample_size: int, population_size: int) -> bool:
    return (
        abs(sample_size - population_size / 100)
        <= 5 * math.sqrt(population_size / 100) + 3
    )


def test_random_sample_is_a_reproducible_one_percent_subset(spark, folder):
    population = Counter(
        connect_duckdb(folder).sql(load_sql_definition("clean_videos")).fetchall()
    )
    sample = Counter(rows_of(run_random_row_sample(spark, folder)))
    assert sample <= population and is_one_percent(sample.total(), population.total())
    assert sample == Counter(rows_of(run_random_row_sample(spark, folder)))


def test_keyed_sample_ignores_partitioning_and_drops_null_keys(spark):
    keys = ["", "ü", *map(str, range(100))]
    sample_df = sample_rows(
        make_df(spark, "key string", zip([None, *keys, *keys])).repartition(5),
        0.5,
        keys=["key"],
    )
    assert Counter(rows_of(sample_df)) == {(key,): 2 for key in keys if draw(key) < 0.5}


def test_random_split_assigns_each_rating_exactly_once(spark, folder):
    rows = rows_of(run_ratings_random_split(spark, folder))
    ratings = (
        connect_duckdb(folder)
        .sql("SELECT user_id, item_id, rating FROM video_ratings")
        .fetchall()
    )
    assert Counter(row[:3] for row in rows) == Counter(ratings)
    assert (
        abs(Counter(row[3] for row in rows)["train"] - 0.8 * len(rows))
        <= 2 * math.sqrt(len(rows)) + 3
    )
    assert rows == rows_of(run_ratings_random_split(spark, folder))


@pytest.mark.parametrize("keys", [(), ("id",)])
def test_train_and_test_sets_are_complementary(spark, keys):
    train, test = map(
        rows_of, train_test_split(spark.range(500).repartition(4), keys=keys)
    )
    assert sorted(train + test) == list(zip(range(500))) and 60 < len(test) < 140


def test_approx_audience_is_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT channel_title, date_trunc('month', acted_at)::DATE AS month, count(DISTINCT user_id)
        FROM viewer_actions JOIN (SELECT DISTINCT video_id, channel_title FROM video_stats) USING (video_id)
        WHERE video_id <> '' AND channel_title <> '' AND user_id IS NOT NULL AND acted_at IS NOT NULL
        GROUP BY channel_title, ROLLUP (month)
        """)
    expected = {(channel, month): count for channel, month, count in exact.fetchall()}
    estimated = rows_of(estimates.run_approx_channel_audience(spark, folder))
    assert len(estimated) == len(expected)
    assert all(
        count == pytest.approx(expected[channel, month], rel=0.05, abs=2)
        for channel, month, count in estimated
    )


def test_overlapping_audiences_are_not_double_counted(spark):
    actions_df = spark.range(150_000).selectExpr(
        "id % 60000 AS user_id",
        "string(id % 7) AS video_id",
        "timestamp_ntz'2024-01-01 00:00:00' AS acted_at",
    )
    readings_df = make_df(
        spark,
        "video_id string, channel_title string",
        [(str(i), "c") for i in range(7)],
    )
    counts = [
        count
        for _, _, count in rows_of(
            estimates.approx_channel_audience(actions_df, readings_df)
        )
    ]
    assert counts == pytest.approx([60_000, 60_000], rel=0.03)


def test_approx_quantiles_are_within_rank_error(spark, folder):
    enriched_pdf = (
        connect_duckdb(folder)
        .sql(load_sql_definition("enriched_snapshot"))
        .df()
        .rename(columns={"engagement_rate": "rate"})
    )
    rows = rows_of(estimates.run_approx_category_quantiles(spark, folder))
    assert len(rows) == 6 * enriched_pdf.category_id.nunique()
    for category, metric, percentile, row_count, estimate in rows:
        values = enriched_pdf[enriched_pdf.category_id == category][metric]
        assert row_count == len(values) and values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (percentile + 1) / 100 * row_count + 1
        assert (values <= estimate).sum() >= (percentile - 1) / 100 * row_count - 1


def assert_frequent_words(result_df, counts: dict) -> None:
    total = sum(counts.values())
    reported = {
        word: estimate
        for word, estimate, reported_total in rows_of(result_df)
        if reported_total == total
    }
    assert {word for word, count in counts.items() if count >= total / 1000} <= set(
        reported
    )
    assert all(
        counts[word] >= total / 2000 >= abs(counts[word] - estimate)
        for word, estimate in reported.items()
    )


@pytest.mark.usefixtures("many_partitions")
def test_frequent_words(spark, folder):
    counts = dict(
        connect_duckdb(folder).sql(load_sql_definition("title_word_counts")).fetchall()
    )
    assert_frequent_words(estimates.run_approx_frequent_words(spark, folder), counts)


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    titles_df = spark.range(100_000, numPartitions=2).selectExpr(
        "concat('rare', id, ' w', if(id % 2 = 0, id % 480, 1000 + id % 1100)) AS title"
    )
    counts = Counter(word for (title,) in rows_of(titles_df) for word in title.split())
    assert_frequent_words(estimates.approx_frequent_words(titles_df), counts)
    assert not rows_of(estimates.approx_frequent_words(titles_df.filter("title = ''")))


def test_sampled_category_report_is_within_sampling_error(spark, data_dir):
    rates = (
        connect_duckdb(data_dir)
        .sql(load_sql_definition("enriched_snapshot"))
        .df()
        .groupby("category_id")
        .engagement_rate
    )
    rows = rows_of(estimates.run_sampled_category_report(spark, data_dir))
    num_within_tolerance = 0
    for category, sample_size, estimated_records, rate, error in rows:
        population = rates.get_group(category)
        assert (
            is_one_percent(sample_size, len(population))
            and estimated_records == 100 * sample_size
        )
        assert (error is None) == (sample_size == 1)
        num_within_tolerance += abs(rate - population.mean()) <= 4 * population.std(
            ddof=0
        ) / math.sqrt(sample_size)
    assert num_within_tolerance >= 0.8 * len(rows) > 0
