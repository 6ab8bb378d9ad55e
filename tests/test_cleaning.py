"""Test cleaning rules, derived columns and tokenizers on synthetic and deliberately corrupted values."""

import re
from datetime import date, datetime

import hypothesis
import pytest
from hypothesis import strategies
from pyspark.sql.functions import col

from clipgauge.functions.measures import category_name
from clipgauge.functions.periods import hour_start, month_start, time_bucket, week_start
from clipgauge.functions.text import keywords, tag_set, words
from clipgauge.operators.cleaning import clean
from clipgauge.operators.enrichment import (
    DERIVED_COLUMNS,
    enrich,
    filter_min_views,
    filter_non_empty_titles,
    with_stats_day,
)
from clipgauge.plans.quality import count_bad_titles, audit_coercions, get_invalid_rows
from clipgauge.sources.tables import from_rows, load_table
from tests.helpers import assert_rows, make_df, make_readings, rows_of, settings


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def cleaned(spark, column, texts):
    return [
        value
        for (value,) in rows_of(
            make_readings(spark, [{column: text} for text in texts]).select(column)
        )
    ]


def tokens(spark, tokenizer, texts):
    return [
        value
        for (value,) in rows_of(
            make_df(spark, "text string", zip(texts)).select(tokenizer(col("text")))
        )
    ]


@pytest.mark.usefixtures("either_ansi_mode")
def test_counts_parse_only_in_range_digit_strings(spark):
    assert cleaned(
        spark, "likes", ["007", "12\n", "0" * 30 + "5", str(2**63 - 1)]
    ) == [7, 12, 5, 2**63 - 1]
    invalid = [
        None,
        "",
        "-5",
        "+5",
        " 7",
        "7 ",
        "1.5",
        "1e3",
        "1,200",
        "١٢",
        "1\n\n",
        "1\u2028",
        str(2**63),
    ]
    assert set(cleaned(spark, "likes", invalid)) == {0}
    assert cleaned(
        spark, "category_id", ["010", "2147483647", "2147483648", "10.0"]
    ) == [10, 2**31 - 1, 0, 0]


@pytest.mark.usefixtures("either_ansi_mode", "new_york")
def test_publish_time_is_parsed_without_time_zone_conversion(spark):
    with_suffixes = [
        "2024-03-10T02:30:01.999Z",
        "2024-03-10T02:30:01+05:30",
        "2024-03-10 02:30:01junk",
    ]
    assert set(cleaned(spark, "publish_time", with_suffixes)) == {
        datetime(2024, 3, 10, 2, 30, 1)
    }
    malformed = [
        None,
        "2024-03-10",
        " 2024-03-10T02:30:01",
        "2024-03-10t02:30:01",
        "0000-01-01T00:00:00",
    ]
    out_of_range = [
        "2023-02-29T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
    ]
    assert set(cleaned(spark, "publish_time", malformed + out_of_range)) == {None}


def test_only_null_flags_are_filled(spark):
    assert cleaned(spark, "ratings_disabled", [None, "", "TRUE", "maybe"]) == [
        "False",
        "",
        "TRUE",
        "maybe",
    ]


def test_headers_are_trimmed_and_missing_columns_added(spark):
    raw_df = make_df(
        spark,
        "` views ` string, Likes string, `market.zone` string",
        [("12", "5", "north")],
    )
    assert clean(raw_df).first().asDict() == {
        "views": 12,
        "likes": 0,
        "market.zone": "north",
        "dislikes": 0,
        "comment_count": 0,
        "category_id": 0,
        "publish_time": None,
        "comments_disabled": "False",
        "ratings_disabled": "False",
        "video_error_or_removed": "False",
    }


def test_clean_is_idempotent(spark, awkward_dir):
    cleaned_df = clean(load_table(spark, awkward_dir, "video_stats"))
    assert clean(cleaned_df).dtypes == cleaned_df.dtypes
    assert_rows(clean(cleaned_df), rows_of(cleaned_df), ordered=True)


@pytest.mark.usefixtures("new_york")
def test_derived_columns(spark):
    rows = [
        {
            "views": 10,
            "likes": 15,
            "comment_count": 5,
            "dislikes": 9,
            "publish_time": "2024-03-10T02:30:00Z",
        },
        {"views": 0, "likes": 5, "category_id": 10},
    ]
    derived = enrich(make_readings(spark, rows)).select(*DERIVED_COLUMNS)
    assert_rows(derived, [(20, 2.0, 2, "Sun", "Other"), (5, 0.0, None, None, "Music")])


def test_custom_category_mapping_preserves_labels(spark):
    ids = make_df(spark, "id int", [(1,), (10,)])
    labels = ids.select(
        category_name(col("id"), {1: "Kids' Corner"}, "?"), category_name(col("id"), {})
    )
    assert_rows(labels, [("Kids' Corner", "Other"), ("?", "Other")])


def test_row_filters(spark):
    rows = [
        {"views": "999", "title": " "},
        {"views": "1000", "title": ""},
        {"views": "1,001"},
    ]
    stats = clean(from_rows(spark, rows, "video_stats"))
    assert_rows(filter_min_views(stats).select("views"), [(1000,)])
    assert_rows(filter_non_empty_titles(stats).select("title"), [(" ",)])
    assert_rows(count_bad_titles(stats), [(3, 2, 1)])
    assert_rows(count_bad_titles(stats.drop("title")), [(3, 3, 1)])
    assert_rows(count_bad_titles(stats.limit(0)), [(0, 0, 0)])


def test_stats_day_requires_strict_iso_date(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024-02-29T00:00:00",
    ]
    days = with_stats_day(
        make_readings(spark, [{"trending_date": text} for text in texts])
    ).select("stats_day")
    assert_rows(days, [(date(2024, 2, 29),)] + [(None,)] * 5, ordered=True)


@pytest.mark.usefixtures("new_york")
def test_periods_ignore_the_session_time_zone(spark):
    timestamps = [datetime(2024, 3, 10, 2, 45), datetime(1969, 12, 31, 23, 59)]
    time_col = col("time")
    periods = make_df(spark, "time timestamp_ntz", zip(timestamps)).select(
        hour_start(time_col),
        week_start(time_col),
        month_start(time_col),
        time_bucket(time_col, 30) % 48,
    )
    assert rows_of(periods) == [
        (datetime(2024, 3, 10, 2), date(2024, 3, 4), date(2024, 3, 1), 5),
        (datetime(1969, 12, 31, 23), date(1969, 12, 29), date(1969, 12, 1), -1),
    ]


def test_quarantine_lists_invalid_columns(spark):
    rows = [
        {"video_id": "a", "likes": "0"},
        {"video_id": "b", "likes": "", "ratings_disabled": "true"},
    ]
    raw_df = make_df(spark, "video_stats", rows)
    assert_rows(
        get_invalid_rows(raw_df).select("video_id", "invalid_columns"),
        [("b", "likes,ratings_disabled")],
    )
    assert [row[1:] for row in rows_of(audit_coercions(raw_df.limit(0)))] == [
        (0, 0, 0, 0)
    ] * 9


def test_tokenizers_intentionally_apply_different_rules(spark):
    title = 'Don\'t "STOP", Café_24 (한글) a 7 x2 \u212aey ΟΔΟΣ'
    assert tokens(spark, words, [title, None]) == [
        ["don", "stop", "café_24", "한글", "x2", "key", "οδος"],
        None,
    ]
    assert tokens(spark, keywords, [title, ""]) == [
        ["don", "stop", "caf", "24", "x2", "ey"],
        [],
    ]
    assert tokens(spark, tag_set, [" Big  Cat |big  cat|| |\tÉ|x"]) == [
        ["big  cat", "\té", "x"]
    ]


@hypothesis.settings(max_examples=10, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    strategies.lists(
        strategies.text("aZ9_ '-éİßΣ²한😀\u0301\u212a\U00010400\n"), min_size=20
    )
)
def test_tokenizers_match_python_regex(spark, titles):
    assert tokens(spark, words, titles) == [
        re.findall(r"\w\w+", title.lower()) for title in titles
    ]
    assert tokens(spark, keywords, titles) == [
        [token.lower() for token in re.findall("[A-Za-z0-9]{2,}", title)]
        for title in titles
    ]
