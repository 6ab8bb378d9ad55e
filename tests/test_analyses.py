"""Test how each analysis handles nulls, ties and duplicates, using small hand-written inputs."""

import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from clipgauge.plans import (
    categories,
    channels,
    deliveries,
    engagement,
    quality,
    titles,
    videos,
    viewers,
)
from clipgauge.recommender.evaluation import split_by_key
from clipgauge.sources.tables import SCHEMAS, table_path
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    draw,
    make_df,
    make_audience,
    make_readings,
)

ACCOUNTS = [(1, "Ann"), (1, "Ann"), (2, None), (2, "Bo"), (3, "Cy"), (None, "nobody")]
ACTION_ROWS = [
    (1, 1, "watch", "x"),
    (1, 1, "watch", "x"),
    (2, 2, None, None),
    (3, None, "like", "y"),
    (4, 9, "like", "z"),
]
CATALOGUE = [(10, "Songs"), (99, "Quizzes"), (7, "Unused"), (2**32 + 1, "Too large")]


def day(day_of_month: int) -> date:
    """Return a date in January 2024. January 1 is a Monday."""
    return date(2024, 1, day_of_month)


def noon(day_of_month: int, minutes: float = 0) -> datetime:
    return datetime(2024, 1, day_of_month, 12) + timedelta(minutes=minutes)


def named(columns: str, rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def readings(spark, columns: str, *rows):
    return make_readings(spark, named(columns, rows))


def audience(spark, columns: str, *rows):
    return make_audience(spark, named(columns, rows))


def actions(spark, *rows):
    return make_df(
        spark,
        "viewer_actions",
        named("action_id user_id action_type video_id acted_at", rows),
    )


def write_input_tables(data_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(SCHEMAS[name], tables.get(name, [])),
            table_path(data_dir, name),
        )
    return data_dir


def test_activity_joins_fan_out_duplicates_and_never_match_null_keys(spark):
    tables = make_df(spark, "viewers", ACCOUNTS), make_df(
        spark, "viewer_actions", ACTION_ROWS
    )
    matched = [(1, "Ann", "watch", "x")] * 4 + [
        (2, None, None, None),
        (2, "Bo", None, None),
    ]
    unmatched = [(3, "Cy", False, None, None), (None, "nobody", False, None, None)]
    assert_rows(viewers.inner_join_viewer_activity(*tables), matched)
    assert_rows(
        viewers.left_join_viewer_activity(*tables),
        [(*row[:2], True, *row[2:]) for row in matched] + unmatched,
    )


def test_activity_summary_deduplicates_accounts_and_actions(spark):
    summary = viewers.summarise_viewer_activity(
        make_df(spark, "viewers", ACCOUNTS),
        make_df(spark, "viewer_actions", ACTION_ROWS),
    )
    assert_rows(
        summary.drop("first_at", "last_at"),
        [(1, "Ann", 1, 1, 0, 0), (2, "Bo", 1, 0, 0, 0), (3, "Cy", 0, 0, 0, 0)],
    )


def test_affinity_uses_most_frequent_category_per_video(spark):
    stats = readings(
        spark,
        "video_id category_id",
        ("a", 99),
        ("a", 10),
        ("a", 0),
        ("a", 0),
        ("b", "junk"),
    )
    watches = actions(
        spark,
        *[
            (key, 1, "watch", video, None)
            for key, video in enumerate(["a", "b", None, "new"])
        ]
        * 2
    )
    affinity = viewers.compute_viewer_category_affinity(
        watches, stats, make_df(spark, "video_categories", CATALOGUE)
    )
    assert_rows(affinity, [(1, 10, "Songs", 1, 0.25), (1, 0, "Other", 3, 0.75)])


def test_asof_join_ignores_future_stats(spark):
    history = [("a", day(2), 2000, 1), ("a", day(2), 1000, 9), ("a", day(9), 5000, 0)]
    stats = audience(spark, "video_id trending_date views likes", *history)
    times = [
        ("a", noon(1)),
        ("a", noon(2)),
        ("a", noon(8)),
        ("a", None),
        (None, noon(9)),
    ]
    actions_df = actions(
        spark, *[(key, None, None, *row) for key, row in enumerate(times)] * 2
    )
    matched = (day(2), 2000, 9)
    unmatched = (None, None, None)
    expected = [
        (key, *times[key], *(matched if key in (1, 2) else unmatched))
        for key in range(5)
    ]
    assert_rows(viewers.join_action_stats_asof(actions_df, stats), expected)


def test_retention_counts_distinct_users_in_weeks_starting_monday(spark):
    visits = [
        (1, noon(7)),
        (1, noon(8)),
        (1, noon(9)),
        (2, noon(1)),
        (3, noon(8)),
        (None, noon(1)),
        (4, None),
    ]
    actual = viewers.compute_viewer_retention(
        actions(spark, *((0, user, None, None, time) for user, time in visits))
    )
    assert_rows(
        actual, [(day(1), 0, 2, 2, 1.0), (day(1), 1, 1, 2, 0.5), (day(8), 0, 1, 1, 1.0)]
    )


def test_funnel_counts_distinct_viewers_and_ignores_reactions_without_watch(spark):
    steps = [
        (1, "watch"),
        (1, "like"),
        (1, "like"),
        (1, "share"),
        (2, "watch"),
        (3, "comment"),
        (None, "watch"),
    ]
    actions_df = actions(
        spark,
        *(
            (0, user, kind, video, None)
            for user, kind in steps
            for video in ("a", "", None)
        )
    )
    assert_rows(viewers.build_video_funnel(actions_df), [("a", 2, 1, 0, 1, 0.5)])


def test_watch_transition_requires_different_video_within_30_minutes(spark):
    watches = [
        (2, "b", 0),
        (1, "a", 0),
        (3, "b", 10),
        (4, "a", 40),
        (5, "c", 70),
        (6, "b", 100.01),
    ]
    rows = [
        (key, 1, "watch", video, noon(1, minutes)) for key, video, minutes in watches
    ] * 2
    rows += [
        (7, 1, "like", "z", noon(1, 50)),
        (8, 1, "watch", None, noon(1, 55)),
        (9, None, "watch", "z", noon(1)),
    ]
    assert_rows(
        viewers.count_watch_transitions(actions(spark, *rows)),
        [("a", 1, "b", 1, 0.5), ("a", 2, "c", 1, 0.5), ("b", 1, "a", 1, 1.0)],
    )


def test_category_lookup_returns_both_names_per_distinct_category(spark, tmp_path):
    stats = [
        {"category_id": text}
        for text in ["10", "010", "99", "1", None, "x", str(2**32 + 1)]
    ]
    labels = categories.run_category_lookup(
        spark,
        write_input_tables(tmp_path, video_stats=stats, video_categories=CATALOGUE),
    )
    expected = [
        (10, "Music", "Songs"),
        (99, "Other", "Quizzes"),
        (1, "Film & Animation", "Other"),
        (0, "Other", "Other"),
    ]
    assert_rows(labels, expected)


def test_top_videos_are_ranked_by_peak_within_each_category(spark):
    rows = [
        (10, "a", 5),
        (10, "a", 1),
        (10, "B", 5),
        (10, "c", 4),
        (0, "a", 2),
        (0, "", 9),
    ]
    df = audience(spark, "category_id video_id likes", *rows)
    top_videos = categories.top_videos_per_category(
        df, make_df(spark, "video_categories", CATALOGUE), k=2
    )
    assert_rows(
        top_videos,
        [(10, 1, "Songs", "B", 5), (10, 2, "Songs", "a", 5), (0, 1, "Other", "a", 2)],
    )


def test_channel_share_breaks_ties_with_nulls_first(spark):
    df = audience(
        spark,
        "category_id channel_title likes",
        (1, "a", 1),
        (1, "a", 1),
        (1, None, 2),
        (1, "b", 4),
        (2, "a", 0),
    )
    expected = [
        (1, "b", 1, 4, 0.5, 0.5),
        (1, None, 2, 2, 0.25, 0.75),
        (1, "a", 3, 2, 0.25, 1.0),
        (2, "a", 1, 0, None, None),
    ]
    assert_rows(categories.category_channel_share(df), expected)


def test_monthly_trend_compares_only_consecutive_months(spark):
    months = [(1, 0), (2, 10), (3, 30), (3, 30), (5, 10)]
    df = audience(
        spark,
        "publish_time likes",
        *((datetime(2024, month, 9), likes) for month, likes in months),
        (None, 5)
    )
    trend = categories.category_monthly_trend(df).selectExpr(
        "month(publish_month)", "num_records", "rate_ratio"
    )
    assert_rows(trend, [(1, 1, None), (2, 1, None), (3, 2, 3.0), (5, 1, None)])


def test_time_to_trend_uses_first_record_and_can_be_negative(spark):
    history = [
        ("a", day(3), noon(1), 1),
        ("a", day(3), noon(1), 2),
        ("a", day(9), noon(1), 5),
        ("b", day(1), noon(9), 2),
    ]
    df = readings(
        spark,
        "video_id trending_date publish_time category_id",
        *history * 2,
        ("c", day(1), None, 2)
    )
    assert_rows(categories.time_to_trend(df), [(2, 2, 1, -3.0, -3.0, 1.0)])


def test_survival_treats_still_trending_videos_as_censored(spark):
    days = {"a": [1, 1], "b": [9], "c": [2, 4], "d": [5, 9], "": [20], None: [21]}
    history = [(video, day(n), 7) for video in days for n in days[video]]
    df = readings(
        spark,
        "video_id trending_date category_id",
        *history,
        ("a", day(1), 3),
        ("c", day(4), 9),
        ("e", None, 7)
    )
    assert_rows(
        categories.trending_survival(df),
        [(7, 1, 4, 1, 1, 0.75), (7, 3, 2, 1, 0, 0.375), (7, 5, 1, 0, 1, 0.375)],
    )


def test_latest_video_stats_come_from_single_record(spark):
    history = [
        ("a", day(1), 9000, "old"),
        ("a", day(2), 5, "x"),
        ("a", day(2), 7, None),
        ("a", None, 9999, "y"),
    ]
    df = readings(
        spark,
        "video_id trending_date views title",
        *history * 2,
        ("b", None, 1, "t"),
        ("", day(1), 1, "t")
    )
    latest = videos.get_latest_video_stats(df).select(
        "video_id", "first_day", "last_day", "views", "title", "num_records"
    )
    assert_rows(
        latest, [("a", day(1), day(2), 7, None, 8), ("b", None, None, 1, "t", 1)]
    )


def test_top_distinct_videos_keeps_best_record_per_video(spark):
    df = audience(
        spark,
        "video_id likes views",
        ("b", 8, 1000),
        ("b", 8, 2000),
        ("a", 8, 4000),
        ("c", 1, 1000),
        (None, 99, 1000),
    )
    expected = [
        (1, "a", None, None, 4000, 8, 0.002),
        (2, "b", None, None, 2000, 8, 0.004),
    ]
    assert_rows(videos.get_top_distinct_videos(df, k=2), expected)


def test_view_growth_spans_date_gaps_and_can_be_negative(spark):
    history = [
        ("a", day(1), 3000, 1),
        ("a", day(1), 2000, 5),
        ("a", day(5), 1000, 6),
        ("a", "soon", 9000, 9),
    ]
    growth = videos.daily_view_growth(
        audience(spark, "video_id trending_date views likes", *history * 2)
    )
    assert_rows(
        growth,
        [
            ("a", day(1), 3000, 5, None, None, None, None),
            ("a", day(5), 1000, 6, 4, -2000, 1, -500.0),
        ],
    )


def test_date_gap_ends_trending_streak(spark):
    history = [("a", day(n), views) for n, views in [(1, 5), (2, 9), (2, 9), (4, 3)]]
    streaks = videos.find_trending_streaks(
        readings(
            spark,
            "video_id trending_date views",
            *history,
            ("a", None, 99),
            (None, day(3), 1)
        )
    )
    assert_rows(
        streaks, [("a", 1, day(1), day(2), 2, 9), ("a", 2, day(4), day(4), 1, 3)]
    )


def test_rank_change_uses_previous_rank_outside_top_k(spark):
    rows = [
        ("b", day(1), 5),
        ("a", day(1), 5),
        ("b", day(2), 7),
        ("b", day(2), 7),
        ("a", day(2), 6),
        ("b", day(4), 1),
    ]
    changes = videos.compute_daily_rank_changes(
        audience(spark, "video_id trending_date likes", *rows, (None, day(1), 9)), k=1
    )
    assert_rows(
        changes,
        [
            (day(1), 1, "a", 5, None, None),
            (day(2), 1, "b", 7, 2, 1),
            (day(4), 1, "b", 1, None, None),
        ],
    )


def test_reverted_title_creates_new_version(spark):
    daily_titles = [
        (1, "One"),
        (3, "One"),
        (4, None),
        (4, ""),
        (5, "One"),
        (5, "one"),
        (6, "One"),
    ]
    history = videos.build_title_history(
        readings(
            spark,
            "video_id trending_date title",
            *(("a", day(n), t) for n, t in daily_titles)
        )
    )
    assert_rows(
        history,
        [
            ("a", 1, "One", day(1), day(5)),
            ("a", 2, "one", day(5), day(6)),
            ("a", 3, "One", day(6), None),
        ],
    )


def test_word_count_handles_unicode_and_includes_duplicates(spark):
    counts = titles.count_words(
        readings(
            spark,
            "title",
            ["Café_24 a 한글!"],
            ["한글 zz"],
            ["한글 zz"],
            ["CAFÉ_24"],
            [None],
        )
    )
    assert_rows(titles.get_top_words(counts, k=2), [(1, "한글", 3), (2, "café_24", 2)])


def test_rising_keywords_compare_with_previous_calendar_week(spark):
    daily_titles = [(7, "bb aa cc"), (8, "aa bb"), (8, "bb bb"), (22, "bb")]
    df = audience(
        spark,
        "trending_date title",
        *((day(n), title) for n, title in daily_titles),
        (None, "zz")
    )
    expected = [
        (day(1), 1, "aa", 1, 0, 1),
        (day(1), 2, "bb", 1, 0, 1),
        (day(8), 1, "bb", 3, 1, 2),
        (day(22), 1, "bb", 1, 0, 1),
    ]
    assert_rows(titles.find_rising_keywords(df, k=2), expected)


def test_tfidf_downweights_keywords_shared_by_all_categories(spark):
    df = audience(
        spark,
        "category_id title",
        (1, "all bb aa"),
        (1, "all bb aa"),
        (None, "all cc"),
        (3, None),
    )
    assert_rows(
        titles.rank_category_keywords(df, k=1),
        [(1, 1, "aa", 2, 2 * math.log(2)), (0, 1, "cc", 1, math.log(2))],
    )


def test_keyword_lift_uses_all_records_as_baseline(spark):
    df = audience(
        spark,
        "video_id title likes",
        ("a", "go go", 30),
        ("b", "GO rare", 30),
        (None, "go rare", 60),
        ("c", None, 0),
    )
    assert_rows(
        titles.compute_keyword_engagement(df, min_videos=2),
        [("go", 2, 3, 0.04, 0.04 / 0.03)],
    )


def test_keyword_pairs_count_distinct_titles(spark):
    df = audience(
        spark,
        "title",
        ["bb aa"],
        ["bb aa"],
        ["AA bb bb"],
        ["aa cc bb"],
        ["aa cc"],
        ["aa cc"],
        [""],
        [None],
    )
    assert_rows(titles.find_keyword_pairs(df), [("aa", "bb", 3, 3 * 5 / (4 * 3))])


def test_tag_report_counts_each_record_once_per_tag(spark):
    rows = [
        ("a", "c", " Hip Hop |hip hop||É", 10),
        ("a", "", "é", 30),
        (None, None, "é", 20),
        ("b", "c", None, 0),
    ]
    report = titles.build_tag_report(
        audience(spark, "video_id channel_title tags likes", *rows)
    )
    assert_rows(report, [("hip hop", 1, 1, 1, 0.01), ("é", 3, 1, 1, 0.02)])


def test_cube_distinguishes_subtotals_from_null_publish_times(spark):
    cube = engagement.build_posting_time_cube(
        audience(spark, "publish_time likes", (noon(1), 10), (noon(1), 10), (None, 40))
    )
    expected = [
        (6, None, None, 12, 2, 2000, 0.01),
        (6, None, None, None, 1, 1000, 0.04),
        (7, None, None, None, 3, 3000, 0.02),
    ]
    assert_rows(cube.filter("rolled_up >= 6"), expected)


def test_flag_is_set_only_by_case_insensitive_true(spark):
    flags = [("TRUE", 3, 1), ("true", 3, 1), (" True", 0, 0), (None, 0, 0)]
    impact = engagement.compute_flag_impact(
        audience(spark, "comments_disabled likes dislikes", *flags)
    )
    assert_rows(
        impact,
        [
            (True, False, False, 2, 2000, 0.003, 0.25),
            (False, False, False, 2, 2000, 0.0, None),
        ],
    )


def test_outliers_exclude_rates_at_threshold_and_keep_duplicates(spark):
    likes = [10] * 5 + [20] * 5 + [50, 51, 51]
    outliers = engagement.find_engagement_outliers(
        audience(spark, "likes", *zip(likes))
    )
    assert_rows(outliers, [(None, None, None, 0, 0.051, 0.05)] * 2)


def test_correlation_is_null_for_constant_metrics(spark):
    df = audience(
        spark,
        "category_id views likes",
        (1, 1000, 8),
        (1, 1000, 8),
        (1, 3000, None),
        (2, 1000, 1),
    )
    correlations = engagement.compute_metric_correlations(df)
    assert correlations.count() == 12
    assert_rows(correlations.dropna(), [(1, "likes", "views", 3, -1.0)])


def test_scorecard_attributes_video_to_latest_channel(spark):
    history = [
        ("a", day(1), "old", 9000, 0),
        ("a", day(2), None, 1000, 10),
        ("b", None, None, 3000, 90),
    ]
    declining_views = [("c", day(1), "old", 5000, 0), ("c", day(2), "old", 999, 0)]
    scorecard = channels.channel_scorecard(
        readings(
            spark,
            "video_id trending_date channel_title views likes",
            *history * 2,
            *declining_views
        )
    )
    assert_rows(scorecard, [(None, 2, 4000, 100, 0.025, 0.02, 2000.0)])


def test_best_hour_breaks_ties_by_earliest_hour(spark):
    posts = [
        ("c", noon(1, 60), 30),
        ("c", noon(1), 20),
        ("c", noon(2), 40),
        ("c", None, 99),
        (None, noon(1), 99),
    ]
    best_hours = channels.best_hour_per_channel(
        audience(spark, "channel_title publish_time likes", *posts)
    )
    assert_rows(best_hours, [("c", 12, 0.03, 2, 0.03, 2)])


def test_rolling_engagement_averages_over_records_not_days(spark):
    posts = [
        ("a", day(1), 10),
        ("a", day(1), 10),
        ("", day(7), 40),
        ("b", day(8), 20),
        ("b", None, 99),
    ]
    rolling = channels.channel_rolling_engagement(
        audience(spark, "video_id trending_date likes", *posts)
    )
    assert_rows(
        rolling,
        [
            (None, day(1), 2, 1, 0.01),
            (None, day(7), 3, 1, 0.02),
            (None, day(8), 2, 1, 0.03),
        ],
    )


def test_file_audit_counts_ragged_records_and_detects_duplicate_files(spark):
    ragged = (
        ' video_id ,title,channel_title\r\na,"two\nlines",c\r\n\r\nshort\r\n,,,\r\n'
    )
    texts = [ragged, None, "", "Title,views\nx,1", ragged, ""]
    audit = deliveries.audit_export_files(
        make_df(spark, "video_exports", named("export_id csv_text", enumerate(texts)))
    )
    expected = [
        (0, "accepted", 3, 1, 1, None),
        (3, "rejected", 1, 0, 0, None),
        (4, "accepted", 3, 1, 1, 0),
    ]
    assert_rows(
        audit.drop("missing_columns"),
        expected + [(key, "empty", 0, 0, 0, None) for key in (1, 2, 5)],
    )
    assert_rows(
        audit.selectExpr("size(split(missing_columns, ','))").dropna(),
        [(13,), (13,), (15,)],
    )


def test_reconciliation_compares_max_views_per_day(spark):
    records = [
        "same,01,2000",
        "same,01,1500",
        "up,02,3000",
        "down,02,1000",
        "new,03,1000",
        "new,03,1000",
        ",09,5000",
    ]
    lines = ["{},t,c,2024-01-{},{}".format(*record.split(",")) for record in records]
    text = "\n".join(["video_id,title,channel_title,trending_date,views", *lines])
    exports = make_df(
        spark,
        "video_exports",
        [(1, "a.csv", noon(10), text), (2, "b.csv", noon(10), None)],
    )
    existing_stats = audience(
        spark,
        "video_id trending_date views",
        ("same", day(1), 2000),
        ("up", day(2), 2000),
        ("down", day(2), 2000),
    )
    assert_rows(
        deliveries.reconcile_deliveries(exports, existing_stats),
        [(1, day(1), day(3), 7, 1, 1, 1, 1)],
    )


def test_link_audit_distinguishes_null_ids_from_orphaned_ids(spark, tmp_path):
    audit = quality.run_id_link_audit(
        spark,
        write_input_tables(
            tmp_path, viewers=ACCOUNTS, viewer_actions=ACTION_ROWS + ACTION_ROWS[-1:]
        ),
    )
    expected = [
        ("viewer_actions", "user_id", "viewers", 6, 1, 2, 1),
        ("viewer_actions", "video_id", "video_stats", 6, 6, 0, 0),
    ]
    assert_rows(audit.filter("total_rows > 0"), expected)


def test_coercion_audit_distinguishes_valid_zeros_from_coerced_zeros(spark):
    values = [("1000", "0"), ("1000", ""), ("1000", None), ("5", "-1"), ("5", "-1")]
    audit = quality.audit_coercions(
        make_df(spark, "video_stats", named("views likes", values))
    )
    assert_rows(
        audit.filter("column_name IN ('views', 'likes')"),
        [("views", 0, 5, 0, 0), ("likes", 1, 1, 3, 2)],
    )


def test_split_by_key_assigns_each_pair_to_one_split_and_flags_cold_start(spark):
    pairs = [(user, item) for user in range(7) for item in range(7)] + [
        (user, 0) for user in range(10, 30)
    ]
    train_pairs = [pair for pair in pairs if draw(*pair) < 0.8]
    users, items = map(set, zip(*train_pairs))
    expected = [
        (
            user,
            item,
            rating,
            "train" if (user, item) in train_pairs else "test",
            user not in users or item not in items,
        )
        for user, item in pairs
        for rating in (1.0, 1.0, 5.0)
    ]
    assert {row[3:] for row in expected} == {
        ("train", False),
        ("test", False),
        ("test", True),
    }
    assert_rows(
        split_by_key(make_df(spark, "video_ratings", [row[:3] for row in expected])),
        expected,
    )
