"""Test the five reports, their export jobs and the CLI."""

from dataclasses import replace

import pytest

from clipgauge.__main__ import main
from clipgauge.definitions import load_sql_definition
from clipgauge.jobs.analytics_run import (
    RunInputs,
    execute_analytics_pipeline,
    run_full_analytics_run,
)
from clipgauge.jobs.report_export import export_reports, summarize_saved_outputs
from clipgauge.plans.readings import load_audience, run_enriched_snapshot
from clipgauge.plans.reports import (
    REPORTS,
    run_top_videos,
    top_categories,
    top_channels,
    top_videos,
)
from tests.helpers import (
    assert_rows,
    connect_duckdb,
    read_csv_records,
    get_physical_plan,
    rows_of,
)

FIVE_READINGS_CSV = '''video_id,title,channel_title,category_id,publish_time,views,likes,comment_count
a,"Hello, World",c1,10,2018-01-01T19:00:00.000Z,1000,90,10
a,"Hello, World",c1,10,2018-01-01T19:00:00.000Z,4000,180,20
b,Café world,c2,99,soon,2000,x,50
c,,c2,24,2018-01-02T05:30:00+05:30,5000,400,100
d,"hello
""again""",c3,24,2018-01-02T05:00:00Z,999,500,0
'''


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "five.csv").write_text(FIVE_READINGS_CSV, encoding="utf-8")
    return input_dir


def saved(report_dir) -> list[str]:
    return [
        ",".join(
            f"{float(field):g}" if field.startswith("0.") else field for field in record
        )
        for record in read_csv_records(report_dir)
    ]


def test_reports_match_expected_output_for_sample_csv(spark, inbox, tmp_path):
    out_dir = tmp_path / "out"
    main(["reports", "--csv", str(inbox), "--out", str(out_dir)])
    assert saved(out_dir / "top_categories.csv") == [
        "Entertainment,0.1,5000,1",
        "Music,0.075,5000,2",
        "Other,0.025,2000,1",
    ]
    assert saved(out_dir / "best_hours.csv") == ["5,0.1", "19,0.075", ",0.025"]
    assert [
        f"{row[0]} {row[6]}" for row in read_csv_records(out_dir / "top_videos.csv")
    ] == ["c 500", "a 200", "a 100", "b 50"]
    assert saved(out_dir / "top_channels.csv") == [
        "c2,7000,550,0.0625,2",
        "c1,5000,300,0.075,2",
    ]
    assert saved(out_dir / "trending_keywords_overall.csv") == [
        "world,3",
        "hello,2",
        "caf,1",
    ]
    assert all(
        len(list((out_dir / report.file_name).glob("part-*"))) == 1
        for report in REPORTS
    )


def test_rerun_overwrites_outputs_and_preserves_extra_columns(spark, inbox, tmp_path):
    out_dir = tmp_path / "out"
    for name in ("cleaned.parquet", "top_channels.csv"):
        (out_dir / name).mkdir(parents=True)
        (out_dir / name / "part-00000-stale").write_text("left by\na stopped run")
    header = "video_id,title,channel_title,views,Likes,market.zone,engagement"
    (inbox / "five.csv").write_text(f"{header}\nx,t,c,1000,9,north,7")
    (inbox / "more.csv").write_text(
        "views,MARKET.zone,channel_title,title,video_id\n2000,south,c,t,y"
    )
    export_reports(spark, inbox, out_dir)

    snapshot_df = spark.read.parquet(str(out_dir / "cleaned.parquet"))
    assert len(snapshot_df.columns) == 16 + 1 + 5
    actual_df = snapshot_df.select("video_id", "likes", "`market.zone`", "engagement")
    assert_rows(actual_df, [("x", 0, "north", 0), ("y", 0, "south", 0)])
    assert saved(out_dir / "top_channels.csv") == ["c,3000,0,0,2"]


def test_wide_schema_preserves_all_extra_columns(spark, inbox, tmp_path):
    extra_cols = [f"extra_{i}" for i in range(1001)]
    (inbox / "five.csv").write_text(
        f"video_id,title,channel_title,views,{','.join(extra_cols)}\nx,t,c,1000{',v' * 1001}"
    )
    export_reports(spark, inbox, tmp_path / "out")
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "cleaned.parquet")).select(
            extra_cols
        ),
        [("v",) * 1001],
    )


@pytest.mark.usefixtures("many_partitions")
def test_records_are_numbered_in_report_order_across_partitions(spark, inbox, tmp_path):
    counts = {f"word{i}": i % 7 + 1 for i in range(300)}
    records = "".join(f"x,{word},c,1000\n" * count for word, count in counts.items())
    (inbox / "five.csv").write_text(f"video_id,title,channel_title,views\n{records}")
    export_reports(spark, inbox, tmp_path / "out")
    actual_df = (
        summarize_saved_outputs(spark, tmp_path / "out")
        .filter("output_name LIKE 'trending%'")
        .drop("output_name")
    )
    ranked = sorted(counts, key=lambda word: (-counts[word], word))
    assert_rows(
        actual_df,
        [
            (rank, word, float(counts[word]))
            for rank, word in enumerate(ranked, start=1)
        ],
    )


def test_missing_input_fails_before_writing_output(
    spark, inbox, tiny_dir, tmp_path, capsys
):
    out_dir = tmp_path / "out"
    missing_path = str(tmp_path / "missing")
    inputs = RunInputs(
        str(inbox),
        f"{tiny_dir}/viewers.parquet",
        f"{tiny_dir}/viewer_actions.parquet",
        missing_path,
    )
    with pytest.raises(FileNotFoundError, match="missing"):
        execute_analytics_pipeline(spark, inputs, out_dir)
    with pytest.raises(SystemExit):
        main(["reports", "--csv", missing_path, "--out", str(out_dir)])
    assert f"Input path does not exist: {missing_path}" in capsys.readouterr().err
    assert not out_dir.exists()


def test_report_is_saved_and_returned_in_sort_order(spark, awkward_dir, tmp_path):
    expected = (
        connect_duckdb(awkward_dir).sql(load_sql_definition("top_videos")).fetchall()
    )
    assert_rows(run_top_videos(spark, awkward_dir, tmp_path), expected, ordered=True)
    expected_csv = [[value or "" for value in row[:3]] for row in expected]
    assert [
        record[:3] for record in read_csv_records(tmp_path / "top_videos.csv")
    ] == expected_csv


def test_new_snapshot_overwrites_previous_rows(spark, awkward_dir, tiny_dir, tmp_path):
    run_enriched_snapshot(spark, awkward_dir, tmp_path)
    expected = (
        connect_duckdb(tiny_dir)
        .sql(load_sql_definition("enriched_snapshot"))
        .fetchall()
    )
    assert_rows(run_enriched_snapshot(spark, tiny_dir, tmp_path), expected)


def test_reports_prune_columns_and_avoid_global_sort(spark, data_dir):
    audience_df = load_audience(spark, data_dir)
    read_schema = "ReadSchema: struct<category_id:string,views:string,likes:string,comment_count:string>"
    assert read_schema in get_physical_plan(top_categories(audience_df))
    assert "Exchange" not in get_physical_plan(top_videos(audience_df))
    assert "TakeOrderedAndProject(limit=7" in get_physical_plan(
        replace(top_channels, limit=7)(audience_df)
    )


def test_full_run_summary_matches_outputs(spark, data_dir, tmp_path):
    summary = run_full_analytics_run(spark, data_dir, str(tmp_path)).first()

    conn = connect_duckdb(data_dir)
    conn.sql(load_sql_definition("conform_exports")).create("records")
    titles = conn.sql("SELECT title FROM records WHERE title IS NOT NULL").df().title
    word_counts = titles.str.lower().str.findall(r"\w\w+").explode().value_counts()
    expected = conn.sql("""
        SELECT count(*), count(*) - count(title), count(DISTINCT category_id), count(*) FILTER (views >= 1000),
               (SELECT count(*) FROM viewers JOIN viewer_actions USING (user_id)),
               (SELECT count(*) FROM viewers LEFT JOIN viewer_actions USING (user_id))
        FROM records
        """).fetchall()[0]
    exact_metrics = [
        "raw_rows",
        "bad_titles",
        "category_ids",
        "kept_rows",
        "inner_rows",
        "left_rows",
    ]
    assert tuple(summary[name] for name in exact_metrics) == expected
    assert summary.distinct_words == len(word_counts)
    assert (
        abs(summary.sampled_rows - summary.raw_rows / 100)
        <= 5 * (summary.raw_rows / 100) ** 0.5 + 3
    )
    assert (
        summary.rmse
        < conn.sql("SELECT stddev_pop(rating) FROM video_ratings").fetchall()[0][0]
    )

    assert [
        int(freq) for _, _, freq in read_csv_records(tmp_path / "top_title_words.csv")
    ] == list(word_counts[:10])
    assert (
        len(read_csv_records(tmp_path / "category_labels.csv")) == summary.category_ids
    )
    assert (
        spark.read.parquet(str(tmp_path / "cleaned.parquet")).count()
        == summary.kept_rows
    )
    user_counts_df = (
        spark.read.parquet(str(tmp_path / "recommendations.parquet"))
        .groupBy("user_id")
        .count()
    )
    assert {count for _, count in rows_of(user_counts_df)} == {2}
    assert all(
        read_csv_records(tmp_path / name)
        for name in ["run_summary.csv", *(report.file_name for report in REPORTS)]
    )


def test_cli_lists_and_runs_queries(spark, tiny_dir, tmp_path, capsys):
    main(["list"])
    assert "Rank publishing hours" in capsys.readouterr().out
    main(["query", "best_hours", "--data", tiny_dir, "--out", str(tmp_path)])
    assert "avg_rate" in capsys.readouterr().out
    result_df = spark.read.parquet(str(tmp_path / "best_hours.parquet"))
    assert result_df.count() == len(read_csv_records(tmp_path / "best_hours.csv"))
