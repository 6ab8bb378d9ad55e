"""Tests for persisted job outputs across merges, replays, crashes and restarts."""

import gc
import time
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clipgauge.definitions import load_sql_definition
from clipgauge.jobs import clean_checkpoint, purge
from clipgauge.jobs.clean_checkpoint import (
    load_or_create_checkpoint,
    run_checkpoint_and_resume,
)
from clipgauge.jobs.daily_stats import DailyStats
from clipgauge.jobs.purge import (
    MonthlySnapshot,
    build_monthly_rows,
    get_removed_video_ids,
)
from clipgauge.jobs.running_totals import ChannelTotals
from clipgauge.sources import stored_table
from clipgauge.sources.folders import list_child_names, get_shared_folder
from clipgauge.sources.reuse import checkpoint
from clipgauge.sources.stored_table import StoredTable
from clipgauge.sources.tables import SCHEMAS, table_path
from tests.helpers import (
    SimulatedCrash,
    make_arrow_table,
    assert_matches_definition,
    assert_rows,
    connect_duckdb,
    make_df,
    make_audience,
    make_readings,
    inject_crash,
)


def get_data_file_mtimes(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def open_table():
        return StoredTable(spark, tmp_path, "key int, amount bigint", col("key") % 2)

    def upsert_rows(rows, load_id):
        open_table().upsert(
            make_df(spark, "key int, amount bigint", rows), sum_by_key, load_id
        )

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    assert_rows(open_table().read(), [])
    upsert_rows([(1, 10), (2, 20), (None, 5)], "first")
    even_files = open_table().read(["0"]).inputFiles()
    for _ in range(2):
        upsert_rows([(1, 1), (3, 3)], "second")
    assert_rows(open_table().read(), [(1, 11), (2, 20), (3, 3), (None, 5)])
    assert open_table().read(["0"]).inputFiles() == even_files
    assert [Path(folder).name for folder in open_table().superseded_folders()] == [
        "part=1"
    ]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        StoredTable(spark, tmp_path, "id bigint") for _ in range(2)
    )
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert_rows(StoredTable(spark, tmp_path, "id bigint").read(), [(0,)])


def test_checkpoint_is_balanced_complete_and_resumable_without_source(
    spark, awkward_dir, tmp_path
):
    checkpoint_df = load_or_create_checkpoint(
        spark, awkward_dir, tmp_path, partitions=5
    )
    assert_rows(
        checkpoint_df,
        connect_duckdb(awkward_dir).sql(load_sql_definition("clean_videos")).fetchall(),
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in get_data_file_mtimes(tmp_path)
    ]
    assert len(row_counts) == 5 and max(row_counts) - min(row_counts) <= 1
    resumed_df = run_checkpoint_and_resume(spark, tmp_path / "no such source", tmp_path)
    assert_matches_definition(resumed_df, "checkpoint_and_resume", awkward_dir)


def test_checkpoint_partitions_respect_size_limit_for_highly_compressed_source(
    spark, tmp_path, monkeypatch
):
    max_bytes = 64 * 2**10
    monkeypatch.setattr(clean_checkpoint, "_MAX_PARTITION_BYTES", max_bytes)
    rows = [{"video_id": f"v{i % 10}", "description": "語" * 400} for i in range(1000)]
    source_path = Path(table_path(tmp_path, "video_stats"))
    pq.write_table(make_arrow_table(SCHEMAS["video_stats"], rows), source_path)
    assert source_path.stat().st_size < max_bytes

    checkpoint_df = load_or_create_checkpoint(spark, tmp_path, tmp_path / "default")
    assert_rows(
        checkpoint_df.select("video_id", "description"), [row.values() for row in rows]
    )
    partition_bytes = [
        pq.read_table(path).nbytes
        for path in get_data_file_mtimes(tmp_path / "default")
    ]
    assert max_bytes / 2 < min(partition_bytes) and max(partition_bytes) <= max_bytes

    load_or_create_checkpoint(spark, tmp_path, tmp_path / "chosen", partitions=3)
    assert len(get_data_file_mtimes(tmp_path / "chosen")) == 3


def test_empty_source_is_checkpointed_and_resumed(spark, tmp_path):
    pq.write_table(
        make_arrow_table(SCHEMAS["video_stats"], []),
        table_path(tmp_path, "video_stats"),
    )
    for source_dir in (tmp_path, tmp_path / "no such source"):
        assert_rows(
            run_checkpoint_and_resume(spark, source_dir, tmp_path / "saved"), []
        )


def test_unreferenced_checkpoint_is_garbage_collected(spark):
    def list_checkpoints() -> set[str]:
        return set(list_child_names(spark, spark.sparkContext.getCheckpointDir()))

    get_shared_folder(spark)
    existing_checkpoints = list_checkpoints()
    df = checkpoint(spark.range(10))
    (folder,) = list_checkpoints() - existing_checkpoints
    del df
    deadline = time.monotonic() + 60
    while folder in list_checkpoints() and time.monotonic() < deadline:
        gc.collect()
        spark.range(1).count()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert folder not in list_checkpoints()


def test_incomplete_checkpoint_is_rebuilt(spark, tiny_dir, tmp_path):
    checkpoint_dir = tmp_path / "clean_readings"
    checkpoint_dir.mkdir()
    pq.write_table(
        make_readings(spark, [{}]).toArrow(), checkpoint_dir / "part-00000.parquet"
    )
    assert_matches_definition(
        run_checkpoint_and_resume(spark, tiny_dir, tmp_path),
        "checkpoint_and_resume",
        tiny_dir,
    )
    assert len(get_data_file_mtimes(checkpoint_dir)) == 8


def test_export_merge_is_order_independent_and_atomic(spark, tmp_path, monkeypatch):
    def make_daily_readings(views):
        rows = [
            {"video_id": video_id, "trending_date": "2024-01-01", "views": count}
            for video_id, count in views
        ]
        return make_readings(spark, rows)

    def make_export(export_id, day, views):
        arrived_at = lit(datetime(2024, 1, day).isoformat()).cast("timestamp_ntz")
        return make_daily_readings(views).withColumns(
            {"export_id": lit(export_id), "arrived_at": arrived_at}
        )

    def read_daily_stats():
        return (
            DailyStats(spark, tmp_path).read().select("video_id", "views", "export_id")
        )

    DailyStats(spark, tmp_path).load_base(
        make_daily_readings([("a", 9000), ("b", 9000)])
    )
    latest_df = make_export(1, 5, [("a", 2000), ("a", 3000), ("b", 999)])
    inject_crash(monkeypatch, stored_table, "publish_note")
    with pytest.raises(SimulatedCrash):
        DailyStats(spark, tmp_path).merge(latest_df)
    assert_rows(read_daily_stats(), [("a", 9000, None), ("b", 9000, None)])

    for export_df in (
        latest_df,
        make_export(2, 3, [("a", 5000), ("c", 1000)]),
        latest_df,
    ):
        DailyStats(spark, tmp_path).merge(export_df)
    assert_rows(read_daily_stats(), [("a", 3000, 1), ("b", 9000, None), ("c", 1000, 2)])


def test_running_totals_weight_loads_by_row_count_and_skip_replays(spark, tmp_path):
    loads = {
        "monday": [{"likes": 100}] * 3,
        "tuesday": [{"likes": 500}, {"channel_title": ""}],
    }
    for load_id in ("monday", "tuesday", "monday"):
        ChannelTotals(spark, tmp_path).apply(
            make_audience(spark, loads[load_id]), load_id
        )
    assert_rows(
        ChannelTotals(spark, tmp_path).result(),
        [(None, 4000, 800, 0.2, 4), ("", 1000, 0, 0.0, 1)],
    )


@pytest.fixture
def readings(spark):
    dates = {
        "gone": ["2024-01-05", "2024-03-01", None],
        "kept": ["2024-01-06", "2024-02-01"],
    }
    rows = [
        {"video_id": video_id, "trending_date": day}
        for video_id in dates
        for day in dates[video_id]
    ]
    rows.append({"video_id": "gone", "views": 3, "video_error_or_removed": "TRUE"})
    rows.append(
        {
            "video_id": "",
            "trending_date": "2024-02-02",
            "video_error_or_removed": "True",
        }
    )
    return make_readings(spark, rows)


@pytest.fixture
def snapshot(spark, readings, tmp_path):
    monthly_snapshot = MonthlySnapshot(
        spark, str(tmp_path), build_monthly_rows(readings).schema
    )
    monthly_snapshot.create(build_monthly_rows(readings))
    return monthly_snapshot


def read_video_ids_on_disk(folder) -> list[str]:
    """Return the sorted video IDs from all data files under a folder, including journal files."""
    tables = (
        pq.ParquetFile(path).read().to_pydict() for path in get_data_file_mtimes(folder)
    )
    return sorted(
        video_id for columns in tables for video_id in columns.get("video_id", [])
    )


PURGE_CRASH_POINTS = {
    "unbroken": None,
    "while planning": (purge, "write_snapshot", 2),
    "while replacing months": (MonthlySnapshot, "_replace_months", 1, True),
    "while emptying months": (purge, "write_snapshot", 4),
}


@pytest.mark.parametrize("stop", PURGE_CRASH_POINTS.values(), ids=PURGE_CRASH_POINTS)
def test_purge_deletes_rows_without_rewriting_unaffected_partitions(
    snapshot, readings, tmp_path, monkeypatch, stop
):
    february_mtimes = get_data_file_mtimes(tmp_path / "stats_month=2024-02-01")
    if stop:
        inject_crash(monkeypatch, *stop)
        with pytest.raises(SimulatedCrash):
            snapshot.purge(get_removed_video_ids(readings))
    deleted_counts_df = snapshot.purge(get_removed_video_ids(readings))

    assert_rows(
        deleted_counts_df, [(date(2024, 1, 1), 1), (date(2024, 3, 1), 1), (None, 1)]
    )
    assert read_video_ids_on_disk(tmp_path) == ["", "kept", "kept"]
    assert february_mtimes and february_mtimes == get_data_file_mtimes(
        tmp_path / "stats_month=2024-02-01"
    )


def test_subsequent_purges_delete_only_newly_removed_videos(
    spark, snapshot, readings, tmp_path
):
    snapshot.purge(get_removed_video_ids(readings))
    snapshot.create(build_monthly_rows(readings))
    assert_rows(snapshot.purge(get_removed_video_ids(readings)), [])
    deleted_counts_df = snapshot.purge(
        make_df(spark, "video_id string", [("kept",), ("gone",), (None,)])
    )
    assert_rows(deleted_counts_df, [(date(2024, 1, 1), 1), (date(2024, 2, 1), 1)])
    assert read_video_ids_on_disk(tmp_path) == [""]
