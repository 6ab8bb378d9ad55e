"""Tests for CSV reading and writing, using Python's csv module as the reference. Malformed inputs are synthetic."""

import csv
import gzip
import io
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id

from clipgauge.operators.enrichment import filter_and_enrich
from clipgauge.plans.deliveries import (
    REJECTED_FILES_REPORT,
    ingest_csv,
    run_conform_exports,
)
from clipgauge.sources.csv_files import CsvFiles, read_csv
from clipgauge.sources.csv_layout import EXPORT_LAYOUT, CsvLayout
from clipgauge.sources.exports import parse_export_id, land_files, restore_exports
from clipgauge.sources.sinks import write_report
from clipgauge.sources.tables import STATS_COLUMNS, table_path
from tests.helpers import assert_rows, read_csv_records, make_df, get_physical_plan

# Each case is a (header, records) pair. The records can be repeated to build a file of any size.
EDGE_CASE_FILES = {
    "line break in a name": (
        'video_id,"my\nnote",title,channel_title\n',
        "a,n,t,c\nb,n,u,d\n",
    ),
    "line break in the last name": (
        'video_id,title,channel_title,"my\nnote"\n',
        "a,t,c,n\nb,u,d,n\n",
    ),
    "CRLF header and LF records": (
        "video_id,title,channel_title,views\r\n",
        "a,t,c,1000\nb,u,d,2\n",
    ),
    "LF header and CRLF records": (
        "video_id,title,channel_title,views\n",
        'a,t,c,1000\r\nb,u,d,"2\r"\r\n',
    ),
    "bare quotes": (
        "video_id,title,channel_title\n",
        'a,12" mix,c\nb,7" and ""9"",d\ne,"x,""y""",f"\n',
    ),
}


def parse_with_python_csv(text: str | None) -> list[tuple]:
    header, *records = [
        record for record in csv.reader(io.StringIO(text or "", newline="")) if record
    ] or [[]]
    names = [name.strip() for name in header]
    if not set(EXPORT_LAYOUT.required) <= set(names):
        return []
    return [
        tuple(dict(zip(names, record)).get(name) or None for name in STATS_COLUMNS)
        for record in records
    ]


def test_each_file_is_parsed_with_its_own_header(spark, awkward_dir):
    exports = pq.read_table(table_path(awkward_dir, "video_exports")).to_pylist()
    expected = [
        (export["export_id"], *row)
        for export in exports
        for row in parse_with_python_csv(export["csv_text"])
    ]
    df = CsvFiles.at(spark, restore_exports(spark, awkward_dir)).read(EXPORT_LAYOUT)
    assert_rows(df.withColumn("file", parse_export_id(col("file"))), expected)
    assert_rows(df.select("description"), [row[-1:] for row in expected])


@pytest.mark.parametrize(
    "header, records", EDGE_CASE_FILES.values(), ids=EDGE_CASE_FILES
)
def test_parsing_is_independent_of_file_size_and_storage_format(
    spark, tmp_path, header, records
):
    filler = f"filler,{'x' * 1000},y,z\n" * 5000
    contents = {
        "small.csv": header + records,
        "large.csv": header + records + filler + records,
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress(text.encode()))
    expected = [
        row for text in contents.values() for row in parse_with_python_csv(text)
    ]
    assert (tmp_path / "large.csv").stat().st_size > 4 * 2**20
    assert_rows(
        CsvFiles.at(spark, tmp_path).read(EXPORT_LAYOUT).drop("file"), expected * 2
    )
    assert_rows(
        EXPORT_LAYOUT.parse(
            make_df(spark, "text string", zip(contents.values())), "text"
        ),
        expected,
    )


def test_bare_carriage_return_is_not_a_record_delimiter(spark):
    parsed_df = CsvLayout(["a", "b"]).parse(
        make_df(spark, "text string", [('a,b\r\nx\ry,"\r"\r\n1,2',)]), "text"
    )
    assert_rows(parsed_df, [("x\ry", "\r"), ("1", "2")])


def test_read_has_no_shuffle_or_field_length_limit(spark, tmp_path):
    long_field = '"", \n' * 200_000
    (tmp_path / "50% {of} [it]* é.csv").write_text(
        f'\ufeff"text",id,_metadata\n"{long_field}",1,m', encoding="utf-8"
    )
    df = (
        CsvFiles.at(spark, tmp_path / "*.csv")
        .read(CsvLayout(["id", "text", "absent"]))
        .filter("id = '1'")
    )
    assert "Exchange" not in get_physical_plan(df)
    assert_rows(df.drop("file"), [("1", long_field.replace('""', '"'), None)])


def test_headers_are_read_without_a_full_scan(spark, tmp_path):
    # The file is deliberately truncated, so a full scan would fail.
    text = "id,text\n" + "".join(f"{i},{hash(str(i))}\n" for i in range(100_000))
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(text.encode())[:-100])
    assert_rows(
        CsvFiles.at(spark, tmp_path).headers().select("names"), [(["id", "text"],)]
    )


def test_read_and_clean_codegen_stays_under_jit_method_size_limit(
    spark, tiny_dir, capsys
):
    filter_and_enrich(run_conform_exports(spark, tiny_dir)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_rejected_files_are_reported(spark, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    contents = {
        "good": "video_id,title,channel_title\na,b,c",
        "bare": "Title,video_id\nx,y\n",
        "zero": "",
        "blank": "\n",
    }
    for name, text in contents.items():
        (input_dir / name).write_text(text)
    assert ingest_csv(spark, input_dir, tmp_path).count() == 1
    report = {
        file.rsplit("/", 1)[1]: details
        for file, *details in read_csv_records(tmp_path / REJECTED_FILES_REPORT)
    }
    assert report == {
        "bare": ["rejected", "channel_title,title"],
        "zero": ["empty", ""],
        "blank": ["empty", ""],
    }


def test_extra_columns_come_only_from_accepted_files(spark):
    headers_df = make_df(
        spark,
        "names array<string>",
        zip([["id", "ID", "Rate", "", "zone"], ["id", "Zone", "a"], ["b"], None]),
    )
    assert CsvLayout(["id"], required=["id"]).widened(headers_df, ["rate"]).further == [
        "Zone",
        "a",
    ]


@pytest.mark.parametrize("reader", [read_csv, CsvFiles.at])
def test_missing_path_error_includes_the_path(spark, tmp_path, reader):
    for missing_path in ("nowhere", "nothing-*.csv"):
        with pytest.raises(FileNotFoundError, match="no(where|thing)"):
            reader(spark, tmp_path / missing_path)


def test_landed_files_are_never_overwritten(spark, tmp_path):
    for text in ("first", "second"):
        land_files(
            make_df(spark, "csv_text string", [(text,)]),
            lit("a.csv"),
            tmp_path / "in box",
        )
    assert [
        (path.name, path.read_text()) for path in (tmp_path / "in box").iterdir()
    ] == [("a.csv", "first")]


def test_special_characters_round_trip(spark, tmp_path):
    texts = [
        'say "hi"',
        "a,b",
        "one\ntwo",
        "one\r\ntwo",
        "lone\rreturn",
        " padded ",
        "back\\",
        '\\"',
        "#1",
        "한글",
    ]
    rows = [(f"{i:02d}", text) for i, text in enumerate(texts)]
    write_report(
        make_df(spark, "id string, text string", rows), tmp_path / "report", [asc("id")]
    )
    assert read_csv_records(tmp_path / "report") == [list(row) for row in rows]
    assert_rows(read_csv(spark, tmp_path / "report"), rows, ordered=True)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("single_file", [True, False])
def test_report_is_sorted_in_parallel_and_written_in_order(
    spark, tmp_path, single_file
):
    sorted_df = write_report(
        spark.range(500), tmp_path / "report", [desc("id")], single_file
    )
    assert sorted_df.select(spark_partition_id()).distinct().count() > 1
    assert (len(list((tmp_path / "report").glob("part-*"))) == 1) == single_file
    assert read_csv_records(tmp_path / "report") == [
        [str(i)] for i in reversed(range(500))
    ]
