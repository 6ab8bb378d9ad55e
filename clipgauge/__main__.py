"""Command-line interface. Run ``python -m clipgauge`` or pass this file to ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clipgauge.catalog import discover_queries
from clipgauge.jobs.analytics_run import RunInputs, execute_analytics_pipeline
from clipgauge.jobs.report_export import export_reports
from clipgauge.operators.enrichment import MIN_VIEWS
from clipgauge.sources.folders import join_path
from clipgauge.sources.sinks import write_snapshot

# cleanCheckpoints makes Spark delete a checkpoint once no DataFrame references it.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def _session() -> SparkSession:
    return (
        SparkSession.builder.appName("clipgauge")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _export_reports(options: argparse.Namespace) -> None:
    export_reports(
        _session(),
        options.csv,
        options.out,
        options.min_views,
        single_files=not options.in_parts,
    )


def _run_analytics(options: argparse.Namespace) -> None:
    inputs = RunInputs(options.csv, options.viewers, options.actions, options.ratings)
    execute_analytics_pipeline(
        _session(), inputs, options.out, single_files=not options.in_parts
    ).show(vertical=True)


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result = query(
        _session(),
        options.data,
        **({"out_dir": options.out} if accepts_out_dir else {}),
    )
    if options.out:
        result = write_snapshot(
            result, join_path(options.out, f"{options.name}.parquet")
        )
    result.show(options.rows, truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clipgauge", description="Engagement analytics for a video site."
    )
    subparsers = parser.add_subparsers(required=True)

    reports_parser = subparsers.add_parser(
        "reports", help="turn CSV deliveries into five reports and a snapshot"
    )
    all_parser = subparsers.add_parser(
        "all", help="produce all reports, checks and recommendations"
    )
    for subparser in (reports_parser, all_parser):
        subparser.add_argument(
            "--csv", required=True, help="file, folder or glob of delivered CSV files"
        )
        subparser.add_argument("--out", required=True, help="folder for the outputs")
        subparser.add_argument(
            "--in-parts",
            action="store_true",
            help="write each report as sorted parts, not one file",
        )
    reports_parser.add_argument(
        "--min-views",
        type=int,
        default=MIN_VIEWS,
        help="views that a reading needs to count",
    )
    reports_parser.set_defaults(action=_export_reports)
    for table in ("viewers", "actions", "ratings"):
        all_parser.add_argument(
            f"--{table}", required=True, help=f"Parquet table of {table}"
        )
    all_parser.set_defaults(action=_run_analytics)

    query_parser = subparsers.add_parser(
        "query", help="run one named query on a folder of tables"
    )
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="as given by the list command",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--out", help="folder for the result and for whatever the query saves"
    )
    query_parser.add_argument("--rows", type=int, default=20, help="rows to print")
    query_parser.set_defaults(action=_run_query)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        action=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _parser()
    options = parser.parse_args(argv)
    try:
        options.action(options)
    except FileNotFoundError as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
