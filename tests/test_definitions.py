"""Check that every query with an exact result matches its reference SQL definition."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from clipgauge.catalog import discover_queries
from clipgauge.definitions import list_sql_queries
from clipgauge.operators.skew import ROWS_PER_TASK_SETTING
from tests.helpers import assert_matches_definition, get_physical_plan, settings

QUERIES = discover_queries()
# test_streaming runs these against the edge-case tables and also covers stopping and resuming them.
STREAMED_QUERIES = [
    name for name in list_sql_queries() if name.startswith(("stream_", "incremental_"))
]
BATCH_QUERIES = [name for name in list_sql_queries() if name not in STREAMED_QUERIES]

# Force salted joins and multiple shuffle partitions, and use a time zone whose DST gap occurs in the data.
STRESS_CONFIG = {
    ROWS_PER_TASK_SETTING: "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


def submit_selected_queries(request, spark, input_dir: str) -> dict[str, Future]:
    """Return a (rows, plan) future per query the selected tests need. Inputs are small, so queries run concurrently."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, input_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def sample_answers(request, spark, data_dir):
    return submit_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def awkward_answers(request, spark, awkward_dir):
    with settings(spark, STRESS_CONFIG):
        return submit_selected_queries(request, spark, awkward_dir)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_query_matches_sql_on_sample_data(sample_answers, data_dir, name):
    rows, plan = sample_answers[name].result()
    assert_matches_definition(rows, name, data_dir)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_query_matches_sql_on_skewed_edge_case_data(
    awkward_answers, awkward_dir, name
):
    rows, _ = awkward_answers[name].result()
    assert_matches_definition(rows, name, awkward_dir)


@pytest.mark.parametrize("name", STREAMED_QUERIES)
def test_streaming_query_matches_sql_on_sample_data(spark, data_dir, name):
    assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)
