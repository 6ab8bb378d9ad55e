"""Tests for the skew-aware operators, checked against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, spark_partition_id

from clipgauge.definitions import load_sql_definition
from clipgauge.operators import overlap, skew
from clipgauge.operators.components import connected_components
from clipgauge.operators.parallel import execute_concurrently
from clipgauge.operators.ranking import rank_within, ranked_quantile, top_per_group
from clipgauge.operators.skew import (
    SaltedLayout,
    find_hot_keys,
    lookup_join,
    salted_join,
    split_join_candidates,
    sparse_join,
)
from clipgauge.plans.channels import run_channel_identity_groups
from clipgauge.plans.videos import compute_daily_rank_changes
from clipgauge.sources.folders import get_shared_folder
from clipgauge.sources.reuse import cached, checkpoint
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    connect_duckdb,
    make_df,
    make_audience,
    get_physical_plan,
    rows_of,
    settings,
)


@pytest.fixture
def facts(spark):
    keys = [7] * 300 + [None] * 100 + list(range(50))
    return make_df(
        spark,
        "key int, value int",
        [(key, i) for i, key in enumerate(keys)] + [(8, 0)] * 60,
    )


@pytest.fixture
def lookup(spark):
    return make_df(
        spark, "key bigint, name string", zip([7, 7, 8, 9, None, 2**32 + 7], "abcdef")
    )


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    assert_rows(
        salted_join(facts, lookup, "key", how), rows_of(facts.join(lookup, "key", how))
    )


@pytest.mark.usefixtures("small_tasks")
def test_only_hot_keys_are_salted(facts, lookup):
    assert len(find_hot_keys(facts, "key")) == 3
    layout = SaltedLayout(facts, "key")
    assert (
        layout.dealt.filter("key = 7")
        .groupBy(*layout.on)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 40
    )
    assert layout.copied(lookup).filter("key = 9").count() == 1
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, lookup, "key", "full")


def test_lookup_is_broadcast_only_within_size_limit(spark, facts, lookup, monkeypatch):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(facts, lookup, "key")
        )
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 50)
        joined_df = lookup_join(facts, lookup, "key")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert_rows(joined_df, rows_of(facts.join(lookup, "key")))


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join(facts, lookup, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert_rows(
        sparse_join(facts, lookup, "key", how), rows_of(facts.join(lookup, "key", how))
    )


def test_join_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_SIEVE_WORDS", 256)
    candidates_df, unmatched_df = split_join_candidates(
        spark.range(50_000), spark.range(1_000), "id"
    )
    assert (
        candidates_df.filter("id < 1000").count() == 1_000
        and candidates_df.count() == 50_000 - unmatched_df.count() < 2_000
    )
    assert "SortMergeJoin" not in get_physical_plan(candidates_df)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("by", [["key"], []])
def test_distributed_ranking_matches_window_functions(facts, by):
    df = facts.distinct()
    order_by = [desc("value"), "key"]
    group_window = Window.partitionBy(*by)
    rank_window = group_window.orderBy(*order_by)
    sums = [F.sum("value").over(window) for window in (rank_window, group_window)]
    expected_df = df.select(
        "*", row_number().over(rank_window), F.count("*").over(group_window), *sums
    )
    ranked_df = rank_within(df, by, order_by, total="value")
    assert_rows(ranked_df, rows_of(expected_df))
    assert (
        ranked_df.filter("key = 7").select(spark_partition_id()).distinct().count() > 1
    )


@pytest.mark.usefixtures("many_partitions")
def test_quantiles_are_exact(facts):
    values_by_key = defaultdict(list)
    quantiles = [0.0, 0.25, 0.5, 0.9, 1.0]
    for key, value in rows_of(facts):
        values_by_key[key].append(value)
    grouped = rank_within(facts, ["key"], ["value"]).groupBy("key")
    expected = [
        (key, *np.quantile(values, quantiles).tolist())
        for key, values in values_by_key.items()
    ]
    assert_rows(
        grouped.agg(*(ranked_quantile("value", quantile) for quantile in quantiles)),
        expected,
    )


def test_top_per_group_limits_before_shuffle_or_falls_back_to_distributed_ranking(
    spark, facts
):
    top_df = top_per_group(facts, ["key"], ["value"], 3)
    assert "row_number(), 3, Partial" in get_physical_plan(top_df)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert_rows(top_per_group(facts, ["key"], ["value"], 3), rows_of(top_df))


def test_rank_change_uses_previous_rank_outside_top_k(spark):
    rankings_by_day = {"2024-01-01": "abcd", "2024-01-02": "dcba", "2024-01-04": "d"}
    rows = [
        {"trending_date": day, "video_id": video_id, "likes": 9 - rank}
        for day, ranking in rankings_by_day.items()
        for rank, video_id in enumerate(ranking)
    ]
    changes_df = compute_daily_rank_changes(make_audience(spark, rows), k=1).select(
        "video_id", "previous_place", "places_gained"
    )
    assert_rows(changes_df, [("a", None, None), ("d", 4, 3), ("d", None, None)])


def reference_components(edges) -> dict:
    """Map each node to its connected component by merging sets one edge at a time."""
    components = {}
    for nodes in edges:
        merged = frozenset(nodes).union(*(components.get(node, ()) for node in nodes))
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.usefixtures("small_tasks")
def test_connected_components_with_chain_star_and_degenerate_edges(spark):
    chain = [(node, node + 1) for node in range(80)]
    star = [(1000, node) for node in range(1001, 1100)]
    edges = chain + star + [(500, 501), (501, 500)]
    nodes_by_component = defaultdict(set)
    edges_df = make_df(spark, "a int, b int", edges + [(7000, 7000), (1, None)])
    for node, component in rows_of(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        reference_components(edges).values()
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_channel_identity_groups(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    conn = connect_duckdb(input_dir)
    conn.sql(load_sql_definition("clean_videos")).filter("channel_title <> ''").create(
        "named"
    )
    engagement_sql = "SELECT channel_title, sum(if(views >= 1000, likes + comment_count, 0)) FROM named GROUP BY ALL"
    engagement = dict(conn.sql(engagement_sql).fetchall())
    edges_sql = "SELECT list(channel_title) FROM named JOIN video_register USING (video_id) GROUP BY video_id"
    edges = [titles for (titles,) in conn.sql(edges_sql).fetchall()]
    groups = reference_components(edges + [[title] for title in engagement])
    expected = [
        (title, min(group), len(group), sum(map(engagement.get, group)))
        for title, group in groups.items()
    ]
    assert_rows(run_channel_identity_groups(spark, input_dir), expected)


@pytest.fixture
def baskets():
    rng = random.Random(3)
    return {
        group: rng.sample(range(60), size)
        for group, size in enumerate([60, 45, 45, 30, 12, 12] + [5] * 25)
    }


def make_memberships(spark, baskets):
    return make_df(
        spark,
        "group int, item int",
        [(group, item) for group, items in baskets.items() for item in items],
    )


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("min_overlap", [1, 3, 5])
def test_overlapping_pairs_are_exact(spark, baskets, min_overlap):
    sizes = Counter(item for items in baskets.values() for item in items)
    overlaps = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, sizes[a], sizes[b], count)
        for (a, b), count in overlaps.items()
        if count >= min_overlap
    ]
    pairs_df = overlap.find_overlapping_pairs(
        make_memberships(spark, baskets), min_overlap, small_group=8, tile_size=10
    )
    assert_rows(pairs_df, expected)


def test_prefix_filter_excludes_largest_groups_from_candidate_generation(
    spark, baskets
):
    marked_df = overlap._mark_prefixes(
        make_memberships(spark, baskets), min_overlap=3, small_group=8
    )
    prefix_groups = {
        group for (group,) in rows_of(marked_df.filter("in_prefix").select("group"))
    }
    assert prefix_groups and not prefix_groups & {0, 2}


def test_cache_is_unpersisted_by_outermost_context_even_on_error(facts):
    with pytest.raises(SimulatedCrash), cached(facts, eager=True) as cached_df:
        with cached(cached_df):
            pass
        assert cached_df.storageLevel.useDisk
        raise SimulatedCrash
    assert not facts.storageLevel.useDisk


def test_checkpoint_writes_to_shared_folder_and_truncates_lineage(spark, facts):
    counts_df = checkpoint(facts.groupBy("key").count())
    assert "Aggregate" not in get_physical_plan(counts_df)
    assert "ReliableCheckpointRDD" in counts_df.rdd.toDebugString().decode()
    assert (
        spark.conf.get("spark.checkpoint.dir", "")
        in spark.sparkContext.getCheckpointDir()
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_mock_session(master: str):
        context = Mock(master=master, getCheckpointDir=lambda: None)
        return Mock(sparkContext=context, conf={})

    local_session = make_mock_session("local[2]")
    folder = get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
    for master in ("yarn", "local-cluster[3,2,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_mock_session(master))


def test_execute_concurrently_preserves_order_and_propagates_errors(spark):
    assert execute_concurrently(
        spark, [spark.range(size).count for size in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        execute_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
