"""Exact set-overlap join: find item pairs that share a minimum number of groups.

A self-join is quadratic in group size, so the largest groups would dominate the cost. Prefix filtering
avoids this (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning",
2006). Two items that share ``t`` groups still share at least one after each skips its ``t - 1`` largest.
Candidates are therefore generated from the remaining groups only, then verified against the skipped
groups by lookup. A group skipped by all its items generates no pairs, even if it holds a third of all rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clipgauge.operators.parallel import repartition_by_hash
from clipgauge.operators.ranking import top_per_group
from clipgauge.operators.skew import find_hot_keys, salted_join
from clipgauge.sources.reuse import checkpoint

# Skipping a group this small would cost more in lookups than it saves in candidates.
MAX_SMALL_GROUP_SIZE = 64
# Approximate number of items on each side of a tile in a group's self-join.
TILE_SIZE = 512


def find_overlapping_pairs(
    memberships: DataFrame,
    min_overlap: int,
    small_group: int = MAX_SMALL_GROUP_SIZE,
    tile_size: int = TILE_SIZE,
    giants: Sequence = (),
) -> DataFrame:
    """Find item pairs that share at least ``min_overlap`` groups, given distinct ``(group, item)`` rows.

    Returns ``item_a`` < ``item_b``, their ``overlap``, and their group counts ``groups_a`` and ``groups_b``.
    Pairs that share only groups listed in ``giants`` (from ``find_largest_groups``) are excluded.
    """
    memberships = checkpoint(memberships.select("group", "item"))
    members = checkpoint(_mark_prefixes(memberships, min_overlap, small_group, giants))

    # The skipped list that extends to the smaller group contains all of the pair's uncounted shared groups.
    to_verify = least("a.skipped", "b.skipped")
    candidates = _generate_candidate_pairs(
        members.filter("in_prefix"), tile_size
    ).select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        col("a.groups").alias("groups_a"),
        col("b.groups").alias("groups_b"),
        "overlap",
        to_verify["group"].alias("missed"),
        when(to_verify == col("a.skipped"), col("b.item"))
        .otherwise(col("a.item"))
        .alias("item"),
    )
    candidates = checkpoint(
        candidates.filter(col("overlap") + size("missed") >= min_overlap)
    )

    pair_cols = ["item_a", "item_b", "groups_a", "groups_b"]
    lookups = candidates.select(*pair_cols, explode("missed").alias("group"), "item")
    large_group_members = members.filter(col("size").isNotNull()).select(
        "group", "member.item"
    )
    verified = salted_join(lookups, large_group_members, ["group", "item"], "left_semi")
    return (
        candidates.select(*pair_cols, "overlap")
        .unionByName(verified.select(*pair_cols, lit(1).alias("overlap")))
        .groupBy(*pair_cols)
        .agg(F.sum("overlap").alias("overlap"))
        .filter(col("overlap") >= min_overlap)
    )


def find_largest_groups(memberships: DataFrame, min_size: int, limit: int) -> list:
    """Return up to ``limit`` of the largest groups with more than ``min_size`` items.

    ``min_size`` must be at least the join's ``small_group`` threshold.
    """
    sizes = (
        memberships.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > min_size)
    )
    return [
        row.group
        for row in sizes.orderBy(desc("size"), desc("group")).limit(limit).collect()
    ]


def _mark_prefixes(
    memberships: DataFrame, min_overlap: int, small_group: int, giants: Sequence = ()
) -> DataFrame:
    """Flag non-skipped memberships as ``in_prefix``, dropping items in fewer than ``min_overlap`` groups.

    ``size`` is the group size, or null for small groups. ``member`` holds the item, its group count and skipped groups.
    """
    hot_keys = find_hot_keys(memberships, "group", "item")
    sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    with_sizes = salted_join(
        memberships, sizes.filter(col("size") > small_group), "group", "left", hot_keys
    )

    large_group_members = with_sizes.filter(col("size").isNotNull())
    skipped_groups = (
        top_per_group(
            large_group_members,
            ["item"],
            [desc("size"), desc("group")],
            max(min_overlap - 1, len(giants)),
        )
        .filter((col("place") < min_overlap) | col("group").isin(list(giants)))
        .groupBy("item")
        .agg(sort_array(collect_list(struct("size", "group"))).alias("skipped"))
    )
    items = (
        memberships.groupBy("item")
        .agg(count("*").alias("groups"))
        .filter(col("groups") >= min_overlap)
        .join(skipped_groups, "item", "left")
        .withColumn("skipped", coalesce("skipped", array()))
    )
    return salted_join(with_sizes, items, "item", hot=hot_keys).select(
        "group",
        "size",
        struct("item", "groups", "skipped").alias("member"),
        (~array_contains("skipped.group", col("group"))).alias("in_prefix"),
    )


def _generate_candidate_pairs(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Count shared prefix groups for each member pair ``(a, b)``. Large groups are self-joined in tiles."""
    num_tiles = coalesce(ceil(col("size") / tile_size), lit(1))
    tile_id = pmod(xxhash64("member.item"), num_tiles)
    all_tile_ids = explode(sequence(lit(0), num_tiles - 1))
    left = prefixes.select(
        "group",
        tile_id.alias("row"),
        all_tile_ids.alias("column"),
        col("member").alias("a"),
    )
    right = prefixes.select(
        "group",
        all_tile_ids.alias("row"),
        tile_id.alias("column"),
        col("member").alias("b"),
    )
    join_keys = ["group", "row", "column"]
    pairs = (
        repartition_by_hash(left, *join_keys)
        .join(right, join_keys)
        .filter(col("a.item") < col("b.item"))
    )
    return pairs.groupBy("a", "b").agg(count("*").alias("overlap"))
