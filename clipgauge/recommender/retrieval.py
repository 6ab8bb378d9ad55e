"""Exact top-k retrieval per user, without scoring every user-item pair.

A score is the product of two vector norms and a cosine. Each user's current k-th best score is a threshold, and items
are pruned when their norm and direction rule out exceeding it (Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval
of large entries in a matrix product", 2015).

A fixed number of the highest-norm items is broadcast and scanned per user in descending norm order, with early
termination. The remaining items are partitioned into blocks of similar direction and norm. These are searched in
rounds, highest score bound first, and the thresholds are updated after each round.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    sqrt,
    xxhash64,
)

from clipgauge.operators.parallel import repartition_by_hash
from clipgauge.operators.ranking import rank_within, top_per_group
from clipgauge.operators.skew import SaltedLayout, find_hot_keys, salted_join
from clipgauge.recommender.least_squares import to_list_array, to_matrix
from clipgauge.recommender.model import USER_ITEM_KEY, FactorModel, dot_product
from clipgauge.sources.reuse import checkpoint, materialise

BLOCK_SIZE = 16_384
_ITEMS_PER_STEP = 256
_USER_BATCH_SIZE = 1_024
_AXES_PER_FULL_BLOCK = 8
_MAX_AXES = 1_024
_ROUND_GROWTH_FACTOR = 4
# Tolerance for single-precision rounding error when comparing scores with a bound.
_BOUND_MARGIN = 1e-4


def recommend(
    model: FactorModel,
    k: int,
    exclude: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each user's top ``k`` items as ``(user_id, place, item_id, score)``, omitting pairs in ``exclude``."""
    norm = sqrt(dot_product("factors", "factors", model.settings.rank)).alias("length")
    users = model.users.select("user_id", "factors")
    items = model.items.select("item_id", "factors", norm)
    schema = f"user_id {users.dtypes[0][1]}, place int, item_id {items.dtypes[0][1]}, score float"

    top_norm_items = (
        items.orderBy(desc("length"), "item_id").limit(block_size + 1).toArrow()
    )
    first_block_ids = broadcast(
        items.sparkSession.createDataFrame(
            top_norm_items[:block_size].select(["item_id"])
        )
    )
    queries = repartition_by_hash(users, "user_id").withColumn("bar", lit(-math.inf))
    if exclude is not None:
        queries = _with_excluded_items(
            queries,
            exclude.select(*USER_ITEM_KEY).join(first_block_ids, "item_id"),
            ["user_id"],
        )
    top_k = _search_first_block(queries, top_norm_items[:block_size], k, schema)
    if len(top_norm_items) <= block_size:
        return top_k

    index = _ConeIndex(
        items.join(first_block_ids, "item_id", "left_anti"),
        model.settings.rank,
        block_size,
    )
    if exclude is not None:
        exclude = materialise(
            salted_join(
                exclude.select(*USER_ITEM_KEY),
                index.items.select("item_id", "block"),
                "item_id",
            )
        )
    num_visited = 0
    while True:
        top_k, block_range = materialise(top_k), slice(
            num_visited, num_visited := _ROUND_GROWTH_FACTOR * num_visited + 2
        )
        thresholds = top_k.filter(col("place") == k).select(
            "user_id", col("score").cast("double").alias("bar")
        )
        requests = checkpoint(
            index.requests(
                users.join(thresholds, "user_id", "left").fillna({"bar": -math.inf}),
                block_range,
            )
        )
        if requests.isEmpty():
            return top_k
        candidates = top_k.union(
            _search_blocks(requests, index.items, exclude, k, schema)
        ).drop("place")
        top_k = top_per_group(
            candidates, ["user_id"], [desc("score"), "item_id"], k
        ).select(*top_k.columns)


def _search_first_block(
    users: DataFrame, block: pa.Table, k: int, schema: str
) -> DataFrame:
    broadcast_block = users.sparkSession.sparkContext.broadcast(block)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_block_top_k(
                pa.table(batch), broadcast_block.value, k
            ).to_batches()

    return users.mapInArrow(score_batches, schema)


def _search_blocks(
    requests: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None,
    k: int,
    schema: str,
) -> DataFrame:
    """Cogroup each item block with the users requesting it and search it, salting hot blocks."""
    hot_blocks = find_hot_keys(requests, "block")
    if excluded is not None:
        requests = _with_excluded_items(requests, excluded, ["user_id", "block"])
    salted = SaltedLayout(requests, "block", hot_blocks)
    user_groups, item_groups = (
        repartition_by_hash(df, *salted.on).groupBy(*salted.on)
        for df in (salted.dealt, salted.copied(items))
    )
    return user_groups.cogroup(item_groups).applyInArrow(
        lambda users, block: _search_block_top_k(users, block, k), schema
    )


def _with_excluded_items(
    requests: DataFrame, excluded: DataFrame, keys: list[str]
) -> DataFrame:
    """Add excluded item ids as ``hidden``. Lists are per block, so they stay bounded even for very active users."""
    return requests.join(
        excluded.groupBy(*keys).agg(collect_set("item_id").alias("hidden")),
        keys,
        "left",
    )


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _compute_angles(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_normalise_vectors(vectors) @ axes.T, -1, 1))


def _batch_slices(count: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]


class _ConeIndex:
    """An index of item blocks, each bounded by a maximum angle from one axis and a range of norms.

    The axes are the directions of a sample of the items. They affect pruning efficiency, not the results.
    """

    def __init__(self, items: DataFrame, rank: int, block_size: int):
        num_axes = min(
            _MAX_AXES, math.ceil(_AXES_PER_FULL_BLOCK * items.count() / block_size)
        )
        axes = _normalise_vectors(
            to_matrix(
                items.orderBy(xxhash64("item_id")).limit(num_axes).toArrow()["factors"],
                rank,
            )
        )

        @arrow_udf("axis long, angle double")
        def find_nearest_axis(factors: pa.Array) -> pa.Array:
            angles = _compute_angles(to_matrix(factors, rank), axes)
            return pa.StructArray.from_arrays(
                [angles.argmin(axis=1), angles.min(axis=1)], ["axis", "angle"]
            )

        items_with_axis = items.select(
            "*", find_nearest_axis("factors").alias("cone")
        ).select(*items.columns, "cone.*")
        block_id = floor((col("place") - 1) / block_size) * len(axes) + col("axis")
        ranked = materialise(
            rank_within(
                items_with_axis, ["axis"], [desc("length"), "item_id"]
            ).withColumn("block", block_id)
        )
        extents = ranked.groupBy("block", "axis").agg(
            F.max("angle"), F.min("length"), F.max("length")
        )
        self.items = ranked.select(*items.columns, "block")
        self._axes = axes
        self._extents = [
            column.to_numpy() for column in extents.toArrow().sort_by("block").columns
        ]

    def requests(self, users: DataFrame, block_range: slice) -> DataFrame:
        """Rank each user's blocks by score upper bound and keep those in ``block_range`` whose bound exceeds ``bar``."""
        axes, (block_ids, axis_ids, max_angles, min_norms, max_norms) = (
            self._axes,
            self._extents,
        )

        def select_candidate_blocks(
            vectors: np.ndarray, thresholds: np.ndarray
        ) -> pa.Array:
            cosines = np.cos(
                np.maximum(_compute_angles(vectors, axes)[:, axis_ids] - max_angles, 0)
            )
            unit_bounds = (
                np.maximum(cosines * max_norms, cosines * min_norms)
                + _BOUND_MARGIN * max_norms
            )
            bounds = unit_bounds * np.linalg.norm(vectors, axis=1, keepdims=True)
            next_blocks = np.argsort(-bounds, axis=1, kind="stable")[:, block_range]
            is_candidate = (
                np.take_along_axis(bounds, next_blocks, 1) > thresholds[:, None]
            )
            return to_list_array(
                block_ids[next_blocks[is_candidate]], is_candidate.sum(axis=1)
            )

        @arrow_udf("array<long>")
        def find_blocks_to_search(factors: pa.Array, thresholds: pa.Array) -> pa.Array:
            vectors = to_matrix(factors, axes.shape[1])
            batches = _batch_slices(len(thresholds), 1 + 2**20 // len(block_ids))
            return pa.concat_arrays(
                [
                    select_candidate_blocks(
                        vectors[batch], thresholds[batch].to_numpy()
                    )
                    for batch in batches
                ]
            )

        return users.withColumn(
            "block", explode(find_blocks_to_search("factors", "bar"))
        )


def _search_block_top_k(users: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` items in a block that score above the ``bar`` threshold and are not ``hidden``."""
    block = block.sort_by([("length", "descending"), ("item_id", "ascending")])
    top_indices = np.full((len(users), k), -1)
    scores = users["bar"].to_numpy().astype(np.float32)[:, None].repeat(k, axis=1)
    if len(block):
        for batch in _batch_slices(len(users), _USER_BATCH_SIZE):
            _update_top_k(users[batch], block, top_indices[batch], scores[batch])
    rows, positions = np.nonzero(top_indices >= 0)
    return pa.table(
        {
            "user_id": users["user_id"].take(rows),
            "place": pa.array(positions + 1, pa.int32()),
            "item_id": block["item_id"].take(top_indices[rows, positions]),
            "score": scores[rows, positions],
        }
    )


def _update_top_k(
    users: pa.Table, block: pa.Table, top_indices: np.ndarray, scores: np.ndarray
) -> None:
    """Update the top-k arrays in place per item batch, skipping users once the remaining item norms are too small."""
    rank = len(block["factors"][0])
    k = top_indices.shape[1]
    user_factors = to_matrix(users["factors"], rank)
    item_factors = to_matrix(block["factors"], rank)
    user_norm_bounds = np.linalg.norm(user_factors, axis=1) * (1 + _BOUND_MARGIN)
    item_norms = block["length"].to_numpy()
    is_excluded = np.zeros((len(users), len(block)), bool)
    if "hidden" in users.column_names:
        excluded_ids = users["hidden"].combine_chunks()
        is_excluded[
            pc.list_parent_indices(excluded_ids),
            pc.index_in(excluded_ids.flatten(), block["item_id"]),
        ] = True

    for batch in _batch_slices(len(block), _ITEMS_PER_STEP):
        active = np.flatnonzero(
            user_norm_bounds * item_norms[batch.start] > scores[:, -1]
        )
        if not len(active):
            return
        batch_scores = np.where(
            is_excluded[active, batch],
            -np.inf,
            user_factors[active] @ item_factors[batch].T,
        )
        is_improved = batch_scores.max(axis=1) > scores[active, -1]
        active, candidate_scores = active[is_improved], np.hstack(
            [scores[active[is_improved]], batch_scores[is_improved]]
        )
        order = np.argsort(-candidate_scores, axis=1, kind="stable")[:, :k]
        previous_indices = np.take_along_axis(
            top_indices[active], np.minimum(order, k - 1), 1
        )
        top_indices[active] = np.where(
            order < k, previous_indices, order - k + batch.start
        )
        scores[active] = np.take_along_axis(candidate_scores, order, 1)
