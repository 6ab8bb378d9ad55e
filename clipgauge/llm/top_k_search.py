"""Exact top-k maximum inner product search, using one ball tree per shard.

Rows are hash-partitioned into shards of bounded size, which spreads duplicate vectors across shards. Shards are
searched in rounds that grow eightfold. After each round the results are merged, and each query's ``k``-th score
becomes its pruning threshold for all later shards. Each task holds one shard and one block of queries; no vectors are
collected or broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from clipgauge.llm.arrays import expand_counts
from clipgauge.llm.ball_tree import HIGHEST_SCORE, LOWEST_SCORE, Ball, TopKBuffer
from clipgauge.operators.parallel import repartition_by_hash
from clipgauge.operators.ranking import top_per_group
from clipgauge.sources.reuse import materialise
from clipgauge.sources.tables import create_empty_df

SCALE = 1024
# Components are clamped to this magnitude so they fit in 64 bits.
_QUANTISATION_LIMIT = 2.0**62
_ROUND_GROWTH_FACTOR = 8
_MIN_SHARD_SIZE = 1_000
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantise(vector: Column | str, scale: int = SCALE) -> Column:
    """Quantise each component to ``floor(scale * x)``.

    Returns null if the vector is null or contains a null or non-finite component.
    """

    def quantise_component(component: Column) -> Column:
        return floor(
            greatest(
                least(component.cast("double") * scale, lit(_QUANTISATION_LIMIT)),
                lit(-_QUANTISATION_LIMIT),
            )
        )

    return when(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf),
        transform(vector, quantise_component),
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, right-padding with zeros to a common width."""
    lengths_by_table = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    matrices = [
        np.zeros((len(table), max(map(np.max, lengths_by_table))), np.int64)
        for table in tables
    ]
    for matrix, table, lengths in zip(matrices, tables, lengths_by_table):
        matrix[expand_counts(lengths)] = pc.list_flatten(table["vector"]).to_numpy()
    return matrices


def _search_shard(
    k: int, leaf_size: int, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    query_ids = queries["query_id"].to_numpy()
    top_k_buffer = TopKBuffer(
        queries["bar_score"].to_numpy(), queries["bar_id"].to_numpy(), k
    )
    if len(rows) and len(queries):
        vectors, query_vectors = _to_padded_matrices(rows, queries)
        Ball.around(rows["vec_id"].to_numpy(), vectors, leaf_size).search(
            query_ids, query_vectors, top_k_buffer
        )
    query_indices, vec_ids, scores = top_k_buffer.entries()
    return pa.table(
        {"query_id": query_ids[query_indices], "vec_id": vec_ids, "score": scores}
    )


def _with_score_thresholds(
    queries_df: DataFrame, top_k_df: DataFrame, k: int
) -> DataFrame:
    """Add each query's current ``k``-th result as its threshold, defaulting to a value below every possible score."""
    thresholds_df = top_k_df.filter(col("place") == k).selectExpr(
        "query_id", "score AS bar_score", "vec_id AS bar_id"
    )
    defaults = {"bar_score": LOWEST_SCORE - 1, "bar_id": HIGHEST_SCORE}
    threshold_columns = {
        name: coalesce(name, lit(value)) for name, value in defaults.items()
    }
    return queries_df.join(thresholds_df, "query_id", "left").withColumns(
        threshold_columns
    )


def top_k_inner_products(
    queries_df: DataFrame,
    rows: DataFrame,
    k: int = 10,
    components_per_task: int = 2**21,
    leaf_size: int = 128,
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; rows with a null in either are ignored. Ties are broken by
    the smaller id, and a query never matches its own id. Shorter vectors are zero-padded. Duplicate rows can each
    appear in the results, but a duplicate query id is searched once, using its maximum vector. ``components_per_task``
    limits the number of vector components per shard and per query block, and does not affect the result.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            col("vec_id").cast("long"), col("vector").cast("array<long>")
        )
        return typed_df.filter(
            col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
        )

    rows = materialise(select_valid_vectors(rows))
    queries_df = materialise(
        select_valid_vectors(queries_df)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.max("vector").alias("vector"))
    )
    shapes = [
        df.agg(F.count("*"), F.max(size("vector"))).first() for df in (rows, queries_df)
    ]
    max_dim = max(1, *(dim or 0 for _, dim in shapes))
    num_shards, num_blocks = (
        max(1, math.ceil(count * max_dim / components_per_task)) for count, _ in shapes
    )
    num_shards = max(
        num_shards,
        min(
            rows.sparkSession.sparkContext.defaultParallelism,
            shapes[0][0] // _MIN_SHARD_SIZE,
        ),
    )

    # The row index in the materialised table spreads duplicate rows across shards and is stable across reads.
    rows = rows.withColumn(
        "shard", pmod(xxhash64("vec_id", "_metadata.row_index"), num_shards).cast("int")
    )
    queries_df = queries_df.withColumn(
        "block", pmod(xxhash64("query_id"), num_blocks).cast("int")
    )
    top_k_df = create_empty_df(rows.sparkSession, f"{_RESULT_SCHEMA}, place int")
    first_shard = 0
    while first_shard < num_shards:
        last_shard = min(num_shards, max(1, first_shard * _ROUND_GROWTH_FACTOR)) - 1
        round_df = rows.filter(col("shard").between(first_shard, last_shard))
        inputs = (
            round_df.withColumn(
                "block", explode(sequence(lit(0), lit(num_blocks - 1)))
            ),
            _with_score_thresholds(queries_df, top_k_df, k).withColumn(
                "shard", explode(sequence(lit(first_shard), lit(last_shard)))
            ),
        )
        row_groups, query_groups = (
            repartition_by_hash(df, "shard", "block").groupBy("shard", "block")
            for df in inputs
        )
        matches_df = row_groups.cogroup(query_groups).applyInArrow(
            lambda shard, block: _search_shard(k, leaf_size, shard, block),
            _RESULT_SCHEMA,
        )
        merged_df = matches_df.unionByName(top_k_df.drop("place"))
        top_k_df = materialise(
            top_per_group(merged_df, ["query_id"], [desc("score"), "vec_id"], k)
        )
        first_shard = last_shard + 1
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")
