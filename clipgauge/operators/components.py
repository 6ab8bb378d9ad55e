"""Connected components by randomised contraction.

Each iteration rehashes the nodes and merges each into its lowest-hash neighbour, shrinking the graph by
a constant factor in expectation. Even long chains converge in a logarithmic number of iterations, each
cheaper than the last (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from clipgauge.operators.skew import HotKeys, find_hot_keys, salted_join
from clipgauge.sources.reuse import checkpoint, materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in undirected ``(a, b)`` edges with its ``component``, a representative node's id.

    Nodes with only self-loops are excluded.
    """
    edges = _distinct_edges(edges)
    contractions = []
    while not edges.isEmpty():
        representatives = checkpoint(_choose_representatives(edges, len(contractions)))
        hot_keys = find_hot_keys(edges, "a", "b")
        contractions.append((representatives, hot_keys))
        edges = _distinct_edges(_contract_edges(edges, representatives, hot_keys))

    labels = edges.select(col("a").alias("node"), col("b").alias("component"))
    for representatives, hot_keys in reversed(contractions):
        joined = salted_join(
            representatives,
            labels.withColumnRenamed("node", "leader"),
            "leader",
            "left",
            hot_keys,
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges.

    The result is materialised as a table because a checkpoint would inherit a size estimate that is cubed
    on every iteration.
    """
    non_loops = edges.filter(col("a") != col("b"))
    return materialise(
        non_loops.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest hash in this iteration."""
    hashed = [
        struct(xxhash64(c, lit(iteration)).alias("rank"), col(c).alias("id"))
        for c in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace both endpoints of each edge with their representatives."""
    for endpoint in "ab":
        joined = salted_join(
            edges,
            representatives.withColumnRenamed("node", endpoint),
            endpoint,
            hot=hot_keys,
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
