"""One ALS half-iteration: solve exactly for one side's factors while the other side is held fixed.

Each id is a small ridge regression whose normal equations are sums over its ratings. Ratings are partitioned into
blocks by the id being fitted, and a task aggregates and solves one block. A hot id's ratings are spread across all
blocks, and its partial sums are merged before solving. Partitioning therefore affects only where the sums are
computed, not the fitted model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, size

from clipgauge.functions.draws import SEED
from clipgauge.sources.reuse import checkpoint


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. With ``implicit``, ratings are implicit feedback strengths, scaled by ``alpha``."""

    rank: int = 10
    reg_param: float = 0.1
    iterations: int = 5
    implicit: bool = False
    alpha: float = 1.0
    seed: int = SEED


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, width)


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into an Arrow list array whose list lengths are given by ``sizes``."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), values)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


@dataclass(frozen=True)
class _NormalEquationSolver:
    """Build and solve normal equations on the executors.

    Each id's ``equations`` array holds the upper triangle of its matrix, followed by the right-hand side.
    """

    settings: AlsSettings
    background: np.ndarray

    @property
    def width(self) -> int:
        return len(self.background) + self.settings.rank

    def fit_block(self, ratings: pa.Table, fixed_factors: pa.Table) -> pa.Table:
        ids = ratings["id"].combine_chunks().dictionary_encode()
        id_indices = ids.indices.to_numpy().astype(np.int64)
        num_ids = len(ids.dictionary)
        factor_indices = pc.index_in(
            ratings["partner"], fixed_factors["partner"]
        ).to_numpy()
        vectors = to_matrix(fixed_factors["factors"], self.settings.rank).T.astype(
            np.float64
        )[:, factor_indices]
        equations = self._sum_equations(
            id_indices,
            num_ids,
            np.ascontiguousarray(vectors),
            ratings["rating"].to_numpy(),
        )

        num_ratings = np.bincount(id_indices, minlength=num_ids)
        is_partial = np.bincount(id_indices, ratings["is_hot"].to_numpy(), num_ids) > 0
        id_block_pairs = np.unique(
            id_indices << 32 | ratings["partner_block"].to_numpy()
        )
        return pa.table(
            {
                "id": ids.dictionary,
                "num_ratings": num_ratings,
                "factors": self._solve(num_ratings, equations),
                "wanted_in": to_list_array(
                    id_block_pairs.astype(np.int32),
                    np.bincount(id_block_pairs >> 32, minlength=num_ids),
                ),
                "equations": to_list_array(
                    equations[is_partial].ravel(), is_partial * self.width
                ),
            }
        )

    def solve_sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = self._solve(
                batch["num_ratings"].to_numpy(),
                to_matrix(batch["equations"], self.width),
            )
            yield batch.drop_columns("equations").append_column("factors", factors)

    def _sum_equations(
        self,
        id_indices: np.ndarray,
        num_ids: int,
        vectors: np.ndarray,
        ratings: np.ndarray,
    ) -> np.ndarray:
        weighted, targets = vectors, ratings
        if self.settings.implicit:
            weighted, targets = (
                vectors * (self.settings.alpha * ratings),
                1 + self.settings.alpha * ratings,
            )
        pairs = [
            (weighted[i], vectors[j]) for i, j in zip(*np.triu_indices(len(vectors)))
        ]
        pairs += [(component, targets) for component in vectors]
        return np.stack(
            [np.bincount(id_indices, left * right, num_ids) for left, right in pairs],
            axis=1,
            dtype=np.float64,
        )

    def _solve(self, num_ratings: np.ndarray, equations: np.ndarray) -> pa.ListArray:
        rank = self.settings.rank
        rows, columns = np.triu_indices(rank)
        systems = np.zeros((len(equations), rank, rank))
        systems[:, rows, columns] = systems[:, columns, rows] = (
            equations[:, :-rank] + self.background
        )
        systems += self.settings.reg_param * num_ratings[:, None, None] * np.eye(rank)
        return _matrix_to_list_array(
            np.linalg.solve(systems, equations[:, -rank:, None])[..., 0].astype(
                np.float32
            )
        )


def _compute_implicit_gram_matrix(
    fixed_factors: DataFrame, settings: AlsSettings
) -> np.ndarray:
    """Return the upper triangle of the fixed factors' Gram matrix, or zeros for explicit feedback.

    Implicit models also learn from unobserved pairs, which adds this matrix to every id's normal equations.
    """
    upper_indices = list(zip(*np.triu_indices(settings.rank)))
    if not settings.implicit:
        return np.zeros(len(upper_indices))
    sum_exprs = ", ".join(
        f"coalesce(sum(double(factors[{i}]) * factors[{j}]), 0)"
        for i, j in upper_indices
    )
    return np.array(fixed_factors.selectExpr(f"array({sum_exprs})").first()[0])


def fit_factors(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    settings: AlsSettings,
    num_hot_blocks: int = 0,
) -> DataFrame:
    """Fit ``factors`` per ``id``, with its ``num_ratings`` and the other side's blocks that need it (``wanted_in``).

    ``fixed_factors`` holds the other side, with the same columns as the result. ``ratings`` has the columns ``id``,
    ``block``, ``partner``, ``partner_block``, ``rating`` and ``is_hot``. Hot ids, if any, span ``num_hot_blocks``
    blocks. Each factor vector is shuffled once per block that needs it, not once per rating.
    """
    solver = _NormalEquationSolver(
        settings, _compute_implicit_gram_matrix(fixed_factors, settings)
    )
    replicated_factors = fixed_factors.select(
        col("id").alias("partner"), "factors", explode("wanted_in").alias("block")
    )
    factor_schema = f"id {ratings.schema['id'].dataType.simpleString()}, num_ratings long, factors array<float>"
    fitted = (
        ratings.groupBy("block")
        .cogroup(replicated_factors.groupBy("block"))
        .applyInArrow(
            lambda block_ratings, block_factors: solver.fit_block(
                block_ratings, block_factors
            ),
            f"{factor_schema}, wanted_in array<int>, equations array<double>",
        )
    )
    if not num_hot_blocks:
        return fitted.drop("equations")

    fitted = checkpoint(fitted)
    is_partial = size("equations") > 0
    sum_exprs = ", ".join(f"sum(equations[{index}])" for index in range(solver.width))
    hot_factors = (
        fitted.filter(is_partial)
        .groupBy("id")
        .agg(
            F.sum("num_ratings").alias("num_ratings"),
            expr(f"array({sum_exprs})").alias("equations"),
        )
        .mapInArrow(solver.solve_sums, factor_schema)
        .withColumn("wanted_in", sequence(lit(0), lit(num_hot_blocks - 1)))
    )
    return fitted.filter(~is_partial).drop("equations").union(hot_factors)
