"""Matrix factorisation by alternating least squares (ALS), supporting ids of any type and size."""

import json
import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from clipgauge.operators.parallel import execute_concurrently
from clipgauge.operators.skew import find_hot_keys, get_rows_per_task, salted_join
from clipgauge.recommender.least_squares import AlsSettings, fit_factors
from clipgauge.sources.folders import (
    list_child_names,
    join_path,
    publish_note,
    read_text_file,
)
from clipgauge.sources.reuse import cached, checkpoint
from clipgauge.sources.sinks import write_snapshot

USER_ITEM_KEY = ("user_id", "item_id")
_OTHER_SIDE = {"user": "item", "item": "user"}
_ITERATIONS_PER_CHECKPOINT = 5
_MIN_RATINGS_PER_BLOCK = 20_000


def dot_product(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two array columns, unrolled to allow whole-stage code generation."""
    return expr(
        " + ".join(
            f"double({left}[{index}]) * {right}[{index}]" for index in range(rank)
        )
    )


@dataclass(frozen=True)
class FactorModel:
    """User and item latent factors, each stored as a DataFrame of id, ``num_ratings`` and ``factors``."""

    users: DataFrame
    items: DataFrame
    settings: AlsSettings

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``(user_id, item_id)`` rows, dropping unknown users and items."""
        hot_keys = find_hot_keys(pairs, *USER_ITEM_KEY)
        users = self.users.select("user_id", col("factors").alias("user_factors"))
        items = self.items.select("item_id", col("factors").alias("item_factors"))
        joined = salted_join(
            salted_join(pairs, users, "user_id", hot=hot_keys),
            items,
            "item_id",
            hot=hot_keys,
        )
        prediction = dot_product(
            "user_factors", "item_factors", self.settings.rank
        ).cast("float")
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def save(self, folder: str) -> None:
        """Save the model as a new version in ``folder``. Readers see the previous version until the save completes."""
        spark = self.users.sparkSession
        version = (
            f"{len(list_child_names(spark, join_path(folder, 'settings'))) + 1:06d}"
        )
        execute_concurrently(
            spark,
            [
                lambda: write_snapshot(self.users, join_path(folder, "users", version)),
                lambda: write_snapshot(self.items, join_path(folder, "items", version)),
            ],
        )
        publish_note(
            spark,
            join_path(folder, "settings"),
            f"{version}.json",
            json.dumps(asdict(self.settings)),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        """Load the latest model version from ``folder``."""
        settings_files = list_child_names(spark, join_path(folder, "settings"))
        if not settings_files:
            raise FileNotFoundError(f"No model has been saved in {folder}")
        settings = AlsSettings(
            **json.loads(
                read_text_file(spark, join_path(folder, "settings", settings_files[-1]))
            )
        )
        version = settings_files[-1].removesuffix(".json")
        users, items = (
            spark.read.parquet(join_path(folder, side, version))
            for side in ("users", "items")
        )
        return cls(users, items, settings)


class RatingMatrix:
    """Ratings partitioned into user and item blocks, reusable across training runs.

    Uses one block per core if there are enough ratings, or more if a block would exceed the rows-per-task limit.
    Ratings for hot keys are spread across all blocks. Partitioning does not affect the trained model.
    """

    def __init__(self, ratings: DataFrame):
        spark = ratings.sparkSession
        self._cells = checkpoint(
            ratings.select(
                *USER_ITEM_KEY, "rating", monotonically_increasing_id().alias("cell")
            )
        )
        self.size, self.mean = self._cells.agg(count("*"), avg("rating")).first()
        num_tasks = math.ceil(self.size / get_rows_per_task(spark))
        self._blocks = max(
            1,
            num_tasks,
            min(
                spark.sparkContext.defaultParallelism,
                self.size // _MIN_RATINGS_PER_BLOCK,
            ),
        )
        self._hot = {
            side: (
                list(find_hot_keys(self._cells, f"{side}_id")) if num_tasks > 1 else []
            )
            for side in _OTHER_SIDE
        }

    def factorise(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        """Train a model."""
        return self.factorise_each([settings])[0]

    def factorise_each(self, param_grid: Iterable[AlsSettings]) -> list[FactorModel]:
        """Train one model per entry in ``param_grid``, reusing the same partitioned ratings."""
        with cached(self._laid_out("user")) as by_user, cached(
            self._laid_out("item")
        ) as by_item:
            training_jobs = [
                partial(self._alternate, by_user, by_item, settings)
                for settings in param_grid
            ]
            return execute_concurrently(
                self._cells.sparkSession, training_jobs, at_once=3
            )

    def fit_users(self, items: DataFrame, settings: AlsSettings) -> DataFrame:
        """Solve for user factors with the item factors held fixed. ``items`` must include every rated item."""
        fixed_factors = items.withColumnRenamed("item_id", "id").join(
            self._routes("item"), "id", "left"
        )
        return _select_side_factors(
            self._fit(
                "user", self._laid_out("user"), fixed_factors, settings, keep=True
            ),
            "user",
        )

    def seen_from(self, side: str) -> DataFrame:
        """Return the ratings in the schema that ``fit_factors`` expects for the user or item side."""
        other_side = _OTHER_SIDE[side]
        return self._cells.select(
            col(f"{side}_id").alias("id"),
            self._block(side).alias("block"),
            col(f"{other_side}_id").alias("partner"),
            self._block(other_side).alias("partner_block"),
            "rating",
            self._is_hot(side).alias("is_hot"),
        )

    def _is_hot(self, side: str) -> Column:
        return xxhash64(f"{side}_id").isin(self._hot[side])

    def _block(self, side: str) -> Column:
        partition_hash = when(self._is_hot(side), xxhash64("cell")).otherwise(
            xxhash64(f"{side}_id")
        )
        return pmod(partition_hash, self._blocks).cast("int")

    def _routes(self, side: str) -> DataFrame:
        return (
            self.seen_from(side)
            .groupBy("id")
            .agg(collect_set("partner_block").alias("wanted_in"))
        )

    def _laid_out(self, side: str) -> DataFrame:
        """Partition and sort the ratings by block. Once this is cached, iterations shuffle only the factors."""
        return (
            self.seen_from(side)
            .repartition(self._blocks, "block")
            .sortWithinPartitions("block")
        )

    def _alternate(
        self, by_user: DataFrame, by_item: DataFrame, settings: AlsSettings
    ) -> FactorModel:
        """Initialise user factors from a hash of the id, then fit items followed by users in each iteration.

        Initial values lie between 0 and 1. Ratings are positive, so this converges faster than a zero-centred start.
        """
        init_exprs = (
            f"float(0.5 + xxhash64(id, {settings.seed}, {index}) / pow(2, 64))"
            for index in range(settings.rank)
        )
        users = self._routes("user").withColumn(
            "factors", expr(f"array({', '.join(init_exprs)})")
        )
        for remaining in reversed(range(settings.iterations)):
            should_checkpoint = (
                settings.implicit or remaining % _ITERATIONS_PER_CHECKPOINT == 0
            )
            items = self._fit("item", by_item, users, settings, should_checkpoint)
            users = self._fit("user", by_user, items, settings, should_checkpoint)
        return FactorModel(
            _select_side_factors(users, "user"),
            _select_side_factors(items, "item"),
            settings,
        )

    def _fit(
        self,
        side: str,
        ratings: DataFrame,
        fixed_factors: DataFrame,
        settings: AlsSettings,
        keep: bool,
    ) -> DataFrame:
        vectors = fit_factors(
            ratings, fixed_factors, settings, self._blocks if self._hot[side] else 0
        )
        return checkpoint(vectors) if keep else vectors


def _select_side_factors(vectors: DataFrame, side: str) -> DataFrame:
    return vectors.select(col("id").alias(f"{side}_id"), "num_ratings", "factors")


def fit_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Train a model on ``(user_id, item_id, rating)`` rows."""
    return RatingMatrix(ratings).factorise(settings)


def union_users_and_items(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union per-user and per-item DataFrames, keyed by ``side`` and ``entity_id``."""
    user_rows, item_rows = (
        df.select(lit(side).alias("side"), "*").withColumnRenamed(
            f"{side}_id", "entity_id"
        )
        for side, df in (("user", users), ("item", items))
    )
    return user_rows.unionByName(item_rows)
