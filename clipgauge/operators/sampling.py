"""Shuffle-free sampling and train/test splits.

Without ``keys``, rows are sampled independently, and results are reproducible given the same input, partitioning
and row order. With ``keys``, results depend only on those columns, so rows with the same key stay together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rand, when

from clipgauge.functions.draws import SEED, deterministic_uniform
from clipgauge.sources.reuse import checkpoint

SAMPLE_FRACTION = 0.01
TRAIN_FRACTION = 0.8


def sample_rows(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sample each row, or each key if ``keys`` is given, with probability ``fraction``. Null keys are excluded."""
    if keys:
        return df.filter(deterministic_uniform(keys, seed) < fraction)
    return df.sample(fraction=fraction, seed=seed)


def with_split_name(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``split_name``, set to ``train`` with probability ``train_fraction`` and ``test`` otherwise."""
    random_value = deterministic_uniform(keys, seed) if keys else rand(seed)
    return df.withColumn(
        "split_name", when(random_value < train_fraction, "train").otherwise("test")
    )


def is_training() -> Column:
    """Return a predicate for rows that ``with_split_name`` assigned to the training set."""
    return col("split_name") == "train"


def train_test_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    keys: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and test sets, with each row in exactly one of them."""
    split_df = with_split_name(df, train_fraction, seed, keys)
    if not keys:
        # Checkpoint because rand() depends on row order, which can change when a task is retried.
        split_df = checkpoint(split_df)
    return split_df.filter(is_training()).drop("split_name"), split_df.filter(
        ~is_training()
    ).drop("split_name")
