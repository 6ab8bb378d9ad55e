"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Training uses all labelled documents, hash-partitioned into shards. In each epoch, every shard runs online updates
over its rows, and the per-shard deltas are averaged (McMahan et al., "Ad click prediction", 2013;
McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from clipgauge.llm.examples import get_labelled_texts
from clipgauge.llm.logistic import sigmoid
from clipgauge.llm.ngrams import NgramHasher
from clipgauge.llm.texts import TextBlock, iter_text_blocks, text_udf
from clipgauge.sources.reuse import cached


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-feature learning rates.

    Each feature has two accumulators: ``z``, the adjusted sum of gradients, and ``n``, the sum of squared gradients.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulators. A feature's weight is zero when ``abs(z) <= l1``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update the accumulators in place with one example."""
        n_old = n[columns]
        weights = self.weights(z[columns], n_old)
        gradient = (sigmoid(weights @ values) - label) * values
        n[columns] = n_new = n_old + gradient**2
        z[columns] += gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.rate * weights


def _train_shard(
    ftrl: Ftrl,
    hasher: NgramHasher,
    start: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one shard from the shared ``start`` state, and yield accumulator deltas for the features seen."""
    state = start.astype(np.float64)
    seen = np.zeros(hasher.width, bool)
    for batch in batches:
        rows = (
            row
            for block in iter_text_blocks(batch["text"])
            for row in hasher.features(block)
        )
        for (columns, values), label in zip(rows, batch["label"].to_pylist()):
            ftrl.learn(*state, columns, values, label)
            seen[columns] = True
    z_delta, n_delta = (state[:, seen] - start[:, seen]).astype(np.float32)
    yield pa.record_batch(
        {"feature": np.flatnonzero(seen), "pull": z_delta, "squares": n_delta}
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores a text by the dot product of its sparse features with the learned weights."""

    hasher: NgramHasher
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        epochs: int = 3,
        rows_per_shard: int = 8_192,
        ftrl: Ftrl = Ftrl(),
        hasher: NgramHasher = NgramHasher(bits=17),
    ) -> "QualityClassifier":
        """Train on every document with a ``label`` of 0 or 1. Rows are not deduplicated.

        Only optimiser state, bounded by ``hasher.width``, is collected to the driver. With no labels, all scores are 0.5.
        """
        num_shards = max(1, math.ceil(labels.count() / rows_per_shard))
        sharded = get_labelled_texts(documents, labels).repartition(
            num_shards, "doc_id"
        )
        state = np.zeros((2, hasher.width), np.float32)
        with cached(
            sharded.sortWithinPartitions(xxhash64("doc_id"), "text").select(
                "text", "label"
            )
        ) as examples:
            for _ in range(epochs):
                train = partial(_train_shard, ftrl, hasher, state.copy())
                deltas = (
                    examples.mapInArrow(
                        train, "feature long, pull float, squares float"
                    )
                    .groupBy("feature")
                    .agg(F.sum("pull"), F.sum("squares"), count("*"))
                )
                features, z_delta, n_delta, shard_counts = (
                    column.to_numpy() for column in deltas.toArrow().columns
                )
                # Every non-empty shard sees the bias feature, so the maximum count is the number of non-empty shards.
                state[:, features] += np.stack([z_delta, n_delta]) / shard_counts.max(
                    initial=1
                )
        return cls(hasher, ftrl.weights(*state))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, using only the full text. Empty and null texts get the model's base rate."""

        def predict_proba(block: TextBlock) -> pa.Array:
            return pa.array(sigmoid(self.hasher.features(block).dot(self.weights)))

        return text_udf(predict_proba, "double")(text)
