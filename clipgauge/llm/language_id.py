"""Language identification with a small byte-level convolutional network.

Bytes are embedded, convolved with filters of several widths, max-pooled over a fixed-length window and mapped to
languages by a softmax. The network is trained in NumPy on a bounded sample. At inference, the full text is split
into windows, and their probabilities are combined in a length-weighted average.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from clipgauge.functions.draws import SEED
from clipgauge.llm.arrays import expand_counts
from clipgauge.llm.examples import TrainingSample
from clipgauge.llm.texts import TextBlock, to_struct_array, text_udf, to_utf8_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_PADDING_ID = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOWS_PER_BATCH = 32
# All filters share one array; taps beyond a filter's width are masked to zero.
_TAP_MASK = np.arange(_MAX_FILTER_WIDTH)[:, None, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)


def _extract_patches(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract byte patches with shape (position, window, tap), padding positions at or beyond ``ends``."""
    positions = starts + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)[:, None]
    byte_ids = (
        np.frombuffer(block.data, np.uint8).take(positions, mode="clip").astype(np.intp)
    )
    return sliding_window_view(
        np.where(positions < ends, byte_ids, _PADDING_ID), _MAX_FILTER_WIDTH, axis=0
    )


class Network(NamedTuple):
    """The network's parameters, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_languages: int, rng: np.random.Generator) -> "Network":
        """Initialise a network with small random weights and zero biases."""
        num_filters = _TAP_MASK.shape[-1]
        parameters = (
            rng.normal(0, 0.3, (_PADDING_ID + 1, EMBEDDING_SIZE)),
            rng.normal(0, 0.2, (_MAX_FILTER_WIDTH, EMBEDDING_SIZE, num_filters))
            * _TAP_MASK,
            np.zeros(num_filters),
            rng.normal(0, 0.1, (num_filters, num_languages)),
            np.zeros(num_languages),
        )
        return cls(*(param.astype(np.float32) for param in parameters))

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(patches, axis=0).reshape(
            -1, _MAX_FILTER_WIDTH * EMBEDDING_SIZE
        )
        return (
            embedded @ self.filters.reshape(_MAX_FILTER_WIDTH * EMBEDDING_SIZE, -1)
        ).reshape(*patches.shape[:2], -1)

    def _classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, patches: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        return self._classify(self._convolve(patches))[1]

    def gradients(self, patches: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean cross-entropy. Max pooling backpropagates only through the argmax patch."""
        feature_maps = self._convolve(patches)
        windows = np.arange(len(labels))
        pooled, logits_grad = self._classify(feature_maps)
        logits_grad[windows, labels] -= 1
        logits_grad /= len(labels)
        pooled_grad = logits_grad @ self.output.T * (pooled > 0)

        argmax_patches = patches[feature_maps.argmax(axis=0), windows[:, None]]
        embedding = np.zeros_like(self.embedding)
        np.add.at(
            embedding,
            argmax_patches,
            np.einsum("wf,tef->wfte", pooled_grad, self.filters),
        )
        filters = (
            np.einsum("wfte,wf->tef", self.embedding[argmax_patches], pooled_grad)
            * _TAP_MASK
        )
        return Network(
            embedding,
            filters,
            pooled_grad.sum(axis=0),
            pooled.T @ logits_grad,
            logits_grad.sum(axis=0),
        )


def _train(
    texts: TextBlock, labels: np.ndarray, steps: int, learning_rate: float, seed: int
) -> Network:
    """Train with Adam on randomly positioned windows, truncating some to mimic a text's final window."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        rows = rng.integers(len(texts), size=_WINDOWS_PER_BATCH)
        starts = texts.offsets[rows] + rng.integers(
            np.maximum(texts.sizes[rows] - WINDOW_BYTES // 2, 1)
        )
        ends = np.minimum(
            texts.offsets[rows + 1] - 1,
            starts + rng.integers(8, 3 * WINDOW_BYTES, len(rows)),
        )
        gradients = network.gradients(
            _extract_patches(texts, starts, ends), labels[rows]
        )

        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _null_if_no_letters(text: Column | str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(r"\p{L}"), text)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language labels of its output classes."""

    languages: tuple[str, ...]
    network: Network | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample: TrainingSample = TrainingSample(
            max_rows=8_000, max_bytes=24 * 2**20, balanced=True
        ),
        steps: int = 1_000,
        learning_rate: float = 0.02,
        seed: int = SEED,
    ) -> "LanguageIdentifier":
        """Train on a ``sample`` of documents whose ``label`` is their language. Empty texts are ignored."""
        examples = sample.collect(documents, labels)
        texts = to_utf8_bytes(examples["text"])
        names = [
            name for name, text in zip(examples["label"].to_pylist(), texts) if text
        ]
        if not names:
            return cls((), None)
        languages, targets = np.unique(np.array(names, object), return_inverse=True)
        return cls(
            tuple(languages),
            _train(
                TextBlock(list(filter(None, texts))),
                targets,
                steps,
                learning_rate,
                seed,
            ),
        )

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted ``language`` and its probability ``score``, based only on the full text.

        Ties are broken by language name. Returns ``und`` with a score of 0 if the text is null or has no letters,
        or if the model was fitted without any languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
        return text_udf(self._identify, "language string, score double")(
            _null_if_no_letters(text)
        )

    def _identify(self, block: TextBlock) -> pa.Array:
        rows, window_indices = expand_counts(-(-block.sizes // WINDOW_BYTES))
        starts = block.offsets[rows] + window_indices * WINDOW_BYTES
        ends = block.offsets[rows + 1] - 1
        window_probs = np.empty((len(rows), len(self.languages)))
        for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            window_probs[batch] = self.network.probabilities(
                _extract_patches(block, starts[batch], ends[batch])
            )

        weights = np.minimum(ends - starts, WINDOW_BYTES) / block.sizes[rows]
        means = np.stack(
            [
                block.per_text(rows, weights * language_probs)
                for language_probs in window_probs.T
            ]
        )
        names = np.where(
            block.sizes > 0,
            np.array(self.languages, object)[means.argmax(axis=0)],
            UNDETERMINED,
        )
        return to_struct_array(
            language=pa.array(names, pa.string()),
            score=np.minimum(means.max(axis=0), 1.0),
        )
