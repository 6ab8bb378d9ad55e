"""Quality rules: exact text statistics and a calibrated n-gram model, each checked against fixed thresholds.

The model is a logistic regression on hashed word and character n-grams. It is fitted on a bounded sample; scoring
takes one pass over the corpus in Arrow batches, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from clipgauge.llm.arrays import hash_pairs
from clipgauge.llm.examples import TrainingSample
from clipgauge.llm.logistic import Calibration, fit_logistic, sigmoid
from clipgauge.llm.ngrams import NgramHasher
from clipgauge.llm.texts import (
    LINES,
    WORDS,
    TokenSpans,
    TextBlock,
    to_struct_array,
    iter_text_blocks,
    text_udf,
)

SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_CALIBRATION_SAMPLE_MODULUS = 4
_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double"
)


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds that a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_quality: float = 0.5


def compute_text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute counts over each full text, with words delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text.
    """
    words = block.runs(WORDS)
    return {
        "n_words": block.per_text(words.rows),
        "word_chars": np.array(
            [len(text.translate(None, _NON_WORD_CHAR_BYTES)) for text in block.texts]
        ),
        "n_symbols": block.sizes
        - [len(text.translate(None, SYMBOLS)) for text in block.texts],
        "n_dup_lines": _count_duplicate_lines(block, words),
        "n_repeat_words": _count_repeated_ngram_words(block, words),
    }


def _count_duplicate_lines(block: TextBlock, words: TokenSpans) -> np.ndarray:
    lines = block.runs(LINES)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    rows = lines.rows[has_word]
    _, first_indices = np.unique(
        hash_pairs(rows, lines.hashes[has_word]), return_index=True
    )
    return block.per_text(rows) - block.per_text(rows[first_indices])


def _count_repeated_ngram_words(block: TextBlock, words: TokenSpans) -> np.ndarray:
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    trigram_hashes = words.rows[starts]
    for offset in range(3):
        trigram_hashes = hash_pairs(trigram_hashes, words.hashes[starts + offset])
    _, inverse, counts = np.unique(
        trigram_hashes, return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(words.rows), bool)
    covered[starts[counts[inverse] > 1, None] + np.arange(3)] = True
    return block.per_text(words.rows[covered])


@dataclass(frozen=True)
class QualityRules:
    """A quality filter that combines a fitted model with the base rules.

    Each row is evaluated on its text alone, so duplicate rows and null ids need no special handling. Empty and null
    texts fail the minimum length rule.
    """

    hasher: NgramHasher
    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample: TrainingSample = TrainingSample(),
        hasher: NgramHasher = NgramHasher(
            word_lengths=(1, 2), character_lengths=(2, 4), bits=16
        ),
        l2: float = 0.1,
    ) -> "QualityRules":
        """Train on a ``sample`` of the labelled documents, where ``label`` is 1 for high quality and 0 for low.

        A quarter of each class is held out for calibration. With no labels, every text has a quality score of 0.5
        and only the base rules affect the result.
        """
        examples = sample.collect(documents, labels).sort_by("label")
        is_held_out = np.arange(1, len(examples) + 1) % _CALIBRATION_SAMPLE_MODULUS == 0
        train = examples.filter(pa.array(~is_held_out))
        held_out = examples.filter(pa.array(is_held_out))

        feature_blocks = [
            hasher.features(block) for block in iter_text_blocks(train["text"], 2**20)
        ]
        weights = fit_logistic(
            feature_blocks, train["label"].to_numpy(), hasher.width, l2
        ).astype(np.float32)
        margins = [
            hasher.features(block).dot(weights)
            for block in iter_text_blocks(held_out["text"])
        ]
        return cls(
            hasher,
            weights,
            Calibration.fit(
                np.concatenate([[], *margins]), held_out["label"].to_numpy()
            ),
        )

    def verdict(
        self, text: Column | str = "text", thresholds: Thresholds = Thresholds()
    ) -> Column:
        """Return a struct of ``compute_text_statistics``, ``base_failed``, ``kept`` and the ``quality`` probability."""

        def evaluate_block(block: TextBlock) -> pa.Array:
            counts = compute_text_statistics(block)
            is_repetitive = (
                100 * counts["n_repeat_words"]
                > thresholds.max_repeated_percent * counts["n_words"]
            )
            base_failed = (counts["n_words"] < thresholds.min_words) | is_repetitive
            quality = sigmoid(
                self.calibration.log_odds(self.hasher.features(block).dot(self.weights))
            )
            passed = ~base_failed & (quality >= thresholds.min_quality)
            return to_struct_array(
                **counts, base_failed=base_failed, kept=passed, quality=quality
            )

        return text_udf(evaluate_block, _QUALITY_RESULT_SCHEMA)(text)

    def keep(
        self, documents: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Return the documents that pass the quality filter, preserving all columns."""
        return documents.filter(self.verdict("text", thresholds)["kept"])
