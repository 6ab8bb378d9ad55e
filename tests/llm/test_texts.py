"""Test executor-side array helpers and feature extraction against plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipgauge.llm.logistic import Calibration, fit_logistic, sigmoid
from clipgauge.llm.ngrams import NgramHasher, SparseRows
from clipgauge.llm.texts import WORDS, TextBlock, iter_text_blocks
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

TEXTS = st.lists(st.text("ab \n\t.é😀\x00", max_size=40), min_size=1, max_size=5)


def make_text_block(texts) -> TextBlock:
    return TextBlock([(text or "").encode() for text in texts])


@settings(deadline=None)
@given(TEXTS)
def test_words_are_tokenized_and_hashed_without_collisions(texts):
    block = make_text_block(texts)
    runs = block.runs(WORDS)
    words = [
        block.data[start:end].decode() for start, end in zip(runs.starts, runs.ends)
    ]
    assert list(zip(runs.rows, words)) == [
        (row, word) for row, text in enumerate(texts) for word in split_words(text)
    ]
    assert len(set(words)) == len(set(runs.hashes)) == len(set(zip(words, runs.hashes)))


def test_blocks_preserve_text_boundaries_and_order():
    blocks = list(iter_text_blocks(pa.array(EDGE_CASE_TEXTS * 3), block_bytes=300))
    assert [text.decode() for block in blocks for text in block.texts] == [
        text or "" for text in EDGE_CASE_TEXTS * 3
    ]
    assert all(len(block) == 1 or len(block.data) <= 300 for block in blocks)


@settings(deadline=None, derandomize=True)
@given(TEXTS)
def test_features_are_sqrt_of_relative_ngram_frequencies_per_text(texts):
    hasher = NgramHasher(word_lengths=(1, 2), character_lengths=(3,), bits=26)
    for text, (columns, values) in zip(
        texts, hasher.features(make_text_block(texts)), strict=True
    ):
        words = re.findall(r"\.+|[^ \n\t.]+", text)
        ngram_counts = [
            Counter(words),
            Counter(zip(words, words[1:])),
            Counter(zip(text, text[1:], text[2:])),
        ]
        for index, counts in enumerate(ngram_counts):
            expected = sorted(
                math.sqrt(count / counts.total()) for count in counts.values()
            )
            assert sorted(values[columns >> hasher.bits == index]) == pytest.approx(
                expected
            )
        repetition_ratio = (ngram_counts[1].total() - len(ngram_counts[1])) / max(
            ngram_counts[1].total(), 1
        )
        assert list(values[-2:]) == pytest.approx([repetition_ratio, 1])


def test_logistic_regression_converges():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 4))
    labels = (rng.random(300) < sigmoid(features @ [2, -1, 0, 0.5])).astype(int)
    rows, columns = np.indices(features.shape).reshape(2, -1)
    weights = fit_logistic(
        [SparseRows(300, rows, columns, features.ravel())], labels, width=4, l2=1.0
    )
    assert (sigmoid(features @ weights) - labels) @ features + weights == pytest.approx(
        0, abs=0.1
    )


def test_calibration_recovers_true_parameters_and_handles_degenerate_inputs():
    rng = np.random.default_rng(2)
    margins = rng.normal(0.3, 0.05, 20_000)
    fitted = Calibration.fit(
        margins, (rng.random(len(margins)) < sigmoid(40 * margins - 13)).astype(int)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((40, -13), rel=0.05)
    assert Calibration.fit(np.array([1.0, 2.0]), np.array([1, 1])) == Calibration()
    assert sigmoid(
        Calibration.fit(np.zeros(2), np.array([0, 1])).log_odds(0.0)
    ) == pytest.approx(0.5)
