"""Tests for the quality rules against reference statistics, and for both quality models on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipgauge.llm.examples import TrainingSample
from clipgauge.llm.quality_classifier import Ftrl, QualityClassifier
from clipgauge.llm.quality_rules import QualityRules, compute_text_statistics
from clipgauge.llm.texts import TextBlock
from tests.helpers import assert_rows, make_df, get_physical_plan, rows_of
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_quality_examples,
    junk,
    make_documents,
    make_labelled,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    split_words,
)

TAUGHT = make_quality_examples(200, seed=1)
UNSEEN = make_quality_examples(100, seed=2)


def reference_statistics(text: str | None) -> tuple:
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_verdicts(rules: QualityRules, docs_df):
    return docs_df.select("doc_id", rules.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


@pytest.fixture(scope="module")
def rules(spark) -> QualityRules:
    docs_df, labels_df = make_labelled(spark, TAUGHT)
    return QualityRules.fit(with_clashing_columns(docs_df), labels_df)


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    docs_df, labels_df = make_labelled(
        spark, [*TAUGHT, (None, 0), ("unlabelled", None)]
    )
    return QualityClassifier.fit(
        with_clashing_columns(docs_df), labels_df.union(labels_df), rows_per_shard=100
    )


@settings(deadline=None)
@given(st.lists(st.text("ab#é  \n\n\r", max_size=50), min_size=1, max_size=4))
def test_text_statistics_match_reference(texts):
    stats = compute_text_statistics(TextBlock([text.encode() for text in texts * 2]))
    assert list(zip(*stats.values())) == [
        reference_statistics(text) for text in texts * 2
    ]


def test_rules_evaluate_all_edge_case_rows_without_shuffle(spark, rules):
    verdicts_df = get_verdicts(
        rules, with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    )
    assert_rows(
        verdicts_df.select(verdicts_df.columns[:6]),
        [
            (doc_id, *reference_statistics(text))
            for doc_id, text in make_edge_case_rows()
        ],
    )
    assert verdicts_df.filter(
        "base_failed AND kept OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_text_exactly_at_threshold_passes(spark, rules):
    words = [f"w{i}" for i in range(60)]
    word_lists = [
        words[:49],
        words[:50],
        words[:15] * 2 + words[15:45],
        words[:15] * 2 + words[15:44],
    ]
    verdicts_df = get_verdicts(rules, make_documents(spark, map(" ".join, word_lists)))
    assert_rows(
        verdicts_df.select("doc_id", "base_failed"),
        enumerate([True, False, False, True]),
    )


def test_rules_keep_only_high_quality_held_out_texts_and_preserve_schema(spark, rules):
    docs_df = with_clashing_columns(make_labelled(spark, UNSEEN)[0])
    filtered_df = rules.keep(docs_df)
    assert filtered_df.schema == docs_df.schema
    assert_rows(
        filtered_df.select("text"), [(text,) for text, label in UNSEEN if label]
    )


def test_both_models_score_full_text_without_truncation(spark, rules, classifier):
    rng = random.Random(3)
    corrupted_tail_df = make_documents(
        spark, [f"{prose(rng, 1_000)} {junk(rng, 20_000)}"]
    )
    assert (
        max(
            corrupted_tail_df.select(
                rules.verdict()["quality"], classifier.score()
            ).first()
        )
        < 0.5
    )


def test_classifier_predicts_held_out_labels_and_scores_edge_cases(spark, classifier):
    docs_df = make_labelled(spark, UNSEEN)[0]
    assert_rows(docs_df.select("text", (classifier.score() >= 0.5).cast("int")), UNSEEN)
    scores = [
        score
        for (score,) in rows_of(
            make_documents(spark, make_edge_case_rows()).select(classifier.score())
        )
    ]
    assert (
        len(scores) == len(make_edge_case_rows())
        and all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
    )


def test_unregularised_ftrl_matches_gradient_descent_with_per_feature_learning_rate():
    ftrl = Ftrl(rate=0.5, smoothing=1.0, l1=0.0, l2=0.0)
    state = np.zeros((2, 1))
    weight = squared_gradient_sum = 0.0
    for value, label in [(1.0, 1), (0.5, 0), (2.0, 1), (1.0, 1)]:
        ftrl.learn(*state, np.array([0]), np.array([value]), label)
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        squared_gradient_sum += gradient**2
        weight -= 0.5 / (1 + math.sqrt(squared_gradient_sum)) * gradient
        assert ftrl.weights(*state)[0] == pytest.approx(weight)
    assert Ftrl(l1=abs(state[0, 0])).weights(*state)[0] == 0


def test_models_return_neutral_score_without_labels(spark):
    empty_docs_df, empty_labels_df = make_labelled(spark, [])
    rules = QualityRules.fit(empty_docs_df, empty_labels_df)
    classifier = QualityClassifier.fit(empty_docs_df, empty_labels_df)
    assert (
        rules.keep(empty_docs_df).isEmpty()
        and empty_docs_df.select(classifier.score()).isEmpty()
    )
    docs_df = make_documents(spark, [UNSEEN[0][0], "short"])
    assert_rows(
        docs_df.select(rules.verdict()["quality"], classifier.score()), [(0.5, 0.5)] * 2
    )


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    docs_df = make_documents(spark, ["x" * 100] * 200 + ["y" * 5_000])
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id >= 195)) for doc_id in range(900)]
        + [(None, 1), (3, None)],
    )
    sampler = TrainingSample(max_rows=50, max_bytes=2_050, balanced=True)
    sample = sampler.collect(docs_df, labels_df)
    assert sample["text"].to_pylist() == ["x" * 100] * 20
    assert sample == sampler.collect(
        docs_df.union(docs_df).repartition(5), labels_df.repartition(3)
    )
    assert sum(sample["label"].to_pylist()) == 5
