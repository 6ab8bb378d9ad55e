"""Tests for the byte-level language ID network: gradient checks and accuracy on synthetic languages."""

import random

import numpy as np
import pytest

from clipgauge.llm.language_id import (
    FILTER_WIDTHS,
    FILTERS_PER_WIDTH,
    LanguageIdentifier,
    Network,
)
from tests.helpers import assert_rows, rows_of
from tests.llm.corpus import (
    make_documents,
    make_labelled,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

# The first two languages share an alphabet, so only character order distinguishes them.
LANGUAGES = {
    "open": "ka lo mi nu pe ra",
    "shut": "ak ol im un ep ar",
    "far": "가 나 다 라 마 바",
}
LANGUAGE_LABELS_SCHEMA = "doc_id long, label string"


def make_labelled_texts(count_per_language: int, seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (prose(rng, rng.randint(8, 80), LANGUAGES[lang]), lang)
        for lang in [*LANGUAGES] * count_per_language
    ]


def predict_languages(identifier: LanguageIdentifier, docs_df):
    return docs_df.select("text", identifier.identify().alias("found")).select(
        "text", "found.*"
    )


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    examples = [*make_labelled_texts(30, seed=1), (None, "silent"), ("ka lo", None)]
    docs_df, labels_df = make_labelled(spark, examples, LANGUAGE_LABELS_SCHEMA)
    return LanguageIdentifier.fit(with_clashing_columns(docs_df), labels_df, steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(params.astype(float) for params in Network.untrained(3, rng)))
    patches = rng.integers(0, 6, (9, 4, max(FILTER_WIDTHS)))
    labels = np.array([0, 1, 2, 1])

    def compute_loss(model: Network) -> float:
        return -np.log(model.probabilities(patches)[np.arange(4), labels]).mean()

    for name, gradient in network.gradients(patches, labels)._asdict().items():
        params = getattr(network, name)
        perturbation = (
            1e-7
            * rng.normal(size=params.shape)
            * (params != 0 if name == "filters" else 1)
        )
        loss_delta = compute_loss(
            network._replace(**{name: params + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_training_preserves_filter_widths(identifier):
    active_taps = np.abs(identifier.network.filters).sum(axis=1) > 0
    assert list(active_taps.sum(axis=0)) == list(
        np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    )


def test_predicts_language_of_held_out_texts(spark, identifier):
    held_out = make_labelled_texts(20, seed=2)
    assert identifier.languages == ("far", "open", "shut")
    assert_rows(
        predict_languages(
            identifier, make_labelled(spark, held_out, LANGUAGE_LABELS_SCHEMA)[0]
        ).drop("score"),
        held_out,
    )


def test_mixed_language_score_is_weighted_by_length(spark, identifier):
    rng = random.Random(3)
    text = f"{prose(rng, 5_000, LANGUAGES['open'])} {prose(rng, 15_000, LANGUAGES['shut'])}"
    _, language, score = predict_languages(
        identifier, make_documents(spark, [text])
    ).first()
    assert (language, score) == ("shut", pytest.approx(0.75, abs=0.03))


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*make_edge_case_rows(), (600, "😀 ½ ٣ _"), (601, "1 2 가")]
    predictions = rows_of(
        predict_languages(
            identifier, with_clashing_columns(make_documents(spark, rows))
        )
    )
    assert len(predictions) == len(rows)
    for text, language, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in LANGUAGES and 1 / 3 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_predicts_undetermined_without_training_data(spark, identifier):
    empty_docs_df, empty_labels_df = make_labelled(spark, [], LANGUAGE_LABELS_SCHEMA)
    untrained_identifier = LanguageIdentifier.fit(empty_docs_df, empty_labels_df)
    assert_rows(
        predict_languages(untrained_identifier, make_documents(spark, ["ka lo"])),
        [("ka lo", "und", 0.0)],
    )
    assert predict_languages(identifier, empty_docs_df).isEmpty()
