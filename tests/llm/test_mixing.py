"""Tests for source mixing against pure-Python references for budget redistribution and key-ordered sampling."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, monotonically_increasing_id

from clipgauge.llm.mixing import Mix, prose_weight
from clipgauge.llm.queries import build_production_mix
from clipgauge.sources.reuse import materialise
from tests.helpers import assert_rows, make_df, rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"
# Document count per source. In UTF-16 the emoji would sort before the full-width letter.
SOURCES = {"hot": 300, "a": 5, "B": 60, "": 40, "😀": 30, "ｚ": 90, None: 50}


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source], budget = 2 * sizes[source], budget - 2 * sizes[source]
            del weights[source]


@pytest.mark.usefixtures("many_partitions")
def test_fills_source_targets_with_full_epochs_then_lowest_keys(spark):
    rng = random.Random(1)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [
        (doc_id, prose(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(900, None, "wordless"), (901, " ", "wordless")]
    mix = build_production_mix(make_documents(spark, rows))
    report = {row.doc_id: row for row in mix.report().collect()}
    sampling_keys = dict(rows_of(mix.drawn.select("doc_id", "key")))

    sizes = {
        source: sum(
            len(split_words(text))
            for _, text, doc_source in rows
            if doc_source == source
        )
        for *_, source in rows
    }
    for source, target in reference_targets(sizes).items():
        epochs, remaining = divmod(target, sizes[source]) if sizes[source] else (0, 0)
        for doc_id, text, _ in sorted(
            (row for row in rows if row[2] == source),
            key=lambda row: sampling_keys[row[0]],
        ):
            size = len(split_words(text))
            copies = epochs + (size / 2 < remaining)
            remaining = remaining - size
            assert report[doc_id] == (
                doc_id,
                size,
                sizes[source],
                pytest.approx(target),
                copies * size,
                copies,
                source,
            )
    assert {row.copies for row in report.values()} == {0, 1, 2}
    assert_rows(
        build_production_mix(make_documents(spark, rows[::-1]).repartition(7)).report(),
        report.values(),
    )


@pytest.mark.usefixtures("many_partitions")
def test_large_duplicate_group_is_split_at_target(spark):
    rows = [(None, "one row repeated")] * 1_800 + [
        (doc_id, f"another text {doc_id}") for doc_id in range(200)
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "note", monotonically_increasing_id()
    )
    docs_df, weights_df = materialise(docs_df), make_df(
        spark, WEIGHTS_SCHEMA, [("web", 1.0)]
    )
    mix, repartitioned_mix = (
        Mix.plan(df, weights_df, budget_share=1.5)
        for df in (docs_df, docs_df.repartition(7))
    )

    assert rows_of(mix.report().agg(F.count("*"), F.sum("taken"), F.max("copies"))) == [
        (2_000, 9_000, 2)
    ]
    sampled_row_ids = rows_of(mix.documents().select("note"))
    assert len(sampled_row_ids) == 3_000
    assert_rows(repartitioned_mix.documents().select("note"), sampled_row_ids)


def test_sampling_favours_higher_quality_documents(spark):
    docs_df = make_documents(spark, ["word"] * 4_000)
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)])
    quality = get(
        array(*map(lit, (3.0, 1.0, None, float("nan")))),
        (col("doc_id") % 4).cast("int"),
    )
    sampled_df = Mix.plan(
        docs_df, weights_df, budget_share=0.1, quality=quality
    ).documents()
    counts = dict(rows_of(sampled_df.groupBy(col("doc_id") % 4).count()))
    assert (
        set(counts) == {0, 1}
        and sum(counts.values()) == 400
        and 2 < counts[0] / counts[1] < 3.6
    )


def test_low_quality_text_has_lower_weight_than_prose(spark):
    weights = rows_of(
        make_documents(
            spark, ["Plain wörds, plainly put.", "buy$$$ now### | | |"]
        ).select(prose_weight())
    )
    assert weights[0][0] > 5 * weights[1][0] > 0


def test_upsamples_edge_case_rows_unchanged_and_drops_unweighted_sources(spark):
    rows = [
        *make_edge_case_rows(),
        (700, "left out", "unlisted"),
        (701, "left out", "weightless"),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("web", 1.0), ("web", 1.0), ("weightless", None), ("absent", 9.0)],
    )
    mixed_df = Mix.plan(docs_df, weights_df, budget_share=5, max_epochs=3).documents()
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows(mixed_df, rows_of(docs_df.filter("source = 'web'")) * 3)


def test_empty_corpus_produces_empty_mix(spark):
    mix = build_production_mix(make_documents(spark, []))
    assert mix.report().isEmpty() and mix.documents().isEmpty()
