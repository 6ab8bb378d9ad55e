"""Integration tests for the production queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clipgauge.llm import queries
from clipgauge.llm.definitions import ARCHIVED_PAGES_SQL, TOP_INNER_PRODUCTS_SQL
from clipgauge.llm.secret_scan import BASE_RULES
from clipgauge.sources.reuse import materialise
from clipgauge.sources.tables import table_path
from tests.helpers import assert_rows, connect_duckdb, make_df, rows_of
from tests.llm.corpus import (
    make_quality_examples,
    make_documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_quality import reference_statistics
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_simhash import reference_fingerprint, reference_groups
from tests.llm.test_top_k_search import brute_force_search
from tests.llm.test_warc import expected_pages

QUERIES = (
    corpus_pipeline.run,
    queries.score_toxicity,
    queries.mix_sources,
    queries.apply_quality_rules,
    queries.identify_languages,
    queries.search_embeddings,
    queries.group_near_duplicates,
    queries.scan_secrets,
    queries.classify_quality,
    queries.pack_documents,
    queries.archive_pages,
)


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, table_name))


def is_held_out(doc_ids: pd.Series, fold: int, num_folds: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in doc_ids]


@pytest.fixture(scope="module")
def answer(spark, data_dir):
    """Return a lookup from query to Arrow result. Queries run concurrently, as small inputs leave cores idle."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in QUERIES
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def documents(data_dir) -> pd.DataFrame:
    return read(data_dir, "documents")


def test_source_mix_is_within_tolerance_of_targets(answer):
    mix_df = answer(queries.mix_sources).to_pandas()
    by_source = mix_df.groupby("source")
    assert by_source.target.first().to_dict() == pytest.approx(
        reference_targets(by_source["size"].sum().to_dict())
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (mix_df.taken <= 2 * mix_df["size"]).all()


def test_quality_rules_match_reference_statistics_and_labels(
    answer, documents, data_dir
):
    verdicts = answer(queries.apply_quality_rules)
    assert_rows(
        verdicts.select(range(6)),
        [
            (row.doc_id, *reference_statistics(row.text))
            for row in documents.itertuples()
        ],
    )
    base_passed_df = (
        verdicts.to_pandas()
        .query("not base_failed")
        .merge(read(data_dir, "labels"), on="doc_id")
    )
    assert (base_passed_df.kept == base_passed_df.quality_y).mean() > 0.98


@pytest.mark.parametrize(
    "query, label, fold, accuracy",
    [
        (queries.score_toxicity, "toxic", (0, 5), 0.93),
        (queries.classify_quality, "quality", (1, 3), 0.97),
    ],
)
def test_predicts_held_out_labels(
    answer, documents, data_dir, query, label, fold, accuracy
):
    scores_df = answer(query).to_pandas()
    assert (
        sorted(scores_df.doc_id) == sorted(documents.doc_id)
        and scores_df.score.between(0, 1).all()
    )
    assert list(scores_df.held_out) == is_held_out(scores_df.doc_id, *fold)
    held_out_df = scores_df[scores_df.held_out].merge(read(data_dir, "labels"))
    assert (held_out_df.predicted == held_out_df[label]).mean() > accuracy


def test_predicts_held_out_languages(answer, documents):
    predictions_df = answer(queries.identify_languages).to_pandas().merge(documents)
    assert len(predictions_df) == len(documents) and list(
        predictions_df.held_out
    ) == is_held_out(predictions_df.doc_id, 1, 3)
    assert (predictions_df.lang_pred == predictions_df.lang)[
        predictions_df.held_out
    ].mean() > 0.98


def test_embedding_search_matches_brute_force(answer, data_dir):
    embeddings_df = read(data_dir, "embeddings")
    rows = list(
        zip(
            embeddings_df.vec_id,
            np.floor(1024 * np.stack(embeddings_df.embedding).astype(float))
            .astype(int)
            .tolist(),
        )
    )
    assert_rows(
        answer(queries.search_embeddings),
        brute_force_search([row for row in rows if row[0] % 100 == 0], rows, 10),
    )


def test_near_duplicate_groups_match_reference(answer, documents):
    doc_ids = documents.doc_id.tolist()
    fingerprints = [reference_fingerprint(text) for text in documents.text]
    canonical_ids = [
        min(doc_ids[i] for i in group) for group in reference_groups(fingerprints)
    ]
    assert_rows(
        answer(queries.group_near_duplicates),
        zip(doc_ids, map("{:016x}".format, fingerprints), canonical_ids),
    )


def test_secret_scan_reports_counts_and_spans(answer, documents):
    def build_expected_report(text: str) -> tuple:
        base_spans = reference_spans(text, BASE_RULES)
        all_spans = reference_spans(text)
        base_listing, full_listing = (
            ",".join("{}:{}:{}".format(*span) for span in spans)
            for spans in (base_spans, all_spans)
        )
        counts = (
            [span[0] for span in base_spans].count(rule.kind) for rule in BASE_RULES
        )
        return *counts, hashlib.sha256(base_listing.encode()).hexdigest(), full_listing

    assert_rows(
        answer(queries.scan_secrets),
        [
            (row.doc_id, *build_expected_report(row.text))
            for row in documents.itertuples()
        ],
    )


def test_packed_segment_checksums_match_token_ids(answer, documents):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    segments_df = answer(queries.pack_documents).to_pandas()
    tokens_by_doc = {
        row.doc_id: np.array(reference_token_ids(tokenizer, row.text), "<u4")
        for row in documents.itertuples()
    }
    assert segments_df.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert all(
        seg.ids_crc32
        == zlib.crc32(tokens_by_doc[seg.doc_id][seg.start : seg.start + seg.length])
        for seg in segments_df.itertuples()
    )
    assert set(segments_df.groupby("sequence_id").length.sum()[:-1]) == {2048}


def test_archived_pages_round_trip(answer, data_dir):
    pages = expected_pages(list(read(data_dir, "pages").itertuples(index=False)))
    expected = [
        (page_id, size, digest, record_type, refers_to)
        for page_id, record_type, size, digest, _, refers_to in pages
    ]
    assert_rows(answer(queries.archive_pages), expected)


@pytest.mark.parametrize(
    "query, table, statement",
    [
        (queries.search_embeddings, "embeddings", TOP_INNER_PRODUCTS_SQL),
        (queries.archive_pages, "pages", ARCHIVED_PAGES_SQL),
    ],
    ids=["search", "archive"],
)
def test_results_match_sql_definition(answer, data_dir, query, table, statement):
    connection = connect_duckdb(data_dir)
    connection.read_parquet(table_path(data_dir, table)).create_view(table)
    actual = answer(query)
    expected = connection.sql(statement).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, rows_of(expected))


def test_pipeline_excludes_rejected_and_duplicate_documents(answer, documents):
    packed_df = documents[
        documents.doc_id.isin(answer(corpus_pipeline.run)["doc_id"].to_numpy())
    ]
    accepted_df = answer(queries.apply_quality_rules).to_pandas().query("kept")
    assert (
        packed_df.text.is_unique
        and set(packed_df.doc_id) <= set(accepted_df.doc_id)
        and len(packed_df) > len(documents) / 2
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    train_examples = make_quality_examples(80, seed=1)
    labels_df = make_df(
        spark,
        "doc_id long, quality int",
        enumerate((label for _, label in train_examples), 1_000),
    )
    labels_df.write.parquet(table_path(tmp_path, "labels"))
    # Dummy password, used only for this test.
    text_with_secret = (
        make_quality_examples(2, seed=2)[1][0] + " password=made-up-for-the-test"
    )
    rows = [
        *enumerate((text for text, _ in train_examples), 1_000),
        *make_edge_case_rows(),
        (2_000, train_examples[1][0]),
        (2_001, text_with_secret, None),
    ]
    results = [materialise(with_clashing_columns(make_documents(spark, rows)))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], tmp_path)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    filtered, deduplicated, redacted, mixed = (
        sorted(rows_of(df.select("doc_id", "text")), key=str) for df in results[1:-1]
    )
    assert {doc_id for doc_id, _ in filtered} >= {
        1_001,
        2_000,
        2_001,
        500,
        None,
    } and not {0, 1, 1_000} & {doc_id for doc_id, _ in filtered}
    assert deduplicated == sorted(
        set(filtered) - {(2_000, train_examples[1][0])}, key=str
    )
    assert set(redacted) - set(deduplicated) == {
        (2_001, text_with_secret.replace("password=made-up-for-the-test", "[REDACTED]"))
    }
    assert set(mixed) == set(redacted) and len(mixed) > len(redacted)
    assert_rows(
        results[-1].where("start = 0").select("doc_id"),
        [(doc_id,) for doc_id, _ in mixed],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(table_path(tmp_path, "documents"))
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        table_path(tmp_path, "labels")
    )
    assert corpus_pipeline.run(spark, tmp_path).isEmpty()
