"""Tests for sequence packing: reassembled segments must match the tokenizer's output."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clipgauge.llm.packing import CachingWordEncoder, assemble_sequences, pack
from clipgauge.llm.queries import get_tokenizer_path
from clipgauge.llm.texts import TextBlock
from tests.helpers import simulate_executor_loss, get_physical_plan
from tests.llm.corpus import make_documents, make_edge_case_rows, with_clashing_columns

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　​'sé1.,_|😀", "  ", "word", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> CachingWordEncoder:
    return CachingWordEncoder(tokenizer)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(
        TextBlock([text.encode() for text in texts]), end_id=1
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_packs_every_token_exactly_once_without_gaps(spark):
    docs_df = with_clashing_columns(
        make_documents(spark, make_edge_case_rows())
    ).repartition(30)
    packed_df = pack(docs_df, get_tokenizer_path(), length=100)
    packed_df.count()
    simulate_executor_loss(spark)

    position, tokens_by_doc = 0, defaultdict(list)
    for segment in sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        doc_token_ids = tokens_by_doc[
            segment.doc_id, segment.doc_position, segment.doc_tokens
        ]
        assert (segment.sequence_id, segment.offset, segment.start) == (
            *divmod(position, 100),
            len(doc_token_ids),
        )
        assert (
            0
            < segment.length
            == len(unpack_token_ids(segment.ids))
            <= 100 - segment.offset
        )
        doc_token_ids += unpack_token_ids(segment.ids)
        position += segment.length

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        (doc_id, len(ids), ids)
        for doc_id, ids in (
            (doc_id, reference_token_ids(tokenizer, text))
            for doc_id, text in make_edge_case_rows()
        )
    ]
    actual = [
        (doc_id, token_count, ids)
        for (doc_id, _, token_count), ids in tokens_by_doc.items()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert (
        "hashpartitioning(part#"
        not in get_physical_plan(packed_df).split("BroadcastExchange")[0]
    )


@pytest.mark.parametrize("words, padding", [(10, [9] * 5), (11, []), (15, [])])
def test_pads_last_sequence_only_if_length_is_not_power_of_two(spark, words, padding):
    text = " the" * words
    segments_df = pack(make_documents(spark, [text]), get_tokenizer_path(), length=8)
    first, last = (
        assemble_sequences(segments_df, length=8, padding_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert (
        unpack_token_ids(first.ids + last.ids)
        == reference_token_ids(Tokenizer.from_file(get_tokenizer_path()), text)
        + padding
    )
    assert last.boundaries == [(0, words - 7, 0, 8)] and last.tokens == words - 7


def test_empty_corpus_produces_no_sequences(spark):
    assert assemble_sequences(
        pack(make_documents(spark, []), get_tokenizer_path())
    ).isEmpty()
