"""Test secret scanning against Python's re module. All credentials in this file are fake."""

import operator
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipgauge.llm.secret_scan import (
    RULES,
    Rule,
    build_index,
    find_candidate_documents,
    find_secrets,
    redact_secrets,
)
from clipgauge.llm.trigram_query import MATCH_ALL, build_trigram_query
from clipgauge.operators import skew
from tests.helpers import assert_rows, get_physical_plan, rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

HEX = "0123456789abcdef"
FAKE_SECRETS = [
    f'😀 é token = "{HEX}" and PassWord:abcdefghijkl, apiKey\'=abcdefghijk',
    "token=secret= abcdefghijklmnop API_KEY  :  'a+b/c_d.e=f-g'",
    "toKen=abcdefghijklmnop ſecret=abcdefghijklmnop",
    f"AKIA{'X' * 14} AKIA{'X' * 13} akia{'X' * 16} AKIAAKIA{'1' * 16}",
    f"{HEX[1:]} {HEX} ﻿{HEX.upper()} g{HEX * 2}g",
    "-----BEGIN FAKE PRIVATE KEY-----\nmadeup\n-----END FAKE PRIVATE KEY----- ftp://nobody:nothing@example.org",
    f"ghp_{'z' * 36} xoxb-{'z' * 10} eyJ{'z' * 8}.eyJ{'z' * 8}.{'z' * 8}",
    "the password is not here, nor any token",
    f"é {HEX} " * 700 + prose(random.Random(1), 20_000) + " passwd=at-the-very-end",
]
ROWS = [
    *make_edge_case_rows(),
    *enumerate(FAKE_SECRETS, start=60),
    *[(None, FAKE_SECRETS[0]), (-70, FAKE_SECRETS[3])] * 2,
]
PATTERNS = [
    *(rule.pattern for rule in RULES),
    r"ab(cd|e)?fg(hi)+j{2,}k*lmn",
    r"(abc|d*)ef[g-i][j-l][m-o][p-r]stu",
    r"abc(?!x)d|[^a]bcé(def){3}",
]


def reference_spans(text: str | None, rules=RULES) -> list[tuple]:
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.value_group]) >= rule.min_length
    )
    return [(rules[rule_index].kind, start, end) for start, rule_index, end in matches]


def assert_spans(result_df, rows, rules=RULES) -> None:
    actual = [
        (key, [tuple(span.values()) for span in spans])
        for key, spans in rows_of(result_df)
    ]
    assert sorted(actual, key=str) == sorted(
        ((key, reference_spans(text, rules)) for key, text in rows), key=str
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(deadline=None, max_examples=30, derandomize=True)
@given(st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII))).lower()
    query = build_trigram_query(pattern)
    assert query == MATCH_ALL or query.evaluate(
        text.__contains__, operator.and_, operator.or_
    )


def test_trigram_query_extracts_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert build_trigram_query("api_?key").trigrams() == {
        "api",
        "pik",
        "ike",
        "key",
        "pi_",
        "i_k",
        "_ke",
    }
    for pattern in (
        "[0-9a-f]{16}",
        "abc|de",
        "(abc)*",
        r"abc\p{L}",
        "[a[b]]cde",
        "[a-c&&b]def",
        "(?iu)secret",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


def test_index_limits_candidates_to_documents_with_all_trigrams(spark):
    index = build_index(
        make_documents(
            spark,
            [(-1, "a TOKEN"), (63, "tok ken"), (64, "oke tok ken akia"), (5, None)],
        )
    )
    actual = find_candidate_documents(
        index, {0: build_trigram_query("token|secret"), 1: build_trigram_query("AKIA")}
    )
    assert_rows(actual, [(-1, [0]), (64, [0, 1])])


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 0], ids=["few candidates", "many candidates"]
)
def test_spans_match_full_scan_without_python_udfs(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    actual = find_secrets(with_clashing_columns(make_documents(spark, ROWS)))
    assert_spans(actual, ROWS)
    assert {kind for _, text in ROWS for kind, *_ in reference_spans(text)} == {
        rule.kind for rule in RULES
    }
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(actual))


@pytest.mark.parametrize(
    "pattern", [r"no[rt] (any|here)", r"\d\d"], ids=["indexed", "full scan"]
)
def test_prebuilt_index_supports_new_rules(spark, pattern):
    rows = list(enumerate(FAKE_SECRETS[:-1]))
    rules = [Rule("later", pattern)]
    documents = make_documents(spark, rows)
    assert_spans(find_secrets(documents, rules, build_index(documents)), rows, rules)


def test_redaction_replaces_all_spans_and_preserves_other_text(spark):
    def reference_redact(text: str | None) -> str | None:
        segments, position = [], 0
        for _, start, end in reference_spans(text):
            segments += [text[position:start]] * (start >= position)
            position = max(position, end)
        return text and "[REDACTED]".join([*segments, text[position:]])

    documents = with_clashing_columns(make_documents(spark, ROWS))
    redacted = redact_secrets(documents, length_column="n_chars")
    assert redacted.dtypes == documents.dtypes
    expected = [
        (key, reference_redact(text), len(reference_redact(text) or ""))
        for key, text in ROWS
    ]
    assert_rows(redacted.select("doc_id", "text", "n_chars"), expected)
    assert not any(reference_spans(text) for _, text, _ in expected)


def test_encrypted_and_truncated_private_keys_are_fully_redacted(spark):
    # These keys are fake test data.
    body = "\n".join(["madeUpKeyLine0" * 4] * 3)
    keys = [
        f"-----BEGIN {label}-----\n{headers}{body}\n-----END {label}-----"
        for label in ("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK")
        for headers in (
            "",
            "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n",
            "a-" * 50_000,
        )
    ]
    texts = [
        f"before {key} after" for key in (*keys, f"-----BEGIN PRIVATE KEY-----\n{body}")
    ]
    assert_rows(
        redact_secrets(make_documents(spark, texts)).select("text"),
        [("before [REDACTED] after",)] * 7,
    )


def test_empty_corpus_has_no_secrets(spark):
    empty_df = make_documents(spark, [])
    assert find_secrets(empty_df).isEmpty() and redact_secrets(empty_df).isEmpty()
