"""Secret scanning with a trigram inverted index, using only built-in Spark functions.

Each rule's regex is converted to a Boolean trigram query. For each trigram and block of 64 document ids, the index
stores a bitmap of the documents containing that trigram, so queries are evaluated with bitwise AND and OR. The regex
then runs only on the candidate documents. A rule with no required trigrams falls back to a full scan.
"""

import itertools
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    element_at,
    encode,
    explode,
    flatten,
    getbit,
    greatest,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from clipgauge.llm.columns import row_as_struct, text_or_empty
from clipgauge.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query
from clipgauge.operators.skew import sparse_join
from clipgauge.sources.reuse import materialise

REDACTED = "[REDACTED]"
_BLOCK_BITS = 6
_BLOCK_SIZE = 2**_BLOCK_BITS
_SCAN_CHUNK = 256
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Matches are leftmost and non-overlapping; ``pattern`` must not match the empty string.

    A match is dropped if its capture group ``value_group`` has fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# An ASCII-armoured private key. The body may contain headers with single hyphens, or be truncated before the END line.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_PRIVATE_KEY = rf"-----BEGIN {_KEY_LABEL}(?:(?:[^-]++|-[^-])*+-----END {_KEY_LABEL}|(?:\s++[A-Za-z0-9+/=]{{40,}})*+)"
# Published key and token formats, and passwords embedded in URLs.
RULES = (
    *BASE_RULES,
    Rule("private_key", _PRIVATE_KEY),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)


def _build_trigram_pattern(trigrams: Collection[str]) -> str:
    """Build a regex matching any of the trigrams. A character-class lookahead rejects most positions early."""
    char_classes = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in zip(*trigrams)
    )
    branches = (
        f"{re.escape(first_char)}(?:{'|'.join(re.escape(trigram[1:]) for trigram in group)})"
        for first_char, group in itertools.groupby(
            sorted(trigrams), key=lambda trigram: trigram[0]
        )
    )
    return f"(?={char_classes})(?:{'|'.join(branches)})"


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an index of ``trigram``, ``block`` and ``postings``, a bitmap where bit ``i`` is id ``64 * block + i``.

    By default all trigrams are indexed, so the index can be reused with any rules. Postings are spread across blocks,
    which avoids skew from common trigrams.
    """
    pattern = "[ -~]{3}" if trigrams is None else _build_trigram_pattern(trigrams)
    doc_trigrams = array_distinct(
        regexp_extract_all("text", lit(f"(?i)(?=({pattern}))"), 1)
    )
    doc_id = col("doc_id").cast("long")
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), doc_id.bitwiseAND(_BLOCK_SIZE - 1).cast("int")
    )
    return (
        documents.filter(doc_id.isNotNull())
        .select("doc_id", explode(doc_trigrams).alias("trigram"))
        .groupBy(
            lower("trigram").alias("trigram"),
            shiftright(doc_id, _BLOCK_BITS).alias("block"),
        )
        .agg(bit_or(bitmask).alias("postings"))
    )


def find_candidate_documents(
    index: DataFrame, queries: dict[int, TrigramQuery]
) -> DataFrame:
    """Return each ``doc_id`` that matches at least one query, with the matching rule ids in ``rules``."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    blocks = (
        index.filter(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "postings"))).alias(
                "postings"
            )
        )
    )

    def get_postings(trigram: str) -> Column:
        return coalesce(try_element_at("postings", lit(trigram)), lit(0))

    rule_bitmaps = {
        f"rule_{rule_id}": query.evaluate(
            get_postings, lambda a, b: a.bitwiseAND(b), lambda a, b: a.bitwiseOR(b)
        )
        for rule_id, query in queries.items()
    }
    matched_rules = (
        when(getbit(f"rule_{rule_id}", "bit") == 1, rule_id) for rule_id in queries
    )
    return (
        blocks.withColumns(rule_bitmaps)
        .withColumn("bit", explode(lit(list(range(_BLOCK_SIZE)))))
        .select(
            (shiftleft("block", _BLOCK_BITS) + col("bit")).alias("doc_id"),
            array_compact(array(*matched_rules)).alias("rules"),
        )
        .filter(size("rules") > 0)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a loop."""
    return transform(array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array from zero, in chunks because each append copies the array."""

    def last_value(chunks: Column) -> Column:
        return element_at(element_at(chunks, -1), -1)

    def scan_chunk(chunk: Column, initial: Column) -> Column:
        return aggregate(
            chunk,
            array(initial),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
            lambda acc: F.slice(acc, 2, _SCAN_CHUNK),
        )

    def scan_chunks(items: Column) -> Column:
        return aggregate(
            sequence(lit(1), greatest(size(items), lit(1)), lit(_SCAN_CHUNK)),
            array(array(lit(0))),
            lambda acc, start: array_append(
                acc, scan_chunk(F.slice(items, start, _SCAN_CHUNK), last_value(acc))
            ),
            lambda acc: F.slice(flatten(acc), 2, size(items)),
        )

    return _let(values, scan_chunks)


def _match_spans(text: Column, rule_id: int, rule: Rule) -> Column:
    """Return a rule's spans, or null if it has no match. Offsets are prefix sums of the gap and match lengths."""
    pattern = lit(rule.pattern)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(
            _prefix_scan(lengths, lambda acc, length: acc + length),
            matches,
            lambda end, match: struct(
                (end - F.length(match)).alias("start"),
                lit(rule_id).alias("rule"),
                end.alias("end"),
            ),
        )
        values = (
            regexp_extract_all(text, pattern, rule.value_group)
            if rule.value_group
            else matches
        )
        valid_spans = zip_with(
            spans,
            values,
            lambda span, value: when(F.length(value) >= rule.min_length, span),
        )
        return when(size(matches) > 0, array_compact(valid_spans))

    return _let(regexp_extract_all(text, pattern, 0), build_spans)


def _rows_with_spans(
    documents: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct, along with its matched ``spans``."""
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    rows = documents.select(
        row_as_struct(documents), "doc_id", text_or_empty().alias("text")
    )
    if indexed_queries:
        if index is None:
            index = build_index(
                documents,
                set().union(*(query.trigrams() for query in indexed_queries.values())),
            )
        rows = sparse_join(
            rows,
            materialise(find_candidate_documents(index, indexed_queries)),
            "doc_id",
            "left",
        )

    def is_candidate(rule_id: int) -> Column:
        return (
            isnull("doc_id") | array_contains("rules", rule_id)
            if rule_id in indexed_queries
            else lit(True)
        )

    spans_by_rule = (
        when(is_candidate(i), _match_spans(col("text"), i, rule))
        for i, rule in enumerate(rules)
    )
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sort_array(flatten(array_compact(array(*spans_by_rule)))),
        lambda span: struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return rows.select("row", spans.alias("spans"))


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan each row's full text, returning ``doc_id`` and ``spans``: structs of ``kind``, ``start`` and ``end``.

    A span covers a full match, in code points with an exclusive end. Spans are sorted by start, then by rule order;
    spans from different rules may overlap. Null and empty texts have no spans. Duplicate rows are preserved, and
    rows with a null id cannot be indexed, so they are scanned with all rules. ``index`` may be a precomputed
    ``build_index`` result for these documents; otherwise one is built for the rules' trigrams.
    """
    return _rows_with_spans(documents.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of overlapping spans with one marker. Uses UTF-32 for constant-time code point indexing."""

    def slice_text(encoded: Column, start: Column, end: Column) -> Column:
        segment = substring(encoded, start * 4 + 1, (end - start) * 4)
        return when(start <= end, decode(concat(lit(_UTF32_BOM), segment), "UTF-32"))

    gap_starts = array_prepend(_prefix_scan(spans["end"], greatest), 0)
    gap_ends = array_append(spans["start"], F.length(text))
    utf32_text = encode(make_valid_utf8(text), "UTF-32")
    return array_join(
        _let(
            utf32_text,
            lambda encoded: zip_with(
                gap_starts, gap_ends, lambda a, b: slice_text(encoded, a, b)
            ),
        ),
        marker,
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    marker: str = REDACTED,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in ``text`` with ``marker``, preserving all rows and columns.

    In redacted rows, ``length_column`` is set to the new character count. Other rows, including null texts, are unchanged.
    """
    redacted = when(
        size("spans") > 0, _redact_spans(col("row.text"), col("spans"), marker)
    )
    rows = _rows_with_spans(documents, rules, index).select(
        "row", redacted.alias("redacted")
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if length_column:
        row = row.withField(
            length_column, coalesce(F.length("redacted"), col("row")[length_column])
        )
    return rows.select(row.alias("row")).select("row.*")
