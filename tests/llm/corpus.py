"""Small test corpora. All texts, credentials and low-quality content are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "no break space\u0085and\x1cseparators \x00 nul",
    "ÉCOLE école 한글 😀😀 é ﻿ İ",
    "a b c a b c a b\na b c a b c a b\n \n \nend\r\nend\r\nend",
    "# * $ % & | < > 12 34",
    "x" * 70_000,
]
# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_NAMES = (
    "row label key size score id spans rules part ids fingerprint origin weight copies draw redacted "
    "verdict digest payload capture shard block place count a.b c`d"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    chooser: random.Random, words: int, syllables: str = "ka lo mi nu pe ra si tu ve zo"
) -> str:
    """Generate random sentences in a synthetic language built from ``syllables``."""
    syllable_pool = syllables.split()
    random_words = (
        "".join(chooser.choices(syllable_pool, k=chooser.randint(1, 3)))
        for _ in range(words)
    )
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(random_words))


def junk(chooser: random.Random, words: int) -> str:
    """Generate low-quality text by corrupting prose with symbols, all caps or menu separators."""
    corrupt = chooser.choice(
        ["{}$$$".format, lambda word: f"{word.upper()}!!", "{} |".format]
    )
    return " ".join(map(corrupt, prose(chooser, words).split()))


def make_quality_examples(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate ``(text, quality label)`` pairs in which every fourth text is low quality."""
    chooser = random.Random(seed)
    generators = [(prose, 1) if i % 4 else (junk, 0) for i in range(count)]
    return [
        (generate(chooser, chooser.randint(60, 200)), label)
        for generate, label in generators
    ]


def make_documents(spark, rows):
    """Build a documents DataFrame from texts (auto-numbered), ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    rows = [
        (*row, "web")[:3] if isinstance(row, tuple) else (i, row, "web")
        for i, row in enumerate(rows)
    ]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, text, source in rows
        ],
    )


def make_labelled(spark, examples, schema: str = LABELS_SCHEMA):
    """Build the documents and labels DataFrames from ``(text, label)`` pairs."""
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return make_documents(spark, [text for text, _ in examples]), make_df(
        spark, schema, labels
    )


def with_clashing_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with edge-case texts, a very long text, extreme and null ids, and duplicates."""
    chooser = random.Random(7)
    duplicate_row = (500, prose(chooser, 80))
    edge_id_rows = [
        (doc_id, prose(chooser, 70)) for doc_id in (-(2**63), -1, 2**63 - 1, None, None)
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (400, prose(chooser, 150_000)),
        duplicate_row,
        duplicate_row,
        *edge_id_rows,
    ]
