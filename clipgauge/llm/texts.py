"""Executor-side text processing: split Arrow batches into small blocks for vectorised tokenisation and hashing."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from clipgauge.llm.arrays import (
    bounded_slices,
    hash_pairs,
    sizes_to_offsets,
    expand_counts,
)

BLOCK_BYTES = 2**18
_BYTES_PER_ROW = 64


def _build_byte_class_table(separators: str, secondary_chars: str = "") -> bytes:
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in secondary_chars else 1
        for byte in range(256)
    )


# Tokenisation tables that map each byte to a class. A token is a run of bytes of one class; class 0 marks separators.
WORDS = _build_byte_class_table(string.whitespace)
BARE_WORDS = _build_byte_class_table(string.whitespace + string.punctuation)
WORDS_AND_PUNCTUATION = _build_byte_class_table(string.whitespace, string.punctuation)
LINES = _build_byte_class_table("\n")


class TokenSpans(NamedTuple):
    """The row index, byte range and 64-bit hash of each token (word or line) in a block, in input order."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


class TextBlock:
    """Complete UTF-8 texts concatenated in ``data``, each followed by a newline."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = sizes_to_offsets(self.sizes + 1)
        self.data = b"\n".join([*texts, b""])

    def __len__(self) -> int:
        return len(self.texts)

    def runs(self, byte_class_table: bytes) -> TokenSpans:
        """Tokenise all texts using a byte class table such as ``WORDS`` or ``LINES``."""
        byte_classes = np.frombuffer(
            b"\0" + self.data.translate(byte_class_table), np.uint8
        )
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
        token_indices = np.flatnonzero(byte_classes[1:][boundaries] != 0)
        starts = boundaries[token_indices]
        ends = boundaries[token_indices + 1]
        rows = np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(starts, self.offsets))
        )
        return TokenSpans(rows, starts, ends, self.hashes(starts, ends))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each span by summing the hashes of its 8-byte chunks, each paired with its distance from the end."""
        uint64_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        chunk_counts = (ends - starts + 7) >> 3
        span_indices, chunk_indices = expand_counts(chunk_counts)
        chunk_offsets = starts[span_indices] + 8 * chunk_indices
        remaining_bytes = ends[span_indices] - chunk_offsets
        chunks = uint64_windows[chunk_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        ).astype(np.uint64)
        prefix_sums = np.cumsum(hash_pairs(remaining_bytes, chunks))[
            np.cumsum(chunk_counts) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def per_text(
        self, rows: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``values`` per text, or count each text's occurrences in ``rows`` if no values are given."""
        return np.bincount(rows, values, len(self))


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Yield the texts in order, in blocks of about ``block_bytes``. An oversized text gets its own block."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    for block_slice in bounded_slices(sizes, block_bytes):
        yield TextBlock(to_utf8_bytes(texts[block_slice]))


def text_udf(
    block_fn: Callable[[TextBlock], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per text in a block.

    Working memory scales with the block size or the longest text, regardless of Spark's Arrow batch size.
    """

    @arrow_udf(return_type)
    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_fn(block) for block in iter_text_blocks(texts, block_bytes)]
        )

    return apply_to_blocks


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
