"""Hashed word and character n-grams as sparse feature vectors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from clipgauge.llm.arrays import hash_pairs, sizes_to_offsets
from clipgauge.llm.texts import WORDS_AND_PUNCTUATION, TextBlock

# Knuth's multiplier for 32-bit multiplicative hashing.
_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, stored in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(
            self.rows, weights.take(self.columns) * self.values, self.count
        )

    def weighted_sum(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, row_weights.take(self.rows) * self.values, num_features
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the rows as ``(columns, values)`` pairs."""
        order = np.argsort(self.rows, kind="stable")
        splits = sizes_to_offsets(np.bincount(self.rows, minlength=self.count))[1:-1]
        return zip(
            np.split(self.columns[order].astype(np.intp), splits),
            np.split(self.values[order], splits),
        )


@dataclass(frozen=True)
class NgramHasher:
    """Vectorises full texts with feature hashing, so no vocabulary is needed.

    Each n-gram length has its own ``2 ** bits`` buckets. A bucket's value is the square root of its relative frequency
    in the text, which normalises for text length. Case is preserved, and punctuation is tokenised as words. Two extra
    columns are appended: the fraction of the longest word n-grams that repeat an earlier one, and a bias term of 1.
    """

    word_lengths: Sequence[int] = (1, 2)
    character_lengths: Sequence[int] = ()
    bits: int = 18

    @property
    def width(self) -> int:
        """The number of feature columns."""
        return ((len(self.word_lengths) + len(self.character_lengths)) << self.bits) + 2

    def features(self, block: TextBlock) -> SparseRows:
        """Return one feature row per text. An empty text has only the bias term."""
        word_ngrams = list(self._word_grams(block))
        entries = [
            self._shares(block, rows, hashes >> (64 - self.bits))
            for rows, hashes in word_ngrams
        ]
        entries += [
            self._shares(block, *ngrams) for ngrams in self._character_buckets(block)
        ]
        entries = [
            (rows, buckets + (n << self.bits), values)
            for n, (rows, buckets, values) in enumerate(entries)
        ]

        all_rows = np.arange(len(block))
        entries.append(
            (
                all_rows,
                np.full(len(block), self.width - 2),
                _repeated_ngram_ratio(block, *word_ngrams[-1]),
            )
        )
        entries.append(
            (all_rows, np.full(len(block), self.width - 1), np.ones(len(block)))
        )
        parts = zip(zip(*entries), (np.int32, np.int32, np.float32))
        return SparseRows(
            len(block), *(np.concatenate(part, dtype=dtype) for part, dtype in parts)
        )

    def _word_grams(self, block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = block.runs(WORDS_AND_PUNCTUATION)
        hashes = words.hashes
        for length in range(1, max(self.word_lengths) + 1):
            if length > 1:
                hashes = hash_pairs(hashes[:-1], words.hashes[length - 1 :])
            if length in self.word_lengths:
                yield _drop_cross_text_ngrams(words.rows, hashes, length)

    def _character_buckets(
        self, block: TextBlock
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not self.character_lengths:
            return
        texts = [text.decode(errors="replace") for text in block.texts]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        rows = np.repeat(np.arange(len(block), dtype=np.int32), list(map(len, texts)))
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for length in range(1, max(self.character_lengths) + 1):
            hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _MULTIPLIER
            if length in self.character_lengths:
                yield _drop_cross_text_ngrams(rows, hashes >> (32 - self.bits), length)

    def _shares(
        self, block: TextBlock, rows: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        key_dtype = np.int32 if len(block) << self.bits < 2**31 else np.int64
        keys, counts = np.unique(
            rows.astype(key_dtype) << self.bits | buckets.astype(key_dtype),
            return_counts=True,
        )
        rows = keys >> self.bits
        return (
            rows,
            keys & ((1 << self.bits) - 1),
            np.sqrt(counts / block.per_text(rows, counts)[rows]),
        )


def _drop_cross_text_ngrams(
    rows: np.ndarray, hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop n-grams that cross a text boundary."""
    end_rows = rows[length - 1 :]
    same_text = rows[: len(end_rows)] == end_rows
    return end_rows[same_text], hashes[same_text]


def _repeated_ngram_ratio(
    block: TextBlock, rows: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    # The row index is in the high bits, so the sorted keys stay aligned with ``rows``.
    keys = np.sort(rows.astype(np.uint64) << 44 | hashes >> 20)
    return block.per_text(rows[1:][keys[1:] == keys[:-1]]) / np.maximum(
        block.per_text(rows), 1
    )
