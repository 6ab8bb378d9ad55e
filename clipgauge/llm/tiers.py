"""Two-tier lookups that keep task memory bounded for models that grow with the corpus.

N-gram frequencies are so skewed that a bounded number of entries serves most lookups. These entries are broadcast
along with a Bloom filter of the remaining keys. Only lookups that miss the broadcast and pass the filter need a join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, floor, lit, log2

from clipgauge.llm.arrays import hash_pairs

# 32 MiB. A saturated filter sends more false positives to the join, where they simply find no match.
MAX_FILTER_WORDS = 2**22
_KEYS_PER_FILTER_WORD = 4
_LEVELS_PER_DOUBLING = 8
_SENTINEL_KEY = 2**63 - 1


def _bloom_filter_positions(
    keys: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter word index and the mask of its four bit positions in that word."""
    hashes = hash_pairs(keys, np.zeros_like(keys))
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & 63) for shift in range(0, 24, 6)]
    )
    return ((hashes >> 24) % num_words).astype(np.int32), masks.view(np.int64)


def _build_bloom_filter(df: DataFrame, num_keys: int) -> np.ndarray:
    num_words = min(num_keys // _KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)

    def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_bloom_filter_positions(batch["key"].to_numpy(), num_words)),
                ["word", "bits"],
            )

    masks_df = (
        df.select("key")
        .mapInArrow(hash_keys, "word int, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
    )
    word_indices, masks = (column.to_numpy() for column in masks_df.toArrow().columns)
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[word_indices] = masks
    return bloom_filter


@dataclass(frozen=True)
class BroadcastEntries:
    """The broadcast tier: sorted keys, their values by column, and an optional Bloom filter of the remote keys."""

    arrays: Broadcast

    def look_up(self, keys: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the values for ``keys`` (zero if not broadcast) and the indices of keys that may be remote."""
        resident_keys, columns, remote_filter = self.arrays.value
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        positions = np.searchsorted(resident_keys, unique_keys)
        is_resident = resident_keys[positions] == unique_keys
        results = {
            name: (values[positions] * is_resident)[inverse]
            for name, values in columns.items()
        }
        if remote_filter is None:
            return results, np.empty(0, np.intp)
        word_indices, masks = _bloom_filter_positions(unique_keys, len(remote_filter))
        return results, np.flatnonzero(
            (~is_resident & (remote_filter[word_indices] & masks == masks))[inverse]
        )


@dataclass(frozen=True)
class Tiers:
    """A model split into ``resident`` (broadcast) and ``remote`` (joined) entries. ``remote`` is None if all fit."""

    resident: BroadcastEntries
    remote: DataFrame | None

    @classmethod
    def split(cls, df: DataFrame, columns: Sequence[str], max_resident: int) -> "Tiers":
        """Split a materialised DataFrame with a unique ``key`` into resident and remote tiers.

        Up to ``max_resident`` rows with the highest ``uses`` are broadcast. The cutoff comes from a log-scale histogram
        of ``uses``, which has at most a few hundred rows.
        """
        level = floor(log2("uses") * _LEVELS_PER_DOUBLING)
        histogram = (
            df.groupBy(level.alias("level"))
            .count()
            .toArrow()
            .sort_by([("level", "descending")])
        )
        levels, counts = (column.to_numpy() for column in histogram.columns)
        cutoff_index = np.searchsorted(np.cumsum(counts), max_resident, "right")
        resident_df = df
        remote_df = None
        remote_filter = None
        if cutoff_index < len(levels):
            is_remote = level <= int(levels[cutoff_index])
            resident_df = df.filter(~is_remote)
            remote_df = df.filter(is_remote).select("key", *columns)
            remote_filter = _build_bloom_filter(
                remote_df, int(counts[cutoff_index:].sum())
            )

        # Append a sentinel key that sorts last so binary search always returns a valid index.
        spark = df.sparkSession
        sentinel_df = spark.range(1).select(
            lit(_SENTINEL_KEY), *(lit(0).cast("float") for _ in columns)
        )
        sorted_df = (
            resident_df.select("key", *columns).union(sentinel_df).orderBy("key")
        )
        keys, *values = (column.to_numpy() for column in sorted_df.toArrow().columns)
        arrays = spark.sparkContext.broadcast(
            (keys, dict(zip(columns, values)), remote_filter)
        )
        return cls(BroadcastEntries(arrays), remote_df)
