"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance comparisons.

Fingerprints are deduplicated first, so any number of exact copies becomes one row. The bits are then split into
``radius + 2`` bands. Two fingerprints within the radius match on at least two bands, so they share the LSH bucket of
some band pair and no edge is missed. Large numbers of near-duplicates skew a few buckets, which are split again by
applying the same principle to further bits. Buckets that remain large are divided into tiles across several tasks.
Each task emits only enough edges to connect its matches, never all pairs.
"""

import itertools
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from clipgauge.llm.bit_planes import BITS, link_within_groups, pack_bits, unpack_bits
from clipgauge.llm.columns import row_as_struct
from clipgauge.llm.texts import TextBlock, text_udf
from clipgauge.operators.components import connected_components
from clipgauge.operators.parallel import repartition_by_hash
from clipgauge.operators.skew import lookup_join, salted_join
from clipgauge.sources.reuse import materialise

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
LANE_SIZE = 8_192

_SHINGLES_PER_BATCH = 2**16 - 1
# After this many splits, a bucket is tiled regardless of its size.
_MOST_SPLITS = 4


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    while len(
        hash_batch := np.fromiter(
            itertools.islice(hashes, _SHINGLES_PER_BATCH), np.uint64
        )
    ):
        bit_counts += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
        shingle_count += len(hash_batch)
    return pack_bits(2 * bit_counts > shingle_count).view(np.int64).item()


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash of the full text as a long.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. ASCII letters are lower-cased and words
    are split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a single shingle. Null texts
    and texts without words have a fingerprint of zero.
    """

    def fingerprint_block(block: TextBlock) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text_bytes, shingle_words)
                for text_bytes in block.texts
            ],
            pa.int64(),
        )

    return text_udf(fingerprint_block, "long")(text)


def _build_band_masks(bits: Sequence[int], num_bands: int) -> list[int]:
    """Assign the bits round-robin to ``num_bands`` bands and return each band's bitmask."""
    return [sum(1 << bit for bit in bits[band::num_bands]) for band in range(num_bands)]


def _split_buckets(members_df: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Split each ``bucket`` once per mask, keyed by the masked fingerprint bits."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = [
        xxhash64("bucket", lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in signed_masks
    ]
    return members_df.select("fingerprint", explode(array(*keys)).alias("bucket"))


def _build_lsh_buckets(
    fingerprints_df: DataFrame, radius: int, lane_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``fingerprint``, ``bucket`` and the bucket's size in ``lanes``.

    Any two fingerprints within the radius share a bucket. Tiling replicates a row once per lane, while splitting
    replicates it once for each of ``radius + 1`` bands, at least one of which a matching pair must share. A bucket is
    therefore split only while it has far more lanes than bands.
    """
    pair_masks = [
        a | b
        for a, b in itertools.combinations(
            _build_band_masks(range(BITS), radius + 2), 2
        )
    ]
    members_df = _split_buckets(
        fingerprints_df.select("fingerprint", lit(0).alias("bucket")), pair_masks
    )
    needs_split = col("lanes") > 2 * (radius + 1)
    for depth in itertools.count():
        bucket_sizes_df = members_df.groupBy("bucket").agg(
            ceil(count("*") / lane_size).alias("lanes")
        )
        large_buckets_df = materialise(bucket_sizes_df.filter(col("lanes") > 2))
        members_df = lookup_join(members_df, large_buckets_df, "bucket", "left").fillna(
            {"lanes": 2}
        )
        if depth == _MOST_SPLITS or large_buckets_df.filter(needs_split).isEmpty():
            yield members_df
            return
        yield members_df.filter(~needs_split)
        bit_order = np.random.default_rng(depth).permutation(BITS).tolist()
        members_df = _split_buckets(
            materialise(members_df.filter(needs_split)),
            _build_band_masks(bit_order, radius + 1),
        )


def _assign_tiles(fingerprints_df: DataFrame, radius: int, lane_size: int) -> DataFrame:
    """Assign distinct fingerprints to tiles of bounded size so that any two within the radius share a tile.

    A tile is a pair of lanes (hash partitions of a bucket), so a bucket with two lanes is a single tile.
    """
    lane = pmod(xxhash64("fingerprint"), "lanes")
    other_lane = (lane + col("step")) % col("lanes")
    return (
        reduce(
            DataFrame.unionByName,
            _build_lsh_buckets(fingerprints_df, radius, lane_size),
        )
        .withColumn("step", explode(sequence(lit(1), col("lanes") - 1)))
        .select(
            xxhash64(
                "bucket", least(lane, other_lane), greatest(lane, other_lane)
            ).alias("tile"),
            "fingerprint",
        )
    )


def _link_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between near-duplicate fingerprints within each tile.

    Input must be sorted by tile. The last tile of each batch is buffered because it may continue in the next batch.
    """

    def build_edges(tiles: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        representatives = values[
            link_within_groups(values.view(np.uint64), tiles, radius)
        ]
        return pa.record_batch(
            {
                "a": representatives[representatives != values],
                "b": values[representatives != values],
            }
        )

    buffered_rows = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered_rows,
                np.stack([batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]),
            ]
        )
        complete_tiles, buffered_rows = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield build_edges(*complete_tiles)
    yield build_edges(*buffered_rows)


def _assign_component_ids(
    fingerprints_df: DataFrame, radius: int, lane_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to a ``component_id``, the minimum ``id`` in its connected component."""
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    tiles_df = repartition_by_hash(
        _assign_tiles(distinct_df, radius, lane_size), "tile"
    ).sortWithinPartitions("tile")
    components_df = connected_components(
        tiles_df.mapInArrow(partial(_link_tiles, radius), "a long, b long")
    )

    linked_df = materialise(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    min_ids_df = linked_df.groupBy("component").agg(F.min("id").alias("first_id"))
    relabelled_df = salted_join(linked_df.drop("id"), min_ids_df, "component")
    component_id = coalesce("first_id", "id").alias("component_id")
    return distinct_df.join(relabelled_df, "fingerprint", "left").select(
        "fingerprint", component_id
    )


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    lane_size: int = LANE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Texts without words all share the
    fingerprint zero. Duplicate rows are preserved. Null ids are ignored when labelling a group, so ``component_id`` is
    null if all of its ids are null. Each task compares up to about ``2 * lane_size`` fingerprints with each other;
    ``lane_size`` does not affect the result.
    """
    fingerprints_df = materialise(
        documents_df.select(
            col("doc_id").alias("id"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    groups_df = salted_join(
        fingerprints_df,
        _assign_component_ids(fingerprints_df, radius, lane_size),
        "fingerprint",
    )
    return groups_df.select(col("id").alias("doc_id"), "fingerprint", "component_id")


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    lane_size: int = LANE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties on id are broken by text hash, and exact duplicates are reduced to one row.
    """
    row_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("id")
    fingerprints_df = documents_df.select(
        row_key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    retained_df = _assign_component_ids(fingerprints_df, radius, lane_size).selectExpr(
        "component_id AS id", "true AS stays"
    )
    # Select and deduplicate rows in a single aggregation so the texts are shuffled only once.
    return (
        documents_df.select(row_key, row_as_struct(documents_df))
        .unionByName(retained_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            first("row", ignorenulls=True).alias("row"), bool_or("stays").alias("stays")
        )
        .filter("stays")
        .select("row.*")
    )
