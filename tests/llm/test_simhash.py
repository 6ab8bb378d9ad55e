"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from clipgauge.llm import simhash
from clipgauge.llm.bit_planes import link_within_groups
from clipgauge.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = [
        "".join(char.lower() if "A" <= char <= "Z" else char for char in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: list[int], radius: int = 3) -> list[set[int]]:
    """Return each fingerprint's connected component as a set of indices."""
    groups = [{index} for index in range(len(fingerprints))]
    for a, b in itertools.combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius and groups[
            a
        ] is not groups[b]:
            merged = groups[a] | groups[b]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    return groups


def make_near_duplicate_chain(count: int, seed: int) -> list[str]:
    """Generate texts by changing one word at a time, so the first and last are only transitively connected."""
    rng = random.Random(seed)
    words, variants = prose(rng, 400).split(), []
    for _ in range(count):
        words[rng.randrange(len(words))] = prose(rng, 1)
        variants.append(" ".join(words))
    return variants


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5, 8])
def test_bit_sliced_links_match_hamming_distance_reference(radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < 400:
        flipped_bits = rng.sample(
            range(64), rng.choice([radius, radius, radius + 1, 20])
        )
        fingerprints.append(
            rng.choice(fingerprints[-30:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    boundaries = [0, 1, 3, 64, 65, 200, 400]
    groups = np.repeat(np.arange(6), np.diff(boundaries))
    expected = [
        start + min(group)
        for start, end in itertools.pairwise(boundaries)
        for group in reference_groups(fingerprints[start:end], radius)
    ]
    assert (
        list(link_within_groups(np.array(fingerprints, np.uint64), groups, radius))
        == expected
    )


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("lane_size", [2, 1_000], ids=["tiled", "whole buckets"])
def test_groups_match_brute_force(spark, lane_size):
    near_duplicates = [
        *make_near_duplicate_chain(120, seed=1),
        *["The Same old text"] * 100,
        "the same OLD text",
    ]
    rows = [*make_edge_case_rows(), *enumerate(near_duplicates, start=1_000)]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    assert any(
        (fingerprints[min(group)] ^ fingerprints[max(group)]).bit_count() > 3
        for group in groups
    )

    min_doc_ids = [
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    actual = find_near_duplicate_groups(
        with_clashing_columns(make_documents(spark, rows)), lane_size=lane_size
    )
    assert_rows(actual, zip((key for key, _ in rows), signed_fingerprints, min_doc_ids))


def test_splitting_skewed_buckets_reduces_replication_and_preserves_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    free_bits = [bit for bit in range(63) if bit % 5 > 1]
    originals = [
        sum(rng.getrandbits(1) << bit for bit in free_bits) for _ in range(1_500)
    ]
    pairs = [
        (original, original ^ sum(1 << bit for bit in rng.sample(free_bits, 3)))
        for original in originals
    ]
    skewed_df = make_df(
        spark,
        "fingerprint long",
        [(fingerprint,) for pair in pairs for fingerprint in pair],
    )
    tiles = (
        simhash._assign_tiles(skewed_df, radius=3, lane_size=10).toArrow().to_pandas()
    )
    tile_sets = tiles.groupby("fingerprint").tile.agg(set)
    assert (
        all(tile_sets[left] & tile_sets[right] for left, right in pairs)
        and tiles.tile.value_counts().max() < 40
    )

    monkeypatch.setattr(simhash, "_MOST_SPLITS", 0)
    assert simhash._assign_tiles(skewed_df, radius=3, lane_size=10).count() > 20 * len(
        tiles
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d, e = (prose(random.Random(seed), 50) for seed in range(5))
    rows = [
        (5, a),
        (5, a),
        (7, a.upper()),
        (None, a),
        (None, b),
        (None, c),
        (8, d),
        (8, e),
        (2, None),
        (3, ""),
    ]
    documents = with_clashing_columns(make_documents(spark, rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(5, a), (None, b), (None, c), (8, d), (8, e), (2, None)],
    )


def test_empty_corpus_has_no_groups(spark):
    empty_df = make_documents(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).isEmpty()
        and drop_near_duplicates(empty_df).isEmpty()
    )
