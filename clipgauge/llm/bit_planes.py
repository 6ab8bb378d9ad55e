"""Hamming distance search over bit-sliced fingerprints within a single task.

Plane ``b`` holds bit ``b`` of every fingerprint, packed 64 per machine word. A probe is compared with a block of 64
fingerprints using one XOR per plane, and the 64 distances accumulate in parallel in bit-sliced counters.
"""

import numpy as np

from clipgauge.llm.arrays import bounded_slices, expand_counts

BITS = 64
_ALL_BITS_MASK = np.uint64(2**BITS - 1)
_BLOCKS_PER_BATCH = 2**14
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis of a bit array into 64-bit words, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        np.uint64
    )


def _carry_save_add(
    counter: list[np.ndarray], first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Add two difference planes to the counters with a carry-save step and return the overflow mask."""
    partial_sum = first ^ second
    carry = (first & second) | (counter[0] & partial_sum)
    counter[0] ^= partial_sum
    for digit in range(1, len(counter)):
        counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
    return carry


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    active_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Match each probe against its block's active fingerprints, returning comparison and fingerprint indices.

    Counters are biased to overflow when the distance exceeds ``radius``. A block is pruned once all have overflowed.
    """
    digits = max(1, radius.bit_length())
    bias = 2**digits - 1 - radius
    counter = [
        np.full(len(probes), _ALL_BITS_MASK * (bias >> digit & 1))
        for digit in range(digits)
    ]
    comparisons = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        differences = (
            planes[plane].take(blocks) ^ -(probes >> plane & 1)
            for plane in (bit, bit + 1)
        )
        active_mask = active_mask & ~_carry_save_add(counter, *differences)
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_blocks = np.flatnonzero(active_mask)
            comparisons, probes, blocks, active_mask, *counter = (
                values[active_blocks]
                for values in (comparisons, probes, blocks, active_mask, *counter)
            )
    matches, bit_offsets = np.nonzero(unpack_bits(active_mask))
    return comparisons[matches], blocks[matches] * BITS + bit_offsets


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair's components. On input and output, ``roots`` maps each item to its component's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def link_within_groups(
    fingerprints: np.ndarray, groups: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component, linking pairs within ``radius`` bits.

    Only fingerprints in the same group are compared, and ``groups`` must be sorted. Matches are merged
    incrementally, so memory stays bounded even if all pairs match.
    """
    count = len(fingerprints)
    planes = pack_bits(unpack_bits(np.pad(fingerprints, (0, -count % BITS))).T)
    roots = np.arange(count)
    # Compare each probe with the later fingerprints in its group: indices [starts, ends).
    starts = np.arange(1, count + 1)
    ends = np.searchsorted(groups, groups, "right")
    block_counts = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    for batch in bounded_slices(block_counts, _BLOCKS_PER_BATCH):
        probes, block_offsets = expand_counts(block_counts[batch])
        probes += batch.start
        blocks = starts[probes] // BITS + block_offsets
        skip_low_bits = np.maximum(starts[probes] - blocks * BITS, 0).astype(np.uint64)
        skip_high_bits = np.maximum((blocks + 1) * BITS - ends[probes], 0).astype(
            np.uint64
        )
        active_mask = (_ALL_BITS_MASK << skip_low_bits) & (
            _ALL_BITS_MASK >> skip_high_bits
        )
        comparisons, neighbours = _match_within_radius(
            planes, fingerprints[probes], blocks, active_mask, radius
        )
        roots = union_components(roots, probes[comparisons], neighbours)
    return roots
