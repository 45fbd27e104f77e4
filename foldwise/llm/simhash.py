"""SimHash fingerprints of windows, and multi-index hashing to find all fingerprints within a Hamming radius."""

from functools import cache

import numpy as np

from foldwise.llm.arrays import HashLookup, lengths_to_offsets, expand_ranges

BLOCKS, BLOCK_BITS = 4, 16
PROBE_BATCH_SIZE = 2**16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def window_fingerprints(
    features: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash as the bitwise weighted majority of its 64-bit features."""
    bits = (
        np.unpackbits(np.ascontiguousarray(features).view(np.uint8))
        .reshape(-1, 64)
        .view(np.int8)
    )
    prefix_sums = np.zeros((len(features) + 1, 64), np.int32)
    np.cumsum(
        (2 * bits - 1) * weights.astype(np.int8)[:, None], axis=0, out=prefix_sums[1:]
    )
    return np.packbits(prefix_sums[stops] > prefix_sums[starts]).view(np.uint64)


@cache
def _bit_flip_masks(radius: int) -> np.ndarray:
    values = np.arange(1 << BLOCK_BITS, dtype=np.uint64)
    return values[np.bitwise_count(values) <= radius]


def _block_keys(
    fingerprints: np.ndarray, groups: np.ndarray, radius: int
) -> np.ndarray:
    """Return each fingerprint's hash keys, one for every value within ``radius`` bit flips of each of its blocks."""
    block_ids = np.arange(BLOCKS, dtype=np.uint64)
    block_values = (
        fingerprints[:, None] >> block_ids * BLOCK_BITS & (1 << BLOCK_BITS) - 1
    )
    base_keys = (
        groups.astype(np.uint64)[:, None] * BLOCKS + block_ids
    ) << BLOCK_BITS | block_values
    return (
        (base_keys[:, :, None] ^ _bit_flip_masks(radius)) * _HASH_MULTIPLIER
    ).reshape(len(fingerprints), BLOCKS * len(_bit_flip_masks(radius)))


class HammingIndex:
    """Multi-index hash table for Hamming radius search.

    Fingerprints within ``radius`` of each other differ by at most ``radius // BLOCKS`` bits in at least one block.
    Each block is indexed with up to one bit flipped and probed with the remaining flips. This finds every match,
    and a full Hamming distance check removes false positives. Fingerprints match only within the same group.
    """

    KEYS_PER_FINGERPRINT = BLOCKS * (BLOCK_BITS + 1)

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        stored_flips = min(radius // BLOCKS, 1)
        self._fingerprints = fingerprints
        self._radius = radius
        self._probed_flips = radius // BLOCKS - stored_flips
        keys = _block_keys(fingerprints, groups, stored_flips)
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._lookup = HashLookup(unique_keys)
        self._offsets = lengths_to_offsets(counts).astype(np.int32)
        self._holders = (np.argsort(keys, axis=None) // keys.shape[1]).astype(np.int32)

    def within(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the query and stored fingerprints for each distinct pair within the radius."""
        batch_size = max(
            1, PROBE_BATCH_SIZE // (BLOCKS * len(_bit_flip_masks(self._probed_flips)))
        )
        index_size = max(len(self._fingerprints), 1)
        encoded_pairs = [np.zeros(0, np.int64)]
        for start in range(0, len(fingerprints), batch_size):
            keys = _block_keys(
                fingerprints[start : start + batch_size],
                groups[start : start + batch_size],
                self._probed_flips,
            )
            positions, key_indices = self._lookup.find(keys.ravel())
            counts = self._offsets[key_indices + 1] - self._offsets[key_indices]
            query_indices = start + np.repeat(positions // keys.shape[1], counts)
            candidate_indices = self._holders[
                expand_ranges(self._offsets[key_indices], counts)
            ]
            is_match = (
                np.bitwise_count(
                    fingerprints[query_indices] ^ self._fingerprints[candidate_indices]
                )
                <= self._radius
            )
            encoded_pairs.append(
                np.unique(
                    query_indices[is_match] * index_size + candidate_indices[is_match]
                )
            )
        return np.divmod(np.concatenate(encoded_pairs), index_size)
