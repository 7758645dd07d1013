"""A log-frequency Bloom filter.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). A key with count ``c``
is inserted at levels 1 to ``1 + floor(log2(c))``. Its count is estimated by probing successive
levels until the first miss. The error is one-sided: a level may be overestimated, with
geometrically decreasing probability, but is never underestimated.

Keys are unsigned 64-bit integers. A filter consists of shards, each sized for the keys it holds.
"""

from collections.abc import Iterator
from math import ceil, log

import numpy as np

from navledger.llm.arrays import mix64

# With half of the bits set, the false positive rate per probe is 1 / 2 ** NUM_HASHES.
NUM_HASHES = 6

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
# Probe in batches so the working arrays fit in the CPU cache.
_PROBE_BATCH_SIZE = 1 << 15


def _bit_positions(keys: np.ndarray, level: int, n_bits) -> Iterator[np.ndarray]:
    """Yield the keys' bit positions at ``level`` for each hash function, using double hashing."""
    hashes = mix64(keys + np.uint64(level * _GOLDEN_RATIO % 2**64))
    step = hashes << 32
    for _ in range(NUM_HASHES):
        yield ((hashes >> 32) * n_bits >> 32).view(np.int64)
        hashes += step


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a shard's packed bit array from distinct ``keys`` and their positive ``counts``."""
    levels = np.frexp(counts)[1]
    bits = np.zeros(512 * ceil((1 + levels.sum()) * NUM_HASHES / log(2) / 512), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _bit_positions(keys, level, np.uint64(len(bits))):
            bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


def probe_levels(
    bits: bytes, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if the key is absent.

    ``starts`` and ``sizes`` give the byte offset and length of each key's shard within ``bits``.
    """
    bitmap = np.frombuffer(bits, np.uint8)
    n_bits = (8 * sizes).astype(np.uint64)

    def filter_present(level: int, indices: np.ndarray) -> np.ndarray:
        shard_starts = starts[indices]
        all_set = np.ones(len(indices), np.uint8)
        for positions in _bit_positions(keys[indices], level, n_bits[indices]):
            all_set &= bitmap[shard_starts + (positions >> 3)] >> (
                positions.astype(np.uint8) & 7
            )
        return indices[all_set.view(bool)]

    levels, present, level = np.zeros(len(keys), np.int8), np.arange(len(keys)), 0
    while len(present) and level < 64:
        level += 1
        batches = np.array_split(present, ceil(len(present) / _PROBE_BATCH_SIZE))
        present = np.concatenate([filter_present(level, batch) for batch in batches])
        levels[present] = level
    return levels


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the midpoint of each level's count range."""
    return np.where(levels > 0, np.ldexp(np.float64(0.75), levels) - 0.5, 0.0)
