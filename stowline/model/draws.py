"""Per-node feature subsampling for the random forest.

A given seed produces the same subsets as in MLlib, and therefore the same forest. Sampling through
the JVM would take several calls for each of roughly ten thousand nodes, so it is done here in
vectorized batches.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np

_NODES_PER_BATCH = 4096


def sample_feature_subsets(num_features: int, seed: int) -> Iterator[np.ndarray]:
    """Yield reservoir samples of ``ceil(sqrt(num_features))`` feature indices indefinitely."""
    subset_size = math.ceil(math.sqrt(num_features))
    for seeds in batched(_node_seeds(seed), _NODES_PER_BATCH):
        subsets = np.tile(np.arange(subset_size, dtype=np.int32), (len(seeds), 1))
        for feature, uniforms in zip(
            range(subset_size, num_features), _xorshift_uniform(seeds), strict=False
        ):
            slots = (uniforms * (feature + 1)).astype(int)
            selected = np.flatnonzero(slots < subset_size)
            subsets[selected, slots[selected]] = feature
        yield from subsets


def _node_seeds(seed: int) -> Iterator[int]:
    """Yield the ``java.util.Random.nextLong`` sequence as unsigned integers."""
    multiplier = 0x5DEECE66D
    low = seed ^ multiplier
    while True:
        high = (low * multiplier + 11) % 2**48
        low = (high * multiplier + 11) % 2**48
        yield ((high >> 16 << 32) + (low >> 16) - (low >> 47 << 32)) % 2**64


def _xorshift_uniform(seeds: tuple[int, ...]) -> Iterator[np.ndarray]:
    """Yield arrays of uniform values in [0, 1), using one xorshift generator per seed."""
    words = np.array(seeds, ">u8").view("<u4").reshape(-1, 2).T
    low = _murmur3(words, np.uint32(0x3C074A61))
    state = _murmur3(words, low).astype(np.uint64) << 32 | low
    while True:
        mantissa = np.zeros_like(state)
        for bits in (26, 27):
            state ^= state << 21
            state ^= state >> 35
            state ^= state << 4
            mantissa = mantissa << bits | state & (2**bits - 1)
        yield mantissa / 2**53


def _murmur3(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words * 0xCC9E2D51:
        state = state ^ (word << 15 | word >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state ^= 4 * len(words)
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return state ^ state >> 16
